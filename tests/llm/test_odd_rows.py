"""Every corpus query gives one row per document, whatever the documents hold."""

import pytest

import corpus_pipeline
from ornispark.llm import bpe, compression_rules, decontamination, language_mixture, personal_data, quality_network, secret_scan, simhash, toxicity, training_order

PER_DOCUMENT = [bpe.document_tokens, compression_rules.document_quality_rules, decontamination.document_contamination, language_mixture.document_languages,
                personal_data.document_personal_data, quality_network.document_quality, secret_scan.document_secrets, simhash.document_near_duplicates, toxicity.document_toxicity]


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda query: query.__name__)
def test_one_row_per_document(spark, odd_tables, empty_tables, query):
    ids = lambda df: sorted(map(str, (row["doc_id"] for row in df.select("doc_id").collect())))
    assert ids(query(spark, odd_tables)) == ids(spark.read.parquet(f"{odd_tables}/documents.parquet"))
    assert query(spark, empty_tables).count() == 0


@pytest.mark.parametrize("run", [corpus_pipeline.run, training_order.training_shards], ids=["pipeline", "training_shards"])
def test_whole_chains_take_odd_and_empty_tables(spark, odd_tables, empty_tables, run):
    run(spark, odd_tables).collect()
    assert run(spark, empty_tables).count() == 0


def test_extra_columns_never_clash(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").selectExpr("*", "1 AS row", "2 AS score", "3 AS secrets", "4 AS fingerprint", "5 AS tokens")
    benchmark = spark.read.parquet(f"{odd_tables}/benchmark.parquet")
    assert compression_rules.judge_texts(docs).select("row.*").columns == docs.columns
    for cleaned in (decontamination.remove_passages(docs, benchmark), secret_scan.redact_secrets(docs), simhash.keep_one_of_each(docs)):
        assert cleaned.columns == docs.columns
        assert {(r["row"], r["score"], r["secrets"], r["fingerprint"], r["tokens"]) for r in cleaned.collect()} == {(1, 2, 3, 4, 5)}
