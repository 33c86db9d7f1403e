"""Long texts with very many matches, or with one very long match, in reasonable time and without a crash."""

import os
import time

import pyarrow as pa
import pytest
import tiktoken

from ornispark.llm import bpe, decontamination, personal_data, secret_scan
from ornispark.llm.matching import matches, replace_spans
from ornispark.llm.texts import blocks
from pyspark.sql import functions as F

LONG = 100_000


def test_one_long_match_of_every_pattern(spark, write_tables):
    # made-up addresses, numbers, names and credentials, each far longer than real ones
    texts = ["a [at] b" + ".cc" * LONG, "a [at] b" + " [dot] c" * LONG, "a." * LONG, "a@b" + ".c" * LONG, "x" * LONG + "@b.c", "1." * LONG, "4 1" * LONG, "+1" + "2" * LONG, "+1" + "(2)" * LONG,
             "Dr. A" + "b" * LONG, "password = \"" + "a1\\\"" * LONG + "\"", "token: " + "a1" * LONG, "key=a;" * LONG, "a1." * LONG, "token" * LONG]
    folder = write_tables(enumerate(texts))
    assert personal_data.document_personal_data(spark, folder).count() == len(texts)
    assert secret_scan.document_secrets(spark, folder).count() == len(texts)


def test_a_hundred_thousand_matches(spark, write_tables):
    mails = "".join(f"a{i}@b.org " for i in range(LONG))  # made-up addresses
    keys = "".join(f"token=k{i:05}x9Qz7Lm2 " for i in range(LONG // 4))  # made-up keys
    folder, begun = write_tables([(1, mails), (2, keys)]), time.time()
    found = {row["doc_id"]: row for row in personal_data.document_personal_data(spark, folder).collect()}
    assert found[1]["n_email"] == LONG and found[1]["spans"].startswith("email:0:8,email:9:17,")
    assert {row["doc_id"]: row["n_candidates"] for row in secret_scan.document_secrets(spark, folder).collect()}[2] == LONG // 4
    assert time.time() - begun < 120


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 200])
def test_places_and_replacements_across_chunks(spark, count):
    text = "é" + "".join(f"<{i}>🙂" for i in range(count))
    found = matches(F.col("text"), "<[0-9]+>")
    row = spark.createDataFrame([(text,)], "text string").select(found.alias("found"), "text").select("found", replace_spans(F.col("text"), F.col("found"), "#").alias("clean")).first()
    assert [text[m["start"]:m["end"]] for m in row["found"]] == [f"<{i}>" for i in range(count)]
    assert row["clean"] == "é" + "#🙂" * count


def test_only_the_secret_itself_is_redacted(spark, write_tables):
    # a made-up password that also occurs inside other words
    text = 'password = "apple7" and the apple7x pie, pineapple77 too'
    docs = spark.read.parquet(write_tables([(1, text)]) + "/documents.parquet")
    assert secret_scan.redact_secrets(docs).first()["text"] == 'password = "<secret>" and the apple7x pie, pineapple77 too'


def test_words_with_equal_sums_are_encoded_apart(spark):
    word = "a"
    for _ in range(11):  # each half repeats the other with its letters swapped
        word += word.translate({97: 98, 98: 97})
    texts = [f"{word}c {word.translate({97: 98, 98: 97})}c"]
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, _ = bpe.Encoder(bpe.share_ranks(spark, ranks).value).encode(next(blocks(pa.array(texts))))
    assert ids.tolist() == library.encode_ordinary(texts[0])


def test_a_benchmark_beyond_memory_is_refused_and_no_column_clashes(spark, write_tables, monkeypatch):
    folder = write_tables([(1, "one two"), (2, None)], benchmark=[(1, "two " * 50)])
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    cleaned = decontamination.remove_passages(docs.withColumn("_null_text", F.lit(1)).withColumn("text_is_null", F.lit(2)), benchmark)
    assert {row["doc_id"]: row["text"] for row in cleaned.collect()} == {1: "one two", 2: None}
    with pytest.raises(ValueError, match="bytes of text"):
        decontamination.benchmark_parts(benchmark, part_bytes=2)
