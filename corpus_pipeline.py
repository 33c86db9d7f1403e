"""Prepares a corpus for training: good documents, one of each near-duplicate group, without
benchmark passages and secrets, as token ids.

Each stage is a function of (spark, docs, data_dir); `run` applies them all to the
`documents` table. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.llm import bpe, decontamination, quality_network, secret_scan, simhash
from ornispark.sources.tables import new_work_dir, read_table


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with `n_chars` as their changed texts have it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality network rejects."""
    return quality_network.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    return _counted(decontamination.remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return _counted(secret_scan.redact_secrets(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document; the environment variable TOKENIZER_DIR names the vocabulary's folder."""
    shared = bpe.share_ranks(spark, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = bpe.encode_texts(docs, shared, keep=["doc_id"])
    return encoded.select("row.doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; each is written to the shared folder and read again, so none is computed twice."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
