"""Bounded training samples of labelled documents, and a small logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: the fold that decides which rows are held out. Null ids have none."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def held_out(column: str, divisor: int, remainder: int) -> Column:
    """Whether a row is kept from training; rows without an id are not, but aren't learned from either."""
    return F.coalesce(id_remainder(column, divisor) == remainder, F.lit(False))


def sample_classes(labelled: DataFrame, label: str, per_class: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About `per_class` rows of each class, picked by a hash of the key, and each class's number of rows."""
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    parts = 1_000_000
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(int(min(1.0, per_class / count) * parts))).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(F.col(key)), F.lit(parts)) < share), counts


def passage(size: int) -> Column:
    """Up to `size` characters of the column `text`, from a place that the column `doc_id` decides."""
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.char_length("text") - size + 1)) + 1
    return F.substring("text", start.cast("int"), F.lit(size))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, divisor: int, remainder: int,
                   passage_chars: int | None = None) -> tuple[pa.Table, dict]:
    """Texts with a 0/1 label for training, none of them held out, and how many labels each class has.

    The sample holds about `per_class` documents of each class, so it can be
    gathered on the driver whatever the size of the corpus. Of repeated ids one
    text is taken; of contradicting labels the larger. With `passage_chars`, a longer
    text gives one passage of that length, from anywhere in it.
    """
    known = (labels.where(F.col(label).isin(0, 1) & (id_remainder("doc_id", divisor) != remainder))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    chosen, counts = sample_classes(known, "label", per_class)
    text = F.col("text") if passage_chars is None else passage(passage_chars)
    texts = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", text.alias("text"), "label").dropDuplicates(["doc_id"]).select("text", "label"))
    return texts.toArrow(), counts


def prior_shift(counts: dict, labels: np.ndarray) -> float:
    """What to add to the log-odds of a model fitted on a sample with other class shares than the labels have."""
    full = [counts.get(k, 0) + 1 for k in (0, 1)]
    seen = [int((labels == k).sum()) + 1 for k in (0, 1)]
    return float(np.log(full[1] / full[0]) - np.log(seen[1] / seen[0]))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 25, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept, which is hardly penalised.

    labels: 0 to 1; counts: how often each row occurs (once by default).
    """
    x = np.column_stack([features, np.ones(len(features))])
    counts = np.ones(len(x)) if counts is None else counts
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (p - labels)) + ridge @ weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
