"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usual_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The most frequent length of the finite vectors (the longest of several); 0 if there is none."""
    lengths = vectors.where(is_finite(F.col(column))).groupBy(F.size(column).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
