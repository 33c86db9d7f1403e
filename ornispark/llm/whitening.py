"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that no machine holds. Each step multiplies
it by one direction and its transpose by the result, both in one pass over the rows, and
makes the new directions orthogonal to all earlier ones. The steps build a small bidiagonal
matrix with the singular values of X; its decomposition gives the components, from the
largest deviation to the smallest. Left directions are as long as the table, so only the
coefficients c with u = Xc are kept, and a lost task is simply run again.

Entries are put on an integer grid first, so that sums and deviations are exact at any size
and in any order. Vectors that are null, empty, hold null or non-finite entries or differ
from the usual length are left out. Repeated rows count as often as they occur. Components
without variance don't exist: equal vectors, or a single one, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.llm.vectors import is_finite, matrix, usual_length
from ornispark.sources.tables import read_table, shared_dir

#: Steps of the grid per unit, and what is added so that usual entries are positive.
GRID, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Bytes of one stored block of rows, and of the blocks that one task multiplies.
BLOCK_BYTES = 4 << 20
TASK_BYTES = 64 << 20
#: A component is done when its residual is below this share of the largest singular value.
TOLERANCE = 1e-14


def on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(GRID * vectors) + OFFSET


@dataclass
class Whitening:
    """A fitted whitening: `components` are the rows of a matrix, `variances` theirs, `sums` those of each dimension."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Rows on the grid projected on the components, each with variance one."""
        return (rows - self.mean) @ self.components.T / np.sqrt(self.variances)


def stored_blocks(vectors: DataFrame, length: int, column: str) -> DataFrame:
    """The vectors on the grid as blocks of many rows, with each block's number of rows and sums, written once."""
    rows = max(1, BLOCK_BYTES // max(1, 8 * length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = on_grid(matrix(batch.column(0), length))
            parts = [grid[i:i + rows] for i in range(0, len(grid), rows)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes() for part in parts], pa.binary()), pa.array([len(part) for part in parts], pa.int64()),
                                              pa.array([part.astype(np.int64).sum(axis=0).tolist() for part in parts], pa.list_(pa.int64()))], names=["block", "n", "sums"])

    return vectors.select(column).mapInArrow(pack, "block binary, n bigint, sums array<bigint>").checkpoint()


def sum_over_rows(blocks: DataFrame, mean: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `measure` over all blocks of centred rows. Each task sends one array of the measure's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = measure(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, len(mean)) - mean)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = [np.frombuffer(row["part"], np.float64) for row in blocks.select("block").mapInArrow(run, "part binary").collect()]
    return np.sum(parts, axis=0)


def _without(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The vector made orthogonal to an orthonormal basis; twice, since once leaves rounding errors."""
    for _ in range(2):
        if basis:
            known = np.array(basis)
            vector = vector - known.T @ (known @ vector)
    return vector


def principal_directions(product: Callable[[np.ndarray], np.ndarray], length: int, scale: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, and their right singular vectors as rows.

    product: c -> X'(Xc); scale: the root of the sum of all squares in X. Where the steps
    meet an invariant subspace, they go on from a new direction, up to all dimensions.
    """
    chance = np.random.default_rng(11)
    right, left, images = [], [], []  # v; c with u = Xc; X'u
    diagonal, above = [], []
    step, complete, direction = 0.0, False, chance.standard_normal(length)
    while True:
        direction = _without(direction, right)
        right.append(direction / np.linalg.norm(direction))
        guess = right[-1] - (step * left[-1] if left else 0.0)
        image = product(guess)
        for _ in range(2 if left else 0):  # u'u of earlier u is c'X'(Xc): no further pass is needed
            shares = np.array(left) @ image
            guess, image = guess - shares @ np.array(left), image - shares @ np.array(images)
        size = np.sqrt(max(0.0, guess @ image))
        if size <= 1e-12 * scale:
            size, guess, image = 0.0, np.zeros(length), np.zeros(length)
        diagonal.append(size)
        left.append(guess / size if size else guess)
        images.append(image / size if size else image)

        direction = _without(images[-1] - size * right[-1], right)
        step = float(np.linalg.norm(direction))
        small = np.diag(diagonal) + np.diag(above, 1)
        ends, values, turned = np.linalg.svd(small)
        if len(right) == length:
            break
        if step <= 1e-12 * scale:
            step, complete, direction = 0.0, True, chance.standard_normal(length)
        elif not complete and len(right) >= wanted and (step * np.abs(ends[-1, :wanted]) <= TOLERANCE * values[0]).all():
            break
        above.append(step)
    return values[:wanted], (turned @ np.array(right))[:wanted]


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS, column: str = "embedding") -> Whitening:
    """Fits the whitening on all rows of `vectors`, which must be finite and of the given length."""
    shared_dir(vectors.sparkSession)
    blocks = stored_blocks(vectors, length, column)
    totals = blocks.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    if not totals:
        return Whitening(0, np.zeros(length, np.int64), np.zeros((0, length)), np.zeros(0), 0.0, 0.0)
    count, sums = totals[0]["n"], np.array([row["sum"] for row in totals])
    mean = sums / count
    blocks = blocks.coalesce(max(1, -(-count * length * 8 // TASK_BYTES)))
    squares = float(sum_over_rows(blocks, mean, lambda x: np.einsum("ij,ij->j", x, x)).sum())
    if not squares:
        return Whitening(count, sums, np.zeros((0, length)), np.zeros(0), 0.0, 0.0)
    values, rows = principal_directions(lambda c: sum_over_rows(blocks, mean, lambda x: x.T @ (x @ c)), length, squares**0.5, components)
    real = values > 1e-10 * values[0]
    fitted = Whitening(count, sums, rows[real], values[real]**2 / count, squares / count, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([x @ fitted.components.T / np.sqrt(fitted.variances), np.ones(len(x))])
        return (white.T @ white).ravel()

    second = sum_over_rows(blocks, mean, moments).reshape(int(real.sum()) + 1, -1) / count
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    fitted.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fitted


def deviations(rows: np.ndarray, fitted: Whitening) -> list[int | None]:
    """The exact sum of (n * x - S)^2 over the dimensions of each row; None where it exceeds 64 bits."""
    apart = fitted.count * rows.astype(np.int64) - fitted.sums
    if np.abs(apart).max(initial=0) ** 2.0 * rows.shape[1] < 2**62:
        return (apart * apart).sum(axis=1).tolist()
    exact = (apart.astype(object) ** 2).sum(axis=1)
    return [value if value < 2**63 else None for value in exact]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component: its whitened value, and how far the embedding lies from the mean."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    length = usual_length(vectors)
    vectors = vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") == length))
    fitted = fit_whitening(vectors, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fitted.components)
        for batch in batches:
            rows = on_grid(matrix(batch.column(1), length))
            each = np.repeat(np.arange(len(rows)), size)
            constant = lambda value, kind: pa.array(np.full(len(each), value), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1), len(rows)), pa.int32()), constant(fitted.count, pa.int64()),
                 pa.array(deviations(rows, fitted), pa.int64()).take(pa.array(each)), pa.array(fitted.whiten(rows).ravel()),
                 pa.array(np.tile(fitted.variances / (fitted.total_variance or 1.0), len(rows))), constant(fitted.identity_error, pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
