"""Range maps: the smallest convex polygon around all positions of each species.

Hulls merge: the hull of several hulls is the hull of all their positions. Each task
reduces its rows to one hull for each species before anything is shuffled, so a species
with a great share of all rows costs no more than any other. Coordinates are whole
micro-degrees, so corners are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.taxonomy import resolve_species

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the library

#: Tasks that merge the hulls of one species before the last one does.
MERGE_TASKS = 32


def convex_hull(points: np.ndarray) -> np.ndarray:
    """The corners of the smallest convex polygon around (x, y) rows of integers.

    Counter-clockwise from the corner with the smallest x, then y. Positions on one line give its two ends, a single one itself.
    """
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], points[1:, 0] != points[:-1, 0]]))
    last = np.append(first[1:], len(points)) - 1
    ends = points[np.unique(np.concatenate([first, last]))].tolist()  # of equal x only the lowest and the highest can be corners

    def chain(ordered: list) -> list:
        corners: list = []
        for x, y in ordered:
            while len(corners) > 1:
                (ax, ay), (bx, by) = corners[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                corners.pop()
            if [x, y] not in corners[-1:]:
                corners.append([x, y])
        return corners

    lower, upper = chain(ends), chain(ends[::-1])
    return np.array(lower[:-1] + upper[:-1] or lower, np.int64)


def _merged(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """One hull for each species of a task's rows (species_code, x, y)."""
    hulls: dict[str, np.ndarray] = {}
    for batch in batches:
        codes = batch.column(0).dictionary_encode()
        which, points = codes.indices.to_numpy(), np.column_stack([batch.column(1).to_numpy(), batch.column(2).to_numpy()])
        order = np.argsort(which, kind="stable")
        for code, rows in zip(codes.dictionary.to_pylist(), np.split(order, np.searchsorted(which[order], np.arange(1, len(codes.dictionary))))):
            hulls[code] = convex_hull(np.concatenate([hulls[code], points[rows]]) if code in hulls else points[rows])
    return hulls


def _hull_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for code, hull in _merged(batches).items():
        yield pa.RecordBatch.from_arrays([pa.array([code] * len(hull)), pa.array(hull[:, 0]), pa.array(hull[:, 1]), pa.array(np.arange(1, len(hull) + 1), pa.int32())], names=["species_code", "x", "y", "corner_no"])


def species_range_polygons(survey: DataFrame, taxa: DataFrame) -> DataFrame:
    """(species_code, corner_no, latitude, longitude): the corners of each species' range, counter-clockwise from the westernmost."""
    schema = "species_code string, x bigint, y bigint, corner_no int"
    rows = resolve_species(C.with_coordinates(survey), taxa).filter((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    micro = lambda name: F.rint(F.col(name) * 1e6).cast("bigint")
    hulls = rows.select("species_code", micro("longitude").alias("x"), micro("latitude").alias("y")).mapInArrow(_hull_rows, schema)
    hulls = hulls.repartition("species_code", F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS))).select("species_code", "x", "y").mapInArrow(_hull_rows, schema)
    whole = hulls.select("species_code", "x", "y").repartition("species_code").mapInArrow(_hull_rows, schema)
    return whole.select("species_code", "corner_no", (F.col("y") / 1e6).alias("latitude"), (F.col("x") / 1e6).alias("longitude"))
