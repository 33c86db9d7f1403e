"""Work on few of many rows without moving all of them between tasks.

Survey rows are wide, and most need no company: their record id occurs once,
or they only look up a small table. Here only fingerprints of the keys are
shuffled, eight bytes each, to find the rows that do need others. Rows are set
apart by fingerprint, so unequal keys with one fingerprint are merely looked at
more closely, and every result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ornispark.sources.tables import staged

#: The most rows of a table that is sent whole to every executor: of fingerprints with a few numbers,
#: and of any other. With more, rows are shuffled.
MOST_SENT = 4_000_000
MOST_SENT_WIDE = 1_000_000


def fingerprint(keys: list[str]) -> Column:
    """A number for the values of some columns, never null; nulls count as a value of their own."""
    return F.xxhash64(*[part for k in keys for part in (F.col(k), F.col(k).isNull())])


def sent_if_small(df: DataFrame, most: int = MOST_SENT_WIDE) -> DataFrame:
    """The table, sent to every executor for a join if it has few rows; counts it."""
    return F.broadcast(df) if df.count() <= most else df


def set_apart(df: DataFrame, keys: list[str], marks: DataFrame, most: int = MOST_SENT) -> tuple[DataFrame, DataFrame]:
    """(rows whose keys have none of the fingerprints in `marks`, the others).

    Where `marks` has too many rows to send, all rows count as others.
    """
    marks = staged(marks.select(F.col(marks.columns[0]).alias("_mark")), "marks")
    if marks.count() > most:
        return df.filter(F.lit(False)), df
    on = fingerprint(keys) == F.col("_mark")
    return df.join(F.broadcast(marks), on, "left_anti"), df.join(F.broadcast(marks), on, "left_semi")


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose keys surely occur once, the others)."""
    counted = df.groupBy(fingerprint(keys).alias("mark")).agg(F.count("*").alias("n"))
    return set_apart(df, keys, counted.filter("n > 1"))


def without(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are not among those of `existing`."""
    known = existing.select(fingerprint(keys).alias("mark"))
    new, maybe = set_apart(df, keys, df.select(fingerprint(keys).alias("mark")).join(known, "mark", "left_semi").distinct())
    return new.unionByName(maybe.join(existing.select(*keys), keys, "left_anti"))
