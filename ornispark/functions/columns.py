"""Column expressions shared by the jobs: coordinate parsing, visit dates,
counts, recodes and null-safe key handling. All are native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ornispark.schema import (
    DEFAULT_SEASON_MONTH,
    INNER_BANDS,
    BANDS,
    RECODE_RULES,
    SEASON_DAY,
    SEASON_MONTHS,
)

# A plain decimal number with a decimal point: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(text: Column) -> Column:
    """Text trimmed and read as a decimal number; anything else gives null.

    Blank text, NA, NaN, a decimal comma or any other text is not a number.
    """
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def round6(x: Column) -> Column:
    """Round to six decimal places, halves to even, as x * 1e6 rounded / 1e6."""
    return F.rint(x * F.lit(1e6)) / F.lit(1e6)


def coordinate(text: Column) -> Column:
    """A raw coordinate text as a number rounded to six places, or null."""
    return round6(parse_decimal(text))


def with_coordinates(df, lat: str = "lat", lon: str = "lon"):
    """Adds numeric `latitude` and `longitude` parsed from the raw text columns.

    Rows that have both columns already, such as repaired ones, keep them.
    """
    if {"latitude", "longitude"} <= set(df.columns):
        return df
    return df.withColumns({"latitude": coordinate(F.col(lat)), "longitude": coordinate(F.col(lon))})


def located(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def written_date(text: Column) -> Column:
    """The first ten characters of a date text as YYYY-MM-DD, else DD/MM/YYYY; invalid dates give null."""
    head = F.substring(text, 1, 10)
    iso = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    dmy = F.when(head.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(head, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def season_date(year: Column, season: Column) -> Column:
    """The conventional visit date of a season: the 15th of the season's month."""
    month = reduce(
        lambda acc, sm: acc.when(season == F.lit(sm[0]), F.lit(sm[1])),
        SEASON_MONTHS[1:],
        F.when(season == F.lit(SEASON_MONTHS[0][0]), F.lit(SEASON_MONTHS[0][1])),
    ).otherwise(F.lit(DEFAULT_SEASON_MONTH))
    return F.make_date(year, month, F.lit(SEASON_DAY))


def visit_date(date: Column, year: Column, season: Column) -> Column:
    """The written date when it can be read, otherwise the season's date."""
    return F.coalesce(written_date(date), season_date(year, season))


def band_sum(cols: list[str]) -> Column:
    """Sum of count columns with nulls as zero."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])


def count_under_250() -> Column:
    return band_sum(INNER_BANDS)


def individuals() -> Column:
    return band_sum(BANDS)


def recode(col: str, rules: dict | None = None) -> Column:
    """Maps a code column to a boolean by a rule table; unlisted codes give null.

    The key None stands for a missing value; without it a missing value stays null.
    """
    rules = rules if rules is not None else RECODE_RULES[col]
    c = F.col(col)
    expr = None
    for code, value in rules.items():
        cond = c.isNull() if code is None else (c == F.lit(code))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(None).cast("boolean"))


def null_safe_join_condition(left, right, keys: list[str]) -> Column:
    """An equi-join condition on several keys where null equals null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def blank_to_null(c: Column, tokens: tuple[str, ...] = ("", "NA", "NaN")) -> Column:
    """Text with the usual null tokens turned into null."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
