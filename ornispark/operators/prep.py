"""Row-level preparation of survey rows: renaming source columns, parsing
coordinates and dates, filling defaults, recoding flags and dropping copies.

All but the last are narrow transformations (no shuffle) made of native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ornispark.functions import columns as C
from ornispark.operators.repeats import split_repeated
from ornispark.schema import BANDS

# Survey source column -> model field name (columns not listed are dropped).
SOURCE_COLUMN_MAP: list[tuple[str, str]] = [
    ("sci_name", "scientific_name"),
    ("campaign", "campaign_code"),
    ("year", "year"),
    ("season", "season"),
    ("unit", "unit_name"),
    ("subunit", "subunit_name"),
    ("site", "site_name"),
    ("point_name", "point_name"),
    ("lat", "latitude"),
    ("lon", "longitude"),
    ("notes", "notes"),
    ("temperature", "temperature"),
    ("wind", "wind"),
    ("precipitation", "precipitation"),
    ("clouds", "clouds"),
    ("disturbances", "disturbances"),
    ("monitors_name", "monitors_name"),
    ("agriculture", "agriculture"),
    ("settlements", "settlements"),
    ("dunes", "dunes"),
    ("land_use", "land_use"),
    ("habitat", "habitat_type"),
    ("rad_0_20", "radius_0_20"),
    ("rad_20_100", "radius_20_100"),
    ("rad_100_250", "radius_100_250"),
    ("rad_over_250", "radius_over_250"),
    ("interaction", "is_interacting"),
    ("weather_desc", "weather_code"),
    ("date", "event_date"),
    ("time", "start_time"),
    ("protocol", "first_five_mins"),
    ("pilot", "is_pilot"),
]


def map_columns(df: DataFrame, mapping: list[tuple[str, str]] = SOURCE_COLUMN_MAP) -> DataFrame:
    """Renames source columns to model names and drops the rest."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def normalize_coordinates(df: DataFrame) -> DataFrame:
    """Keeps raw `lat`/`lon` as `orig_lat`/`orig_lon` and adds numeric, six-place `latitude`/`longitude`."""
    return C.with_coordinates(df).withColumns({"orig_lat": F.col("lat"), "orig_lon": F.col("lon")})


def split_missing_coordinates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with both coordinates, rows lacking either); together they are the input."""
    d = C.with_coordinates(df) if "latitude" not in df.columns else df
    has = C.located()
    return d.filter(has), d.filter(~has)


def unpack_coordinates(df: DataFrame, packed: str = "plot_coord") -> DataFrame:
    """Splits a `lat_lon` text column at its first underscore into numeric latitude and longitude."""
    c = F.col(packed)
    pos = F.instr(c, "_")
    before = F.when(pos > 0, F.substring_index(c, "_", 1)).otherwise(c)
    after = F.when(pos > 0, F.expr(f"substr(`{packed}`, instr(`{packed}`, '_') + 1)"))
    return df.withColumns({"latitude": C.parse_decimal(before), "longitude": C.parse_decimal(after)})


def season_dates(df: DataFrame) -> DataFrame:
    return df.withColumn("season_date", C.season_date(F.col("year"), F.col("season")))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing distance-band counts become zero, as `radius_*` columns."""
    return df.withColumns({
        b.replace("rad_", "radius_"): F.coalesce(F.col(b), F.lit(0)) for b in BANDS
    })


def add_count_under_250(df: DataFrame) -> DataFrame:
    return df.withColumn("count_under_250", C.count_under_250())


def recode_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "first_five_mins": C.recode("protocol"),
        "is_interacting": C.recode("interaction"),
        "is_pilot": C.recode("pilot"),
    })


def dedupe_rows(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id; rows sharing an id are exact copies, so any copy will do."""
    single, repeated = split_repeated(df, [key])
    return single.unionByName(repeated.dropDuplicates([key]))
