"""Helpers shared by the tests: a DuckDB runner over the input tables and a result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLE_NAMES = ["survey_rows", "correction_rules", "taxonomy_releases", "release_crosswalk", "trait_sheet",
               "label_map", "spelling_fixes", "interaction_sheet", "breeding_sheet"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, data_dir: str):
    """Runs SQL in DuckDB with each input table registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        if name in TABLE_NAMES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v.asDict().values())
    return v


def normalized(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def compare(spark_df, sql: str, data_dir: str, places: int = 6) -> list[str]:
    """Differences between a Spark result and reference SQL, as a multiset of rows; empty when equal."""
    cols, ref = duckdb_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got, places), normalized(ref, places)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_ref = [r for r in b if r not in sa][:5]
    return [f"rows spark={len(a)} reference={len(b)}", f"only in spark: {only_spark}", f"only in reference: {only_ref}"]
