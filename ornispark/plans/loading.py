"""Loading the monitoring model: a full load, a restartable load, yearly
incremental loads, and clearing the tables.

A full load derives every model table from the survey rows, stages it as
Parquet, checks the staged rows' keys, required columns and references, and
only then moves it into place, parents first; the first table that fails
its checks stops the load and is never published. Each table write is all or
nothing (staged, then renamed into place), and tables already complete are
skipped, so a stopped load restarted any number of times ends with exactly
the tables of one uninterrupted load. Only counts reach the driver.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.operators import monitoring as M
from ornispark.operators.repeats import fingerprint, sent_if_small, set_apart, split_repeated, without
from ornispark.operators.taxonomy import CURRENT_RELEASE
from ornispark.schema import MONITORING_TABLES, POINT_KEY
from ornispark.sources import model_store as store
from ornispark.sources.tables import staged


@dataclass
class TableSpec:
    build: Callable[[], DataFrame]
    key: list[str]
    required: list[str]
    references: list[tuple[str, str, str]]  # (column, parent table, parent column)


class LoadCheckFailed(RuntimeError):
    pass


def model_specs(survey: DataFrame, taxa: DataFrame, breeding: DataFrame,
                year: int = CURRENT_RELEASE) -> dict[str, TableSpec]:
    """The model tables, parents first, with their checks."""
    return {
        "monitoring_unit": TableSpec(lambda: M.extract_units(survey), ["unit_id"], ["unit_id", "unit_name"], []),
        "monitoring_subunit": TableSpec(lambda: M.extract_subunits(survey), ["subunit_id"],
                                        ["subunit_id", "unit_id", "subunit_name"],
                                        [("unit_id", "monitoring_unit", "unit_id")]),
        "monitoring_site": TableSpec(lambda: M.extract_sites(survey), ["site_id"], ["site_id", "unit_id", "site_name"],
                                     [("unit_id", "monitoring_unit", "unit_id"),
                                      ("subunit_id", "monitoring_subunit", "subunit_id")]),
        "monitoring_point": TableSpec(lambda: M.extract_points(survey), ["point_id"],
                                      ["point_id", "site_id", "point_name"],
                                      [("site_id", "monitoring_site", "site_id")]),
        "monitoring_campaign": TableSpec(lambda: M.extract_campaigns(survey), ["campaign_id"],
                                         ["campaign_id", "campaign_code", "start_year", "end_year"], []),
        "monitoring_event": TableSpec(lambda: M.extract_events(survey), ["event_id"],
                                      ["event_id", "point_id", "event_date"],
                                      [("campaign_id", "monitoring_campaign", "campaign_id"),
                                       ("point_id", "monitoring_point", "point_id")]),
        "species_observation": TableSpec(lambda: M.extract_observations(survey, taxa, year), ["observation_id"],
                                         ["observation_id", "event_id", "taxon_id"],
                                         [("event_id", "monitoring_event", "event_id")]),
        "species_breeding_relationship": TableSpec(lambda: M.extract_breeding(breeding, taxa, year),
                                                   ["relationship_id"],
                                                   ["relationship_id", "unit_id", "taxon_id", "is_breeding"], []),
    }


def check_table(spark: SparkSession, name: str, df: DataFrame, spec: TableSpec, root: str,
                parents: dict[str, str] | None = None) -> list[str]:
    """Problems found in a table before it is published: missing values, repeated keys, dangling references.

    Only rows whose key may be repeated are grouped by it. All references are
    checked in one union of anti-joins on their distinct values, each stopping
    at the first dangling one. Only a few flags reach the driver.
    """
    problems = []
    missing = None
    for c in spec.required:
        e = F.col(c).isNull()
        missing = e if missing is None else missing | e
    if df.agg(F.max(missing)).first()[0]:
        problems.append(f"{name}: required value missing")
    _, repeated = split_repeated(df.select(*spec.key), spec.key)
    if not repeated.groupBy(*spec.key).agg(F.count("*").alias("_n")).filter("_n > 1").isEmpty():
        problems.append(f"{name}: repeated key {spec.key}")
    probes = []
    for i, (col, parent, pcol) in enumerate(spec.references):
        path = (parents or {}).get(parent) or store.table_path(root, parent)
        rows = spark.read.parquet(path).select(F.col(pcol).alias("_p"))
        dangling = df.filter(F.col(col).isNotNull()).select(col).distinct().join(rows, F.col(col) == F.col("_p"), "left_anti")
        probes.append(dangling.select(F.lit(i).alias("ref")).limit(1))
    if probes:
        found = probes[0]
        for p in probes[1:]:
            found = found.unionByName(p)
        for row in found.collect():
            col, parent, _ = spec.references[row.ref]
            problems.append(f"{name}: {col} has no row in {parent}")
    return problems


def load_monitoring_model(spark: SparkSession, survey: DataFrame, taxa: DataFrame, breeding: DataFrame,
                          root: str, tables: list[str] | None = None, year: int = CURRENT_RELEASE) -> DataFrame:
    """Writes the model tables below `root`, parents first, skipping tables already complete.

    `tables` limits the load to some tables (their parents must be complete).
    Rejected observations and points without a position are written beside
    the model. Returns (table_name, row_count) of the tables present.

    Each table reads the columns it needs from `survey`, so a survey that is costly to compute should be written before.
    """
    specs = model_specs(survey, taxa, breeding, year)
    pending = [n for n in specs if (tables is None or n in tables) and not store.table_complete(spark, root, n)]
    # Staged tables are invisible until committed, so all pending tables are staged and checked
    # concurrently (Spark runs jobs from several threads side by side); they are then published
    # parents first, and the first table that failed its checks stops the load.
    with ThreadPoolExecutor(max_workers=max(1, min(len(pending), 4))) as pool:
        staged = dict(zip(pending, pool.map(lambda n: store.stage_table(specs[n].build(), root, n), pending)))
        problems = dict(zip(pending, pool.map(
            lambda n: check_table(spark, n, spark.read.parquet(staged[n]), specs[n], root, staged), pending)))
    for name in pending:
        if problems[name]:
            raise LoadCheckFailed("; ".join(problems[name]))
        store.commit_table(spark, staged[name], root, name)
    if tables is None:
        if not store.table_complete(spark, root, "rejected_observation"):
            store.write_table(spark, M.rejected_observations(survey, taxa, year), root, "rejected_observation")
        if not store.table_complete(spark, root, "point_without_position"):
            pts = store.read_table(spark, root, "monitoring_point")
            store.write_table(spark, pts.filter(F.col("latitude").isNull() | F.col("longitude").isNull()), root,
                              "point_without_position")
    return table_counts(spark, root, MONITORING_TABLES + ["rejected_observation"])


def conflicting_points(survey: DataFrame) -> DataFrame:
    """Points that the model can't hold: those without a position, and all that share one."""
    points = M.extract_points(survey).select(*POINT_KEY, "latitude", "longitude")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    shared = points.filter(located).groupBy("latitude", "longitude").agg(F.count("*").alias("points")).filter("points > 1")
    reason = F.when(~located, "no position").when(F.col("points").isNotNull(), "position shared with another point")
    return points.join(shared, ["latitude", "longitude"], "left").withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *POINT_KEY, "latitude", "longitude", "reason")


def load_cleaned_survey(spark: SparkSession, cleaned: DataFrame, taxa: DataFrame, breeding: DataFrame, root: str) -> DataFrame:
    """Sets conflicting points aside with all their rows, for a person to review, and loads the rest.

    `review_point` and `review_row` hold what was set aside. Breeding flags are loaded for
    loaded units only. Returns (table_name, row_count) of all tables.
    """
    store.write_table(spark, conflicting_points(cleaned), root, "review_point")
    points = store.read_table(spark, root, "review_point")
    review = sent_if_small(points.select(*[F.col(k).alias(f"_r_{k}") for k in POINT_KEY]))
    clear, suspect = set_apart(cleaned, POINT_KEY, points.select(fingerprint(POINT_KEY)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in POINT_KEY])
    store.write_table(spark, suspect.join(review, same, "left_semi"), root, "review_row")
    loaded = staged(clear.unionByName(suspect.join(review, same, "left_anti")), "loaded_rows")
    load_monitoring_model(spark, loaded, taxa, breeding.join(loaded.select("unit").distinct(), "unit", "left_semi"), root)
    return table_counts(spark, root, MONITORING_TABLES + ["rejected_observation", "review_point", "review_row"])


def table_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of the complete tables, counted in one job."""
    parts = [store.read_table(spark, root, n).agg(F.count("*").alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names if store.table_complete(spark, root, n)]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.createDataFrame(out.collect(), "table_name string, row_count bigint")


def clear_monitoring_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Empties the model tables children first, keeping their schemas; missing tables are skipped."""
    order = list(reversed(tables or MONITORING_TABLES))
    report = []
    for name in order:
        if not store.table_complete(spark, root, name):
            report.append((name, None, None))
            continue
        current = store.read_table(spark, root, name)
        before = current.count()
        empty = spark.createDataFrame([], current.schema)
        store.replace_table(spark, empty, root, name)
        report.append((name, before, store.read_table(spark, root, name).count()))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")


# Natural keys of the tables that only ever gain rows in incremental loads.
NATURAL_KEYS = {
    "monitoring_unit": ["unit_id"],
    "monitoring_subunit": ["subunit_id"],
    "monitoring_site": ["site_id"],
    "monitoring_event": ["event_id"],
    "species_observation": ["observation_id"],
    "species_breeding_relationship": ["relationship_id"],
}


def upsert_batch(spark: SparkSession, batch: DataFrame, taxa: DataFrame, breeding: DataFrame, root: str,
                 batch_name: str, year: int = CURRENT_RELEASE) -> None:
    """Adds one batch of survey rows: inserts entities with new natural keys, widens campaign years
    and moves points to their latest position.

    Each table's new rows go to their own part folder, written all or nothing;
    rows already there add nothing, late rows of a batch are added. Observation ids are record id plus
    occurrence, so a batch loaded twice adds no observation. Campaigns and
    points are merged with the existing rows and replaced atomically, since a
    later year widens a campaign and can move a point.
    """
    specs = model_specs(batch, taxa, breeding, year)
    for name, keys in NATURAL_KEYS.items():
        part = f"{name}/batch={batch_name}"
        new = specs[name].build()
        if store.table_complete(spark, root, name):
            new = without(new, store.read_table(spark, root, name), keys)
        if store.table_complete(spark, root, part):  # late rows of a batch get a part of their own
            if new.isEmpty():
                continue
            part = f"{part}-{uuid.uuid4().hex[:12]}"
        store.write_table(spark, new, root, part)
    campaigns = M.extract_campaigns(batch)
    if store.table_complete(spark, root, "monitoring_campaign"):
        old = store.read_table(spark, root, "monitoring_campaign")
        campaigns = (old.unionByName(campaigns).groupBy("campaign_id", "campaign_code")
                     .agg(F.min("start_year").alias("start_year"), F.max("end_year").alias("end_year")))
    store.replace_table(spark, campaigns, root, "monitoring_campaign")
    points = specs["monitoring_point"].build()
    if store.table_complete(spark, root, "monitoring_point"):
        points = M.merge_points(store.read_table(spark, root, "monitoring_point"), points)
    store.replace_table(spark, points, root, "monitoring_point")


def upsert_yearly_batches(spark: SparkSession, survey: DataFrame, taxa: DataFrame, breeding: DataFrame,
                          root: str, year: int = CURRENT_RELEASE) -> DataFrame:
    """Loads the survey one year at a time, ascending; the result equals one full load."""
    years = [r[0] for r in survey.select("year").distinct().orderBy("year").collect()]
    for y in years:
        upsert_batch(spark, survey.filter(F.col("year") == y), taxa, breeding, root, str(y), year)
    return store.read_table(spark, root, "monitoring_campaign").select("campaign_code", "start_year", "end_year")
