"""The cleaning pipeline of a survey file: repairs, then position cleaning,
then name unification, as one lazy plan whose outputs are written once.

The cleaned rows and every report (rule hits, flagged points, snap audit,
summary counts, name audit, cross-site cells) are sibling DataFrames of the
same plan; the survey rows are persisted once so that the reports do not
re-read and re-repair the source.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.operators import corrections, spatial
from ornispark.schema import SURVEY_COLUMNS
from ornispark.sources import model_store as store
from ornispark.sources.tables import staged


class FlaggedPointsFound(RuntimeError):
    """Raised when position cleaning flags points that need a person's decision."""


@dataclass
class CleaningRun:
    rows: DataFrame
    reports: dict[str, DataFrame]


def clean_survey(survey: DataFrame, rules: DataFrame, threshold_m: float = 100.0,
                 precision: float = 1e-4, impute_year: int = 2012) -> CleaningRun:
    repaired = corrections.repair(survey, rules, impute_year=impute_year)
    marked = staged(repaired.rows, "imputed")
    imputed = corrections.counted_marks(marked, corrections.IMPUTED)
    positions = spatial.clean_point_positions(marked.drop(*[mark for _, _, mark in corrections.IMPUTED]), threshold_m)
    unified = spatial.unify_point_names(positions.rows.drop("point_class"), precision)
    return CleaningRun(
        rows=unified.rows,
        reports={
            "correction_stats": repaired.stats,
            "imputation_stats": imputed,
            "flagged_points": positions.flagged,
            "snap_audit": positions.audit,
            "cleaning_summary": positions.summary,
            "name_audit": unified.audit,
            "cross_site_conflicts": unified.cross_site,
        },
    )


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """(stage, metric, value) for every stage of a written cleaning run, zeros included.

    Reads the run's small reports, and of the cleaned rows only whether each was renamed.
    """
    stats = store.read_table(spark, root, "correction_stats")
    plain = stats.filter(F.col("rule_id").isNull()).select(F.col("step").alias("stage"), "metric", F.col("hits").alias("value"))
    by_rule = stats.filter(F.col("rule_id").isNotNull())
    steps = spark.createDataFrame([("rule_batch",), ("near_position",)], "step string")  # a step may have no rules
    rules = steps.join(by_rule, "step", "left").groupBy("step").agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.count_if(F.col("hits") == 0).alias("idle_rules"))
    rules = rules.unpivot("step", ["hits", "idle_rules"], "metric", "value").withColumnRenamed("step", "stage")
    positions = store.read_table(spark, root, "cleaning_summary").select(F.lit("positions").alias("stage"), "metric", "value")
    cells = store.read_table(spark, root, "name_audit").agg(F.count("*").alias("value")).select(F.lit("names").alias("stage"), F.lit("conflict_cells").alias("metric"), "value")
    rows = store.read_table(spark, root, "cleaned_rows").select("renamed", F.lit(True).alias("kept"))
    written = corrections.counted_marks(rows, [("names", "rows_renamed", "renamed"), ("output", "rows", "kept")])
    return reduce(DataFrame.unionByName, [plain, rules, store.read_table(spark, root, "imputation_stats"), positions, cells, written])


def output_columns(df: DataFrame) -> list[str]:
    """Survey columns in file order, then the columns cleaning adds."""
    base = [c for c, _ in SURVEY_COLUMNS if c in df.columns]
    return base + [c for c in df.columns if c not in base]


def write_cleaning_run(spark: SparkSession, run: CleaningRun, root: str, fail_on_flagged: bool = False) -> str:
    """Writes the cleaned rows and all reports below `root`; optionally fails when points were flagged."""
    cleaned = run.rows.select(*output_columns(run.rows))
    store.write_table(spark, cleaned, root, "cleaned_rows")
    for name, report in run.reports.items():
        out = report.withColumn("positions", F.to_json("positions")) if "positions" in report.columns else report
        store.write_table(spark, out, root, name)
    if "imputation_stats" in run.reports:
        store.write_table(spark, run_report(spark, root), root, "run_report")
    if fail_on_flagged and not store.read_table(spark, root, "flagged_points").isEmpty():
        raise FlaggedPointsFound(f"flagged points listed in {root}/flagged_points")
    return store.table_path(root, "cleaned_rows")
