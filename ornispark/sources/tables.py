"""Reading the input tables and finding the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "survey_rows",
    "correction_rules",
    "taxonomy_releases",
    "release_crosswalk",
    "trait_sheet",
    "label_map",
    "spelling_fixes",
    "interaction_sheet",
    "breeding_sheet",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame; columns and filters are pruned and pushed to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> None:
    """Registers the input tables as temporary views under their own names."""
    for name in names or TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Iterative jobs cut their lineage there and model tables are written below it.
    The setting must be present: a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "ornispark", f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back, so that each later use reads only its columns."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
