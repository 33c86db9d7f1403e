"""Writing model tables as Parquet folders, all or nothing.

Each table is written to a staging folder beside its final place and then
renamed into place with the Hadoop file system of the target, so a reader
never sees a half-written table and a stopped load can be restarted: tables
whose final folder exists are complete and are skipped, and stale staging
folders left by a stopped writer are ignored. The target needs folder renames
that happen at once, as on HDFS; plain object stores copy file by file.

Replacing a table moves its old content to `_retired`, where it stays until
someone removes it. If a writer stopped before the new content was in place,
the next look at the table moves the old content back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, root: str, table: str) -> bool:
    """A table is complete when its final folder exists (it only appears by rename after a full write)."""
    return exists(spark, table_path(root, table)) or _restore(spark, root, table)


def _retired_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/_retired/{table}"


def _restore(spark: SparkSession, root: str, table: str) -> bool:
    """Moves a table's last retired content back into place; False if it has none."""
    fs, folder = _fs(spark, _retired_folder(root, table))
    if not fs.exists(folder):
        return False
    versions = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("until-")]
    if not versions:
        return False
    _, final = _fs(spark, table_path(root, table))
    return bool(fs.rename(max(versions, key=lambda path: path.getName()), final))


def stage_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> str:
    """Writes a table's rows to a fresh staging folder, not yet visible as the table."""
    staging = f"{root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging


def write_table(spark: SparkSession, df: DataFrame, root: str, table: str,
                partition_by: list[str] | None = None) -> str:
    """Writes a table atomically: to a fresh staging folder, then renamed into place."""
    return commit_table(spark, stage_table(df, root, table, partition_by), root, table)


def commit_table(spark: SparkSession, staging: str, root: str, table: str) -> str:
    """Moves a staged table into place with one rename."""
    final = table_path(root, table)
    fs, dst = _fs(spark, final)
    _, src = _fs(spark, staging)
    parent = dst.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {staging} to {final}")
    return final


def replace_table(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Replaces a table's content; a stop at any moment leaves the old or the new content whole."""
    final = table_path(root, table)
    staging = f"{root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, dst = _fs(spark, final)
    _, src = _fs(spark, staging)
    if fs.exists(dst):
        _, old = _fs(spark, f"{_retired_folder(root, table)}/until-{time.time_ns():020d}")
        fs.mkdirs(old.getParent())
        if not fs.rename(dst, old):
            raise RuntimeError(f"could not retire {final}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {staging} to {final}")
    return final


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))
