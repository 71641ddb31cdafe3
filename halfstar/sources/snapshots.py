"""Saved tables that are replaced atomically.

A saved table is a folder of *versions*. Each write goes to a new version folder
``v=<millis>-<random>``; only after Spark's job commit has put every file in
place is the version's name appended to the table's commit log (``commits``, a
small JSON table). Readers take the newest version named in the log. So a rerun
replaces the table as a whole (overwrite, never append), a run stopped midway
leaves no partial table visible, and the previous version stays readable until
the new one commits. Old versions are left in place for a retention job to
remove; nothing here deletes a path.

Only Spark's own readers and writers are used, so this works on any file system
Spark can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


COMMITS = "commits"
COMMIT_SCHEMA = "version string, committed_at timestamp"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it; returns its path."""
    spark = df.sparkSession
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    name = path.rsplit("/", 1)[1]
    (spark.createDataFrame([(name,)], "version string")
     .select("version", F.current_timestamp().alias("committed_at"))
     .coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{COMMITS}"))
    return path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of the table at ``root``, oldest first."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{COMMITS}").select("version").collect()
    except AnalysisException:
        return []
    names = sorted({r["version"] for r in log if r["version"]})
    return [f"{root.rstrip('/')}/{n}" for n in names]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table, or ``None`` if there is none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_partitioned_snapshot(df: DataFrame, root: str, split_col: str = "split") -> DataFrame:
    """Write rows as a new version partitioned by ``split_col``; return them read back.

    The read-back keeps every value, null and text exactly as written; filtering
    it on ``split_col`` prunes to that split's folder.
    """
    spark = df.sparkSession
    path = write_version(df, root, [split_col])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_split(spark: SparkSession, root: str, split: str, split_col: str = "split", schema=None) -> DataFrame | None:
    """Rows of one split of the newest committed version, without the split column.

    An empty table has no file to take a schema from, so name it where that can be.
    """
    df = read_latest(spark, root, schema)
    if df is None:
        return None
    return df.filter(F.col(split_col) == split).drop(split_col)
