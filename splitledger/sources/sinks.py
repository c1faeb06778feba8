"""Sinks: staging views and atomically replaced stored tables.

A stored table lives in a folder with two parts:

* ``_versions/<version>/`` - each complete write of the table, never modified;
* ``_commits/``            - a small Parquet log, one row per finished write.

A write puts the whole new version in its own folder first and appends its
commit row only after Spark's job commit succeeded.  Readers take the newest
committed version, so they never see a half-written table, and files left by
a stopped run are never read: rerunning simply writes and commits a new
version (idempotent full refresh).  Old versions are left for the storage's
retention policy; nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.session import shared_dir

COMMIT_SCHEMA = "version string, committed_at_ns long, rows long"
PARTITION_COMMIT_SCHEMA = "version string, committed_at_ns long, folders map<int, string>"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` without storing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df


def warehouse_dir(spark: SparkSession, warehouse: str | None = None) -> str:
    """Where stored tables live: the given folder or ``<shared folder>/warehouse``."""
    return warehouse or os.path.join(shared_dir(spark), "warehouse")


def publish_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as a new version of the table at ``location`` and commit it.

    Returns the folder of the committed version.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(location, "_versions", version)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    commit = spark.createDataFrame([(version, time.time_ns(), rows)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(os.path.join(location, "_commits"))
    return path


def current_version_path(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest committed version, or None if nothing was committed."""
    commits_path = os.path.join(location, "_commits")
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(commits_path)
        newest = commits.orderBy(F.col("committed_at_ns").desc(), F.col("version").desc()).first()
    except Exception as err:  # no commit log yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return None if newest is None else os.path.join(location, "_versions", newest["version"])


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """The newest committed version of a stored table."""
    path = current_version_path(spark, location)
    if path is None:
        raise FileNotFoundError(f"no committed version of the table at {location}")
    return spark.read.parquet(path)


def publish_partitions(df: DataFrame, location: str, column: str, values: Sequence[int] | None = None) -> DataFrame:
    """Store ``df`` partitioned by the integer ``column``, and return the whole table as it then stands.

    With ``values``, ``df`` replaces only those partitions, and one that ``df``
    has no rows for goes; otherwise it replaces the table.  Every write gets a
    folder of its own, and its commit row says which folder holds each
    partition, so untouched partitions are neither copied nor read.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(column).parquet(os.path.join(location, "_versions", version))
    written = spark.read.schema(df.schema).parquet(os.path.join(location, "_versions", version))
    folders = {} if values is None else {k: v for k, v in _partition_folders(spark, location).items() if k not in values}
    folders |= {row[0]: version for row in written.select(column).distinct().collect()}
    commit = spark.createDataFrame([(version, time.time_ns(), folders)], PARTITION_COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(os.path.join(location, "_commits"))

    table = spark.createDataFrame([], df.schema)
    for held in sorted(set(folders.values())):
        root = os.path.join(location, "_versions", held)
        paths = [os.path.join(root, f"{column}={k}") for k, v in folders.items() if v == held]
        table = table.unionByName(spark.read.schema(df.schema).option("basePath", root).parquet(*paths))
    return table


def _partition_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """Which version folder holds each partition, by the newest commit."""
    try:
        commits = spark.read.schema(PARTITION_COMMIT_SCHEMA).parquet(os.path.join(location, "_commits"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    newest = commits.orderBy(F.col("committed_at_ns").desc(), F.col("version").desc()).first()
    return newest["folders"] if newest else {}
