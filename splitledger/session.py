"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the pipelines are tuned for.  Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at runtime (skew included); UTC keeps
# timestamp_ntz and date arithmetic free of zone shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "splitledger",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and stored tables go there, so they survive the loss of any
    executor.  When the setting is missing on a local session (tests, a
    laptop) a fresh folder is made and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId)
    if not value:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="splitledger-")
        _LOCAL_DIRS[sc.applicationId] = value
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(value, "checkpoints"))
    return value


# Folders made for local sessions that had no spark.checkpoint.dir, per application.
_LOCAL_DIRS: dict[str, str] = {}


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "intermediate"):
    """Write ``df`` once to the shared folder and continue from the written copy.

    Used where a result feeds several branches of a plan (so it is computed
    once, not once per branch) and to cut long lineage: a lost executor then
    re-reads the written files instead of recomputing from the raw exports.
    A plain Parquet write computes the rows a single time, where an
    RDD checkpoint would compute them once to count and again to save.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
