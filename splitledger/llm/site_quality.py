"""Document quality from a text classifier and the record of the document's site.

A classifier gives each document log odds of being worth keeping.  Sites speak
too: the mean probability of a host is shrunk toward the corpus mean, and that
of a path toward its host, each by as much as the variation between groups
warrants (empirical Bayes), so a site with few documents changes little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm import evidence
from splitledger.operators.joins import broadcast_if_small

SAMPLE_ROWS = 10_000  # labelled documents that the classifier is fitted on, chosen by a hash of their ids
LEAST_LOG_ODDS = 1.0
SITE_WEIGHT = 0.5


def fit_classifier(docs: DataFrame, labels: DataFrame, good: F.Column, key: str = "doc_id", text: str = "text",
                   sample_rows: int = SAMPLE_ROWS) -> evidence.Model:
    """Fit on at most ``sample_rows`` labelled documents; ``good`` is a condition on the labels.

    Labels without a key or a document are passed over, and an unknown label
    counts as not good.  Without any labelled document the model favours
    every text.
    """
    some = (labels.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.coalesce(good, F.lit(False)).cast("double").alias("good"))
            .orderBy(F.xxhash64("_key"), "_key", "good").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = evidence.features_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.ListArray.from_arrays(pa.array(x.bounds, pa.int32()), pa.array(x.buckets, pa.int32())),
                 pa.array(list(x.shapes), pa.list_(pa.float64()))], names=["good", "buckets", "shapes"])

    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(some), "_key").select("good", "text")
            .mapInArrow(run, "good double, buckets array<int>, shapes array<double>").toArrow())
    if not rows.num_rows:
        return evidence.Model(np.zeros(evidence.BUCKETS), np.zeros(evidence.SHAPES), 10.0)
    buckets = rows.column("buckets").combine_chunks()
    x = evidence.Features(np.concatenate([[0], np.cumsum(buckets.value_lengths().to_numpy())]),
                          buckets.flatten().to_numpy().astype(np.int64), np.stack(rows.column("shapes").to_numpy()))
    return evidence.train(x, rows.column("good").to_numpy())


def add_evidence(df: DataFrame, model: evidence.Model, text: str = "text", name: str = "text_log_odds") -> DataFrame:
    """Add the classifier's log odds for the whole text; all other columns stay."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    own = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.margins(batch.column(text)))],
                                                 names=[*batch.schema.names, name])

    return own.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), f"`{name}` double"]))


def _shrunk(total: F.Column, n: F.Column, mean: F.Column, strength: F.Column) -> F.Column:
    return (total + mean * strength) / (n + strength)


def _log_odds(p: F.Column) -> F.Column:
    return F.log((p + 1e-6) / (1 - p + 1e-6))


def site_records(scored: DataFrame, host: str, path: str) -> DataFrame:
    """``(host, path, site_log_odds)``: how far each path's posterior lies from the corpus mean, in log odds.

    Null hosts and paths are groups like any other.
    """
    p = 1 / (1 + F.exp(-F.col("text_log_odds")))
    paths = (scored.groupBy(F.col(host).alias("host"), F.col(path).alias("path"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("s")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    every = hosts.agg(F.sum("host_n").alias("all_n"), F.sum("host_s").alias("all_s"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("host_s") * F.col("host_s") / F.col("host_n")).alias("squares"))
    mean = F.col("all_s") / F.col("all_n")
    noise = F.greatest(mean * (1 - mean), F.lit(1e-6))
    # Method of moments: what the hosts' means vary beyond chance gives the prior's weight in documents.
    between = (F.col("squares") / F.col("all_n") - mean * mean) - noise * F.col("hosts") / F.col("all_n")
    strength = F.least(noise / F.greatest(between, F.lit(1e-6)), F.lit(1e4))
    joined = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"]).crossJoin(F.broadcast(every))  # one row
    host_mean = _shrunk(F.col("host_s"), F.col("host_n"), mean, strength)
    path_mean = _shrunk(F.col("s"), F.col("n"), host_mean, strength)
    return joined.select("host", "path", (_log_odds(path_mean) - _log_odds(mean)).alias("site_log_odds"))


def classify(scored: DataFrame, records: DataFrame, host: str, path: str, site_weight: float = SITE_WEIGHT,
             least_log_odds: float = LEAST_LOG_ODDS) -> DataFrame:
    """Add ``log_odds`` (text and site together) and ``good`` to documents with ``text_log_odds``."""
    sites = broadcast_if_small(records.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "site_log_odds"))
    joined = scored.drop("site_log_odds", "log_odds", "good").join(
        sites, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")), "left").drop("_host", "_path")
    return (joined.withColumn("log_odds", F.col("text_log_odds") + site_weight * F.coalesce("site_log_odds", F.lit(0.0)))
            .withColumn("good", F.col("log_odds") >= least_log_odds))
