"""Entity resolution over names: client-name clusters and recruiter teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import strip_unicode
from splitledger.operators.graph import add_edges, connected_components
from splitledger.session import materialize

CLUSTER_STATE = "node string, component string, rows long"


def _star_edges(pairs: DataFrame, group: str, node: str) -> DataFrame:
    """Link every node of a group to the group's smallest node (no all-pairs blow-up)."""
    distinct = pairs.select(group, node).distinct()
    hub = distinct.groupBy(group).agg(F.min(node).alias("_hub"))
    return distinct.join(hub, group).select(F.col(node).alias("u"), F.col("_hub").alias("v")).where(
        F.col("u") != F.col("v"))


def client_name_clusters(raw: DataFrame) -> DataFrame:
    """Client spellings linked by normalization or by a shared job order, closed transitively."""
    named = raw.where(F.col("client_name").isNotNull()).select("client_name", "job_order_number")
    nodes = named.groupBy(F.col("client_name").alias("node")).agg(F.count(F.lit(1)).alias("rows"))
    by_norm = _star_edges(named.withColumn("_k", F.lower(strip_unicode(F.col("client_name")))), "_k", "client_name")
    by_job = _star_edges(named.where(F.col("job_order_number").isNotNull()), "job_order_number", "client_name")
    comps = connected_components(nodes.select("node"), by_norm.unionByName(by_job))
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sized, "component").join(nodes, "node")
            .select(F.col("node").alias("client_name"), F.col("component").alias("cluster_id"),
                    "cluster_size", "rows"))


def merge_client_clusters(stored: DataFrame, submissions: DataFrame) -> DataFrame:
    """The rows of the stored clusters (``CLUSTER_STATE``) that new submissions add or change.

    Spellings, their normalized forms and job orders are all nodes, marked 0, 1
    and 2, so a new spelling meets earlier ones through a form or job order that
    they share, without a look at earlier submissions.
    """
    named = submissions.where(F.col("client_name").isNotNull()).select(F.concat(F.lit("0"), "client_name").alias("u"), F.array(
        F.concat(F.lit("1"), F.lower(strip_unicode(F.col("client_name")))),
        F.concat(F.lit("2"), F.col("job_order_number").cast("string"))).alias("links"))
    edges = materialize(named.select("u", F.explode("links").alias("v")).where("v IS NOT NULL").distinct(), "client-links")
    added = named.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("added"))
    moved = add_edges(stored.select("node", "component"), edges).withColumnRenamed("component", "moved")
    return (moved.join(added, "node", "full").join(stored, "node", "left")
            .select("node", F.coalesce("moved", "component").alias("component"),
                    (F.coalesce("rows", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("rows")))


def clusters_of(stored: DataFrame) -> DataFrame:
    """Stored clusters in the columns of ``client_name_clusters``."""
    names = stored.where(F.col("node").startswith("0"))
    sized = names.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return names.join(sized, "component").select(
        F.expr("substring(node, 2)").alias("client_name"), F.expr("substring(component, 2)").alias("cluster_id"), "cluster_size", "rows")


def recruiter_teams(detail: DataFrame) -> DataFrame:
    """Recruiters connected through shared invoices, as connected components."""
    credits = detail.select("form_response_pk", "recruiter_name").distinct()
    nodes = credits.groupBy(F.col("recruiter_name").alias("node")).agg(F.count(F.lit(1)).alias("invoices"))
    edges = _star_edges(credits, "form_response_pk", "recruiter_name")
    comps = connected_components(nodes.select("node"), edges)
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("team_size"))
    return (comps.join(sized, "component").join(nodes, "node")
            .select(F.col("node").alias("recruiter_name"), F.col("component").alias("team_id"),
                    "team_size", "invoices"))

