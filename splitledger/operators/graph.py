"""Connected components of large graphs with DataFrames.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
group-by and a join, the edge set never grows, and the number of rounds is
O(log^2 n) however long a chain is.  When the rounds stop changing the edges,
every node points at the smallest node of its component.

Later rounds turn a component into a star around one hub.  The minimums of a
round are written before they are joined, so both join sides come from plain
shuffles and adaptive execution can split the hub's rows over several tasks.
Written rounds also keep the lineage short when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.session import materialize

MAX_ROUNDS = 200


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without loops or repeats."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components")
    return both.where("v > u").join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum among them."""
    mins = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "components")
    linked = edges.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(mins.select("u", F.col("m").alias("v")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", "u", F.lit(1)))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node: component = smallest node connected to it.

    ``nodes`` has one column ``node``; ``edges`` has columns ``u`` and ``v``
    of the same type.  Isolated nodes are their own component.
    """
    current = materialize(_normalize(edges), "components")
    before = _fingerprint(current)
    for _ in range(MAX_ROUNDS):
        if before[0] == 0:
            break
        large = materialize(_normalize(_large_star(current)), "components")
        current = materialize(_normalize(_small_star(large)), "components")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.least(F.coalesce("component", "node"), F.col("node")).alias("component")))


def add_edges(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes whose component new edges change, new nodes included.

    ``stored`` holds ``(node, component)`` as ``connected_components`` gives it.
    Only the components that new edges touch are searched, each as one node, so
    the work of the rounds follows the new edges and not the stored graph.
    """
    ends = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    known = stored.select("node", F.col("component").alias("_stored"))
    placed = materialize(ends.join(known, "node", "left").select(
        "node", F.coalesce("_stored", "node").alias("old"), F.col("_stored").isNull().alias("new")), "edge-ends")
    u, v = (placed.select(F.col("node").alias(end), F.col("old").alias(f"_{end}")) for end in "uv")
    between = edges.join(u, "u").join(v, "v").select(F.col("_u").alias("u"), F.col("_v").alias("v"))
    merged = materialize(connected_components(placed.select(F.col("old").alias("node")).distinct(), between)
                         .select(F.col("node").alias("old"), "component"), "merged-components")
    moved = stored.select("node", F.col("component").alias("old")).join(merged.where("old != component"), "old")
    return moved.select("node", "component").unionByName(placed.where("new").join(merged, "old").select("node", "component"))
