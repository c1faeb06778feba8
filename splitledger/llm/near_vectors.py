"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to the signs of its projections on random
directions and sorts the vectors by these bits.  Near vectors agree in most
signs, so they tend to stand close together in some pass.  The sorted order is
cut into tiles that overlap by ``REACH`` places, and all vectors of a tile are
compared, so any two that stand at most ``REACH`` places apart meet.

Two vectors at an angle ``a`` agree in a sign with the chance ``1 - a / pi``,
whatever the data.  The first pass measures in how many leading signs a vector
must agree with another for the two to meet: few among few vectors, many where
vectors crowd in one direction.  The number of passes follows from that and
``RECALL``.  Verified pairs of all passes are joined to groups, and each group
is searched completely, in tiles of bounded size, so that links within a group
don't depend on the passes.  Equal vectors are compared once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.operators.graph import connected_components
from splitledger.operators.rows import number_rows
from splitledger.session import materialize

RECALL = 0.999  # of pairs just at the least cosine
BITS = 60
TILE = 2_048
REACH = 512
ROUND = 8  # passes made, and written, at a time


def passes_for(depths: dict[int, int], least_cosine: float) -> int:
    """How many passes bring a pair at the least cosine into one tile with the chance ``RECALL``.

    ``depths`` counts vectors by the number of leading signs in which a pair
    has to agree to meet for certain.
    """
    agree = 1 - math.acos(max(-1.0, min(1.0, least_cosine))) / math.pi
    once = np.array([agree ** d for d in depths])
    share = np.array(list(depths.values()), float) / max(1, sum(depths.values()))
    passes = 1
    while share @ (1 - once) ** passes > 1 - RECALL:
        passes += 1
    return passes


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _normal(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors of length one, with two hashes that equal vectors share; those that link with nothing are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch.column("v").flatten(), np.cumsum(batch.column("v").value_lengths().to_numpy())
            if not len(values):
                continue
            starts, v = np.concatenate([[0], ends[:-1]]), values.fill_null(float("nan")).to_numpy()
            largest = np.maximum.reduceat(np.abs(v), starts)  # NaN where a component is
            good = np.isfinite(largest) & (largest > 0)
            scaled = v[np.repeat(good, ends - starts)] / np.repeat(largest[good], (ends - starts)[good])
            offsets = np.concatenate([[0], np.cumsum((ends - starts)[good])])
            norm = np.sqrt(np.add.reduceat(scaled * scaled, offsets[:-1])) if len(scaled) else scaled
            unit = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(scaled / np.repeat(norm, np.diff(offsets))))
            yield pa.RecordBatch.from_arrays([batch.column("vec").filter(pa.array(good)), unit], names=["vec", "unit"])

    plain = df.select(F.col(key).cast("long").alias("vec"), F.col(vector).cast("array<double>").alias("v"))
    return (plain.where("vec IS NOT NULL AND size(v) > 0").mapInArrow(run, "vec long, unit array<double>")
            .withColumn("hash", F.xxhash64("unit")).withColumn("hash2", F.xxhash64(F.lit(1), "unit")))


def _hashed(vectors: DataFrame, passes: range) -> DataFrame:
    """``(pass, bits, vec)``: the signs of every vector in each pass, as a sortable number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        for batch in batches:
            sizes = batch.column("unit").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = pa.array(np.flatnonzero(sizes == size))
                units, vecs = _matrix(batch.column("unit").take(own)), batch.column("vec").take(own)
                for number in passes:
                    directions = np.random.default_rng([number, int(size)]).standard_normal((int(size), BITS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(units), number, np.int32)), pa.array((units @ directions > 0) @ weights), vecs],
                        names=["pass", "bits", "vec"])

    return vectors.select("vec", "unit").mapInArrow(run, "pass int, bits long, vec long")


def _near(units: np.ndarray, least: float) -> np.ndarray:
    near = np.zeros((len(units), len(units)), bool)
    for at in range(0, len(units), 512):
        block = units[at:at + 512] @ units[at:].T >= least
        near[at:at + 512, at:] = block
        near[at:, at:at + 512] = block.T
    return near


def _spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few links as join the sets that all links of the matrix join."""
    seen = near.sum(axis=1) <= 1
    for root in np.flatnonzero(~seen).tolist():
        if seen[root]:
            continue
        seen[root], edge = True, np.array([root])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & ~seen)
            seen[edge] = True
            yield from ((root, other) for other in edge.tolist())


def _depths(bits: np.ndarray, reach: int) -> np.ndarray:
    """Leading signs that only vectors within reach of each place share; 0 where the order ends within reach."""
    same = BITS - np.frexp((bits[:-reach] ^ bits[reach:]).astype(np.float64))[1].astype(np.int64)
    return np.concatenate([same + 1, np.zeros(min(reach, len(bits)), np.int64)])


def _pass_links(vectors: DataFrame, rows: int, passes: range, least: float) -> DataFrame:
    """``(u, v)`` links found in these passes, and ``(depth, n)`` counts of vectors by the signs they have to share.

    A vector that is near much of its surroundings is joined to them on many
    ways, so it has to share no more signs than one of ``rows`` vectors that lie
    in all directions alike.
    """
    tile, reach = TILE, REACH
    even = math.ceil(math.log2(max(1.0, rows / reach)))
    at = F.col("at") - 1
    home, place = F.floor(at / tile), at % tile
    spot = F.struct(home.alias("tile"), place.alias("place"))
    before = F.struct((home - 1).alias("tile"), (place + tile).alias("place"))
    placed = number_rows(_hashed(vectors, passes), ["pass", "bits", "vec"], "at", single_task_rows=0)
    placed = placed.select("vec", "bits", F.explode(F.when((place < reach) & (home > 0), F.array(spot, before)).otherwise(F.array(spot))).alias("s"))
    spots = placed.select("vec", "bits", "s.tile", "s.place").join(vectors.select("vec", "unit"), "vec")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids, sizes = table.column("vec").to_numpy(), table.column("unit").combine_chunks().value_lengths().to_numpy()
        links, crowd = [], np.zeros(len(ids), np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            near = _near(_matrix(table.column("unit").take(pa.array(own))), least)
            crowd[own] = near.sum(axis=1)
            links += [(int(ids[own[a]]), int(ids[own[b]])) for a, b in _spanning_links(near)]
        depths = _depths(table.column("bits").to_numpy(), reach)
        depths = np.where(crowd > reach // 2, np.minimum(depths, even), depths)[:tile]
        found, n = np.unique(depths, return_counts=True)
        none, nothing = [None] * len(found), [None] * len(links)
        return pa.table({"u": pa.array([a for a, _ in links] + none, pa.int64()), "v": pa.array([b for _, b in links] + none, pa.int64()),
                         "depth": pa.array(nothing + found.tolist(), pa.int32()), "n": pa.array(nothing + n.tolist(), pa.int64())})

    return materialize(spots.groupBy("tile").applyInArrow(compare, "u long, v long, depth int, n long"), "projection-passes")


def _count_links(vectors: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``(rep, near)``: how many vectors, copies and itself included, are near each one, tile by tile of its group."""
    sizes = materialize(groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "group-sizes")
    placed = (groups.withColumnRenamed("node", "vec").join(sizes, "component")
              .withColumn("tiles", F.ceil(F.col("members") / TILE).cast("int"))
              .withColumn("tile", F.pmod(F.xxhash64("vec"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    rows = vectors.join(placed, "vec").select(
        "vec", "unit", "copies", "component", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))

    def count(table: pa.Table) -> pa.Table:
        units, tile, copies = _matrix(table.column("unit")), table.column("tile").to_numpy(), table.column("copies").to_numpy()
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        total = np.zeros(len(units), np.int64)
        left, right = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
        for at in range(0, len(left), 500):
            some = left[at:at + 500]
            near = units[some] @ units[right].T >= least
            total[some] += near @ copies[right]
            if a != b:
                total[right] += copies[some] @ near
        return pa.table({"rep": table.column("vec"), "near": total})

    return rows.groupBy("component", "a", "b").applyInArrow(count, "rep long, near long").groupBy("rep").agg(F.sum("near").alias("near"))


def near_vector_groups(df: DataFrame, least_cosine: float, key: str = "vec_id", vector: str = "embedding", passes: int | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors of equal size are linked when their cosine, in double precision, is
    at least ``least_cosine``; ``component_id`` is the smallest key that found
    links lead to, and ``kept`` marks the vector that has it.  Vectors that are
    null, empty, zero or hold null or non-finite components have no links.  A
    row with a null key gets nulls; keys are taken to be unique.  Labels and
    other columns play no part.  Without ``passes``, their number follows from
    how closely the vectors crowd.
    """
    every = materialize(_normal(df, key, vector), "unit-vectors")
    copies = materialize(every.groupBy("hash", "hash2").agg(F.min("vec").alias("rep"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    vectors = materialize(every.select("vec", "unit").join(copies.select(F.col("rep").alias("vec"), "copies"), "vec"), "distinct-vectors")
    rows = vectors.count()
    found = _pass_links(vectors, rows, range(1), least_cosine)
    if rows <= TILE:
        passes = 1  # it compared all of them
    if passes is None:
        passes = passes_for(dict(found.where("depth IS NOT NULL").groupBy("depth").agg(F.sum("n")).collect()), least_cosine)
    for first in range(1, passes, ROUND):
        found = found.unionByName(_pass_links(vectors, rows, range(first, min(first + ROUND, passes)), least_cosine))
    edges = materialize(found.where("u IS NOT NULL").select("u", "v").distinct(), "vector-links")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = materialize(connected_components(nodes, edges), "vector-groups")
    linked = groups.join(_count_links(vectors, groups, least_cosine), F.col("node") == F.col("rep")).select("rep", "component", "near")
    sets = materialize(copies.join(linked, "rep", "left").select(
        "hash", "hash2", F.coalesce("component", "rep").alias("component"), (F.coalesce("near", "copies") - 1).alias("links")), "vector-sets")
    members = every.select("vec", "hash", "hash2").join(sets, ["hash", "hash2"]).select("vec", "component", "links")
    ids = df.select(F.col(key).cast("long").alias("vec_id"))
    return (ids.join(members, ids["vec_id"] == members["vec"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
