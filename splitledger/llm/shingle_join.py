"""Exact Jaccard join of documents on word shingles, as connected groups.

Two sets with a Jaccard similarity of at least s share at least
``s * max(sizes)`` shingles.  The join narrows the search in steps, none of
which loses a pair:

1. Documents with equal sets form one class; one stands for all.
2. Shingles are dealt over buckets, and each bucket counts for every set how
   many of its shingles some other set has too.  A set that shares less than
   ``s`` of its shingles can have no partner.
3. The rest index their rarest shared shingles only, just so many that any pair
   meets in one of the lists.  Sets that meet form a neighbourhood.
4. Each neighbourhood is searched by T-occurrence: for every set, the short
   inverted lists of its shingles are merged, the longest are probed by binary
   search for what the merge found (DivideSkip), and sets that reach the
   required overlap are linked.  Large neighbourhoods are cut into tiles, and
   every pair of tiles is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm.words import Words, mix, words_of
from splitledger.operators.graph import connected_components
from splitledger.operators.joins import broadcast_if_small
from splitledger.session import materialize

BUCKET_SHINGLES = 3_000_000  # shingles that one bucket holds on average
TILE_SETS = 2_000  # sets that are searched together, twice as many for a pair of tiles
MOST_NAMES = 1_000_000  # dealt sets that a task remembers before it starts afresh
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _combine(parts: list[np.ndarray]) -> np.ndarray:
    out = parts[0] + np.uint64(len(parts))
    for part in parts[1:]:
        out = mix(out * _STEP + part)
    return out


def _sets(words: Words, size: int) -> Iterator[np.ndarray]:
    h = words.hashes
    every = _combine([h[i:len(h) - size + 1 + i] for i in range(size)]) if len(h) >= size else h[:0]
    for lo, hi in zip(words.bounds, words.bounds[1:], strict=False):
        if hi - lo >= size:
            yield np.unique(every[lo:hi - size + 1])
        elif hi > lo:
            yield _combine([h[i:i + 1] for i in range(lo, hi)])
        else:
            yield h[:0]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes.

    A text with fewer words than ``size`` has its whole sequence as its only
    shingle; one without words has none.
    """
    for words in words_of(texts):
        yield from _sets(words, size)


def _name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """``(doc, n, name, check)``: size and two hashes of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _name(s), xxhash.xxh32_intdigest(s.tobytes())) for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(x, pa.int64()) for x in zip(*rows, strict=True))],
                                             names=["doc", "n", "name", "check"]) if rows else pa.RecordBatch.from_arrays(
                [pa.array([], pa.int64())] * 4, names=["doc", "n", "name", "check"])

    return docs.mapInArrow(run, "doc long, n long, name long, check long")


def _deal(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Every set's shingles by bucket: set names, shingles of each, and five bytes of every shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: set[int] = set()  # a task need not deal the copies of a set again
        for batch in batches:
            for words in words_of(batch.column("text")):
                fresh = {name: s for s in _sets(words, size) if (name := _name(s)) not in dealt and len(s)}
                if len(dealt) > MOST_NAMES:
                    dealt.clear()
                dealt.update(fresh)
                if not fresh:
                    continue
                sets = list(fresh.values())
                counts = np.array([len(s) for s in sets])
                names = np.array(list(fresh), np.int64)
                shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), counts)
                bucket = (shingles >> np.uint64(40)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                tails = shingles.view(np.uint8).reshape(-1, 8)[:, :5][order]
                rows = []
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    part = slice(edges[b], edges[b + 1])
                    held, each = np.unique(owner[order[part]], return_counts=True)
                    rows.append((b, names[held].tobytes(), each.astype(np.uint32).tobytes(), tails[part].tobytes()))
                if rows:
                    b, n, e, t = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(b, pa.int32()), *(pa.array(x, pa.binary()) for x in (n, e, t))],
                                                     names=["bucket", "names", "counts", "tails"])

    return docs.mapInArrow(run, "bucket int, names binary, counts binary, tails binary")


def _shared_counts(tails: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles (five bytes each) every owner shares with another one, for owners that share any.

    A shingle and its owner are sorted as one 64-bit number, which holds 24
    bits of the owner; if owners need more, shingles are taken in several turns.
    """
    width = max(24, int(owners.max(initial=0)).bit_length())
    turns = width - 24
    shared = np.zeros(int(owners.max(initial=0)) + 1, np.int64)
    for turn in range(1 << turns):
        mine = slice(None) if not turns else tails[:, 0] & ((1 << turns) - 1) == turn
        keys = np.zeros((len(owners[mine]), 8), np.uint8)
        keys[:, :5] = tails[mine]
        keys = keys.view(np.uint64).reshape(-1)
        keys >>= np.uint64(turns)
        keys <<= np.uint64(width)
        keys |= owners[mine]
        keys.sort()
        new = np.ones(len(keys), bool)  # documents with equal sets count once
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] >> np.uint64(width) == keys[:-1] >> np.uint64(width)
        several = keys[same[1:] | same[:-1]] & np.uint64((1 << width) - 1)
        shared += np.bincount(several.astype(np.int64), minlength=len(shared))
    held = np.flatnonzero(shared)
    return held, shared[held]


def _shared_in_bucket(table: pa.Table, parts: int) -> pa.Table:
    """How many shingles of this bucket each set has in common with some other set, packed by part of the names."""
    joined = {c: np.frombuffer(b"".join(table.column(c).to_pylist()), t)
              for c, t in (("names", np.int64), ("counts", np.uint32), ("tails", np.uint8))}
    every, which = np.unique(joined["names"], return_inverse=True)
    held, count = _shared_counts(joined["tails"].reshape(-1, 5), np.repeat(which.astype(np.uint32), joined["counts"]))
    held, count = every[held], count.astype(np.uint32)
    order = np.argsort(held % parts, kind="stable")
    held, count = held[order], count[order]
    edges = np.searchsorted(held % parts, np.arange(parts + 1))
    full = np.flatnonzero(np.diff(edges))
    packed = {c: [x[edges[i]:edges[i + 1]].tobytes() for i in full.tolist()] for c, x in (("names", held), ("counts", count))}
    return pa.table({"part": full} | {c: pa.array(x, pa.binary()) for c, x in packed.items()})


def _sum_part(table: pa.Table) -> pa.Table:
    """Add up what the buckets say about the sets of one part."""
    names = np.frombuffer(b"".join(table.column("names").to_pylist()), np.int64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
    held, which = np.unique(names, return_inverse=True)
    return pa.table({"name": held, "shared": np.bincount(which, counts, len(held)).astype(np.int64)})


def _alive_sets(docs: DataFrame, alive: DataFrame, size: int) -> DataFrame:
    """``(doc, n, shingles)`` of the documents that may have partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = list(shingle_sets(batch.column("text"), size))
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["doc", "n", "shingles"])

    return docs.join(broadcast_if_small(alive), "doc", "left_semi").mapInArrow(run, "doc long, n long, shingles array<long>")


def _neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """``(doc, hood)``: sets that meet in a list of their rarest shared shingles have one ``hood``."""
    rows = sets.select("doc", "n", F.explode("shingles").alias("shingle"))
    lists = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = materialize(rows.join(lists, "shingle"), "shared-shingles")
    needed = F.ceil(F.col("n") * percent / 100.0 - 1e-9)
    # With `needed` shingles in common, a pair meets before the last needed - 1 shingles of either set.
    order = F.array_sort(F.collect_list(F.struct("length", "shingle")))
    rarest = (shared.groupBy("doc", "n").agg(order.alias("order"))
              .withColumn("take", F.size("order") - needed.cast("int") + 1).where("take > 0")
              .select("doc", F.explode(F.slice("order", F.lit(1), F.col("take"))["shingle"]).alias("shingle")))
    rarest = materialize(rarest, "rarest-shingles")
    heads = materialize(rarest.groupBy("shingle").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("shingle", "head"), "list-heads")
    met = rarest.join(heads, "shingle").select(F.col("doc").alias("u"), F.col("head").alias("v"))
    nodes = met.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(nodes, met).select(F.col("node").alias("doc"), F.col("component").alias("hood"))


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j), i < j, of sets whose similarity is at least ``percent`` / 100, by DivideSkip."""
    sizes = np.array([len(s) for s in sets], np.int64)
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]  # the inverted lists, one after another
    starts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(every)))])
    ends = np.cumsum(sizes)
    longest = np.log2(np.diff(starts).max()) + 1
    for i in range(len(sets)):
        mine = place[ends[i] - sizes[i]:ends[i]]
        lengths = starts[mine + 1] - starts[mine]
        mine = mine[lengths > 1]
        needed = -(-percent * int(sizes[i]) // 100)
        if len(mine) < needed:
            continue
        mine = mine[np.argsort(starts[mine + 1] - starts[mine], kind="stable")]
        skip = min(needed - 1, int(needed / (0.01 * longest + 1)))
        short, long = mine[:len(mine) - skip], mine[len(mine) - skip:]
        merged = np.concatenate([owners[starts[k]:starts[k + 1]] for k in short.tolist()])
        count = np.bincount(merged[merged > i] - i, minlength=1)
        found = np.flatnonzero(count >= needed - skip)
        overlap = count[found]
        for k in long.tolist() if len(found) else ():
            lst = owners[starts[k]:starts[k + 1]] - i
            at = np.minimum(np.searchsorted(lst, found), len(lst) - 1)
            overlap = overlap + (lst[at] == found)
        union = sizes[i] + sizes[found + i] - overlap
        for j in found[100 * overlap >= percent * union].tolist():
            yield i, i + j


def _search(sets: DataFrame, hoods: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: links that join the same sets as all links do, one for each set and tile at most."""
    sizes = hoods.groupBy("hood").agg(F.count(F.lit(1)).alias("members"))
    total = hoods.count()
    tiles = F.ceil(F.col("members") / TILE_SETS).cast("int")
    bins = max(1, total // TILE_SETS)
    placed = (hoods.join(materialize(sizes, "hood-sizes"), "hood").withColumn("tiles", tiles)
              .withColumn("tile", F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int")))
    # Small neighbourhoods share a bin; a set of a large one goes to every pair of tiles that has its own.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    groups = (placed.withColumn("other", other)
              .select("doc", F.when(F.col("tiles") > 1, F.col("hood")).otherwise(F.pmod(F.xxhash64("hood"), F.lit(bins))).alias("g"),
                      F.when(F.col("tiles") > 1, F.least("tile", "other")).otherwise(-1).alias("a"), F.greatest("tile", "other").alias("b")))

    def search(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        flat = table.column("shingles").combine_chunks()
        cuts = np.cumsum(flat.value_lengths().to_numpy())[:-1]
        parts = np.split(flat.flatten().to_numpy().view(np.uint64), cuts)
        parent = np.arange(len(docs))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, j in linked_sets(parts, percent):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
        roots = np.array([root(i) for i in range(len(docs))])
        joined = roots != np.arange(len(docs))
        return pa.table({"u": docs[joined], "v": docs[roots[joined]]})

    return sets.join(groups, "doc").select("doc", "shingles", "g", "a", "b").groupBy("g", "a", "b").applyInArrow(search, "u long, v long")


def similar_groups(df: DataFrame, percent: int, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest key that links lead to.  Null and empty texts, and texts of white
    space, have no shingles and no links.  A row with a null key gets a null
    component; rows that share a key are told apart by nothing, so they share a
    component too.  Other columns are ignored.
    """
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    summaries = materialize(_summaries(docs, size), "shingle-sets")
    known = summaries.where("doc IS NOT NULL AND n > 0")
    classes = materialize(known.groupBy("name", "check", "n").agg(F.min("doc").alias("head")), "set-classes")
    total = classes.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // BUCKET_SHINGLES
    shared = (_deal(docs, size, buckets)
              .groupBy("bucket").applyInArrow(lambda t: _shared_in_bucket(t, buckets), "part long, names binary, counts binary")
              .groupBy("part").applyInArrow(_sum_part, "name long, shared long"))
    alive = materialize(classes.join(shared, "name").where(F.col("shared") * 100 >= F.col("n") * percent)
                        .select(F.col("head").alias("doc")).distinct(), "candidates")
    sets = materialize(_alive_sets(docs, alive, size), "candidate-sets")
    links = _search(sets, _neighbourhoods(sets, percent), percent)
    equal = (known.join(classes, ["name", "check", "n"]).where("doc != head")
             .select(F.col("doc").alias("u"), F.col("head").alias("v")))
    edges = materialize(links.unionByName(equal), "links")
    linked = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    components = connected_components(linked, edges)
    return (summaries.join(components, summaries["doc"] == components["node"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))
