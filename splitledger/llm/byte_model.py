"""Scoring of texts by prediction by partial matching (PPM).

The model predicts each byte of a text, and its end, from the ``ORDER`` bytes
before it, across word boundaries.  Where a context has not seen the byte, it
escapes to the next shorter one (method C), and bytes that the longer context
has seen are excluded from the shorter one's counts.  Counts come from every
place in the running text of the training documents.  A-Z are read as a-z, and
white space between words as one space.

A byte's probability depends only on itself and the bytes before it, so it is
computed once for each distinct run of ``ORDER`` + 1 bytes (a gram), in groups
that hold all grams with the same two bytes before the last.  As every
context's followers also follow its shorter forms, what exclusion takes away is
a constant of the context, so whole columns are scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm.words import SEGMENT, Words, buffer_of, words_of
from splitledger.session import materialize

ORDER = 4
FREQUENT = 1_000_000  # most frequent words and grams, held by every task; the others are joined, with the same result
GROUP = 200_000  # grams rated at once
END = 10  # the byte that ends a text and stands before its start
_GATHER = 4_000_000
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def grams_of(data: np.ndarray, w: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte of the texts and their ends, it and the bytes before it as one number; and where each text starts.

    One long text comes in several pieces.
    """
    data = data if len(data) else np.zeros(1, np.uint8)
    words = np.diff(w.bounds)
    empty = w.bounds[:-1][words == 0]  # a text without words is an end alone
    starts, lengths = np.insert(w.starts, empty, 0), np.insert(w.ends - w.starts, empty, 0) + 1
    last = np.cumsum(np.maximum(words, 1)) - 1
    stops = np.cumsum(lengths)
    mark = np.full(len(starts), 32, np.uint8)
    mark[last] = END
    texts = np.concatenate([[0], stops[last][:-1]])
    cuts = [0, len(starts)]
    if len(words) == 1:
        cuts = np.unique([0, *np.searchsorted(stops, np.arange(SEGMENT, stops[-1], SEGMENT)), len(starts)]).tolist()
    before = np.full(ORDER, END, np.uint8)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        ends = np.cumsum(lengths[a:b])
        places = np.repeat(starts[a:b] - ends + lengths[a:b], lengths[a:b]) + np.arange(ends[-1])
        stream = np.concatenate([before, _FOLD[data[np.minimum(places, len(data) - 1)]]])
        stream[ORDER + ends - 1] = mark[a:b]
        before = stream[-ORDER:]
        grams = np.zeros(ends[-1], np.uint64)
        for back in range(ORDER, -1, -1):
            byte = stream[ORDER - back:len(stream) - back]
            if back and a == 0:
                byte = byte.copy()
                for i in range(back):  # nothing is predicted from the text before
                    at = texts + i
                    byte[at[at < len(byte)]] = END
            grams <<= np.uint64(8)
            grams |= byte
        yield grams, texts if a == 0 else np.zeros(1, np.int64)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], *(np.add.reduceat(c[order], starts) if len(keys) else c for c in counts)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(gram, token, times, n)``: how often all documents, and those with ``trains``, hold each word's hash and each gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[tuple[np.ndarray, ...]]] = {False: [], True: []}

        def gather(most: int) -> Iterator[pa.RecordBatch]:
            for gram, parts in found.items():
                if sum(len(p[0]) for p in parts) <= most:
                    continue
                merged = _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                parts[:] = [merged]
                if len(merged[0]) > most // 2:
                    parts.clear()
                    for at in range(0, len(merged[0]), 100_000):
                        token, times, n = (x[at:at + 100_000].view(np.int64) for x in merged)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(token), gram)), pa.array(token), pa.array(times), pa.array(n)],
                                                         names=["gram", "token", "times", "n"])

        for batch in batches:
            data, _ = buffer_of(batch.column("text"))
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            for w in words_of(batch.column("text")):
                own = trains[w.first:w.first + len(w.bounds) - 1].astype(np.int64)
                found[False].append(_summed(w.hashes, np.ones(len(w.hashes), np.int64), np.repeat(own, np.diff(w.bounds))))
                for grams, texts in grams_of(data, w):
                    marked = grams << np.uint64(1) | np.repeat(own, np.diff(np.append(texts, len(grams)))).astype(np.uint64)
                    marked, times = np.unique(marked, return_counts=True)
                    found[True].append((marked >> np.uint64(1), times, times * (marked & np.uint64(1)).astype(np.int64)))
                yield from gather(_GATHER)
        yield from gather(0)

    return (docs.mapInArrow(run, "gram boolean, token long, times long, n long")
            .groupBy("gram", "token").agg(F.sum("times").alias("times"), F.sum("n").alias("n")))


class Trie(NamedTuple):
    """Counts of nodes, and for each context their sum, their number, and the sum in the next shorter context."""

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


def node(order: int, grams: np.ndarray) -> np.ndarray:
    """The last byte of each gram and the ``order`` bytes before it."""
    return np.uint64(order) << np.uint64(56) | grams & np.uint64((1 << 8 * (order + 1)) - 1)


def build_trie(nodes: np.ndarray, counts: np.ndarray) -> Trie:
    nodes, counts = _summed(nodes, counts)
    order = (nodes >> np.uint64(56)).astype(np.int64)
    shorter = np.zeros(len(nodes), np.int64)
    for k in range(1, ORDER + 1):
        own = order == k
        shorter[own] = counts[np.searchsorted(nodes, node(k - 1, nodes[own]))]
    context = nodes >> np.uint64(8)
    starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(nodes) else np.zeros(0, np.int64)
    sums = [np.add.reduceat(x, starts) if len(starts) else x for x in (counts, np.ones_like(counts), shorter)]
    return Trie(nodes, counts, context[starts], *sums)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def gram_scores(grams: np.ndarray, trie: Trie) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others."""
    score = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    gone_total, gone_kinds = np.zeros(len(grams)), np.zeros(len(grams))  # excluded by the longer context
    for order in range(ORDER, -1, -1):
        at, known = _find(trie.contexts, node(order, grams[open_]) >> np.uint64(8))
        now, at = open_[known], at[known]
        total, kinds = trie.totals[at] - gone_total[now], trie.kinds[at] - gone_kinds[now]
        place, seen = _find(trie.nodes, node(order, grams[now]))
        some = np.where(seen, trie.counts[place] if len(place) else 0, kinds)
        score[now] += np.where(some > 0, np.log10(np.maximum(some, 1) / np.maximum(total + kinds, 1)), 0.0)
        gone_total[now], gone_kinds[now] = trie.excluded[at], trie.kinds[at]
        done = np.zeros(len(grams), bool)
        done[now[seen]] = True
        open_ = open_[~done[open_]]
    score[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
    return score


def rate_grams(grams: DataFrame) -> DataFrame:
    """``(token, times, score)``: the model's log10 probability for every gram, from the ``n`` of all."""
    pairs = grams.where("n > 0").groupBy(F.col("token").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pair, count = pairs.column("pair").to_numpy().view(np.uint64), pairs.column("n").to_numpy()
    short = grams.sparkSession.sparkContext.broadcast((np.concatenate([node(0, pair), node(1, pair)]), np.concatenate([count, count])))
    groups = 64 + grams.count() // GROUP

    def rate(table: pa.Table) -> pa.Table:
        own, n = table.column("token").to_numpy().view(np.uint64), table.column("n").to_numpy()
        nodes, counts = short.value
        trie = build_trie(np.concatenate([nodes, *(node(k, own[n > 0]) for k in range(2, ORDER + 1))]),
                          np.concatenate([counts, *[n[n > 0]] * (ORDER - 1)]))
        return pa.table({"token": table.column("token"), "times": table.column("times"), "score": gram_scores(own, trie)})

    context = F.shiftright("token", 8).bitwiseAND(0xFFFF)
    return (grams.select("token", "times", "n", F.pmod(F.xxhash64(context), F.lit(groups)).alias("group"))
            .groupBy("group").applyInArrow(rate, "token long, times long, score double"))


def _frequent(values: DataFrame) -> dict[bool, tuple[np.ndarray, ...]]:
    """Sorted tokens with their base, score and known, for words and for grams."""
    step = F.floor(8 * F.log2("times")).alias("step")
    least, held = 1 << 62, 0
    for row in sorted(values.groupBy(step).agg(F.count(F.lit(1)).alias("size"), F.min("times").alias("least")).collect(), reverse=True):
        held += row["size"]
        if held > FREQUENT:
            break
        least = row["least"]
    top = values.where(F.col("times") >= least).select("gram", "token", "base", "score", "known").toArrow()
    gram, token, *rest = (c.to_numpy() for c in top.columns)
    out = {}
    for kind in (False, True):
        own = np.flatnonzero(gram == kind)
        own = own[np.argsort(token[own].view(np.uint64))]
        out[kind] = token[own].view(np.uint64), *(x[own] for x in rest)
    return out


def score_documents(df: DataFrame, trains: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of the documents for which ``trains`` holds.

    Tokens are words and one end for each text.  Per document: ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens that training documents
    hold), ``train_tokens``, ``base_score`` (log10 probability by token counts
    with one added to each) and ``score`` (by the PPM model).

    A null or empty text is an end alone.  Where ``trains`` is null, the
    document trains.  Rows equal in key and text give one row.  Other columns
    are ignored.
    """
    docs = df.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(trains, F.lit(True)).alias("trains"),
                     F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    texts = docs.where("trains").count()
    counted = materialize(count_tokens(docs.select("trains", "text")), "tokens")
    words, grams = counted.where("NOT gram"), counted.where("gram")
    known, total = words.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = total + texts, known + (texts > 0)
    width = tokens + distinct + 1
    nothing = F.lit(0.0)
    values = materialize(
        words.select("gram", "token", "times", F.log10((F.col("n") + 1) / F.lit(float(width))).alias("base"), nothing.alias("score"),
                     (F.col("n") > 0).cast("double").alias("known"))
        .unionByName(rate_grams(grams).select(F.lit(True).alias("gram"), "token", "times", nothing.alias("base"), "score", nothing.alias("known"))),
        "token-scores")
    frequent = df.sparkSession.sparkContext.broadcast(_frequent(values))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of sums for each text, and one for each of its tokens that isn't frequent."""
        keys, base, _, held = frequent.value[False]
        gram_keys, _, gram_score, _ = frequent.value[True]
        for batch in batches:
            data, _ = buffer_of(batch.column("text"))
            for w in words_of(batch.column("text")):
                size = len(w.bounds) - 1
                own = batch.slice(w.first, size)
                owner = np.repeat(np.arange(size), np.diff(w.bounds))
                at, found = _find(keys, w.hashes)
                sums = [np.bincount(owner[found], x[at[found]], size) for x in (base, held)]
                score = np.zeros(size)
                rare = [(owner[~found], w.hashes[~found], np.zeros(int((~found).sum()), bool))]
                for grams, starts in grams_of(data, w):
                    at, found = _find(gram_keys, grams)
                    if found.all():
                        score += np.add.reduceat(gram_score[at], starts)
                        continue
                    score += np.add.reduceat(np.where(found, gram_score[at] if len(gram_score) else 0.0, 0.0), starts)
                    left = np.flatnonzero(~found)
                    rare.append((np.searchsorted(starts, left, "right") - 1, grams[left], np.ones(len(left), bool)))
                doc, token, gram = (np.concatenate(x) for x in zip(*rare, strict=True))
                take, none = pa.array(np.concatenate([np.arange(size), doc])), np.zeros(len(doc))
                yield pa.RecordBatch.from_arrays(
                    [own.column(c).take(take) for c in ("doc_id", "trains", "body")]
                    + [pa.array(np.concatenate([np.zeros(size, bool), gram])),
                       pa.concat_arrays([pa.nulls(size, pa.int64()), pa.array(token.view(np.int64))]),
                       pa.array(np.concatenate([np.ones(size, np.int64), np.zeros(len(doc), np.int64)])),
                       pa.array(np.concatenate([np.diff(w.bounds), np.zeros(len(doc), np.int64)]))]
                    + [pa.array(np.concatenate([x, none])) for x in (sums[0], score, sums[1])],
                    names=["doc_id", "trains", "body", "gram", "token", "texts", "words", "base", "score", "known"])

    parts = materialize(docs.mapInArrow(spread, "doc_id long, trains boolean, body long, gram boolean, token long, texts long, words long, "
                                                "base double, score double, known double"), "document-tokens")
    rare = parts.where("token IS NOT NULL").drop("base", "score", "known").join(values.drop("times"), ["gram", "token"])
    sums = parts.where("token IS NULL").unionByName(rare).groupBy("doc_id", "trains", "body").agg(
        *[(F.sum(c) / F.sum("texts")).alias(c) for c in ("words", "base", "score", "known")])
    return sums.select(
        "doc_id", F.col("trains").alias("trained"), (F.col("words") + 1).cast("long").alias("n_tokens"),
        (F.round("known") + F.lit(int(texts > 0))).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10((texts + 1) / width))).alias("base_score"), "score")
