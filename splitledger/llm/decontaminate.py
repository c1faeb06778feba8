"""Search for benchmark passages in documents, allowing edits.

By the q-gram lemma, a passage of m characters that occurs with at most k edits
shares at least m - q + 1 - k * q of its q-grams with the text, all on
diagonals (place in the text minus place in the passage) that differ by at
most k.  So shared q-grams are counted in overlapping bands of diagonals, and
only regions that reach this number are aligned.

Characters are UTF-8 bytes, with A-Z read as a-z and white space as spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm.words import buffer_of

Q = 12  # from 8 to 16
SHORT_Q = 8  # for items that Q-grams are too long for
EDIT_RATE = 0.06
BLOCK_BYTES = 4 << 20  # benchmark text indexed and broadcast at a time
SEGMENT = 1 << 21  # document bytes searched at a time
_FILTER_BITS = 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32

MATCHES = "doc_id long, item_id long, start long, end long, edits int"


class Index(NamedTuple):
    """q-grams of some benchmark items, sorted by code."""

    ids: np.ndarray
    items: list[np.ndarray]
    budgets: np.ndarray  # edits allowed for each item
    needed: np.ndarray  # shared q-grams that those edits leave at least
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    q: int


def gram_codes(data: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of the q bytes from each place on."""
    code = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    size = 1
    while size < 8:
        code = (code[:-size] * np.uint32(pow(0x9E3779B1, size, 2**32)) + code[size:]) if len(code) > size else code[:0]
        code ^= code >> np.uint32(15)
        size *= 2
    code = code[:max(0, len(code) - (q - 8))] * np.uint32(0x27D4EB2F) + code[q - 8:]  # two overlapping halves
    return (code ^ code >> np.uint32(16)) * np.uint32(0xC2B2AE35)


def build_indexes(items: list[tuple[int, str]], edit_rate: float) -> list[Index]:
    """Index items by Q-grams, and by SHORT_Q-grams those whose edits may leave no Q-gram whole."""
    texts = [(i, _FOLD[np.frombuffer(t.strip().encode("utf-8", "replace"), np.uint8)]) for i, t in items]
    fits = [len(t) >= Q * (1 + int(len(t) * edit_rate)) for _, t in texts]
    long = [t for t, fit in zip(texts, fits, strict=True) if fit]
    short = [t for t, fit in zip(texts, fits, strict=True) if not fit and len(t[1]) >= SHORT_Q]
    return [_index(some, edit_rate, q) for some, q in ((long, Q), (short, SHORT_Q)) if some]


def _index(texts: list[tuple[int, np.ndarray]], edit_rate: float, q: int) -> Index:
    sizes = np.array([len(t) for _, t in texts], np.int64)
    budgets = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - q) // q)
    codes = [gram_codes(t, q) for _, t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    places = np.concatenate([np.arange(len(c)) for c in codes])
    every = np.concatenate(codes)
    order = np.argsort(every, kind="stable")
    return Index(np.array([i for i, _ in texts], np.int64), [t for _, t in texts], budgets,
                 sizes - q + 1 - budgets * q, every[order], owners[order], places[order], q)


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the item into a part of the region, and that part; None beyond the budget.

    Only cells within the band of diagonals that the region spans are filled.
    """
    m, width = len(item), len(region) - len(item) + 2 * budget + 1
    if width < 1:
        return None
    steps = np.arange(width)
    padded = np.concatenate([np.full(budget, 256, np.int16), region.astype(np.int16), np.full(width + m, 256, np.int16)])
    inf = m + len(region)
    score, origin = np.where(steps < budget, inf, 0), steps - budget
    for i in range(m):
        swap = score + (padded[i:i + width] != item[i])
        skip = np.append(score[1:] + 1, inf)
        best = np.minimum(swap, skip)
        origin = np.where(swap <= skip, origin, np.append(origin[1:], 0))
        run = np.minimum.accumulate(best - steps)
        source = np.maximum.accumulate(np.where(best - steps == run, steps, 0))
        score, origin = run + steps, origin[source]
    ends = steps - budget + m
    score = np.where((ends >= 0) & (ends <= len(region)), score, inf)
    at = int(np.argmin(score))
    return (int(score[at]), max(0, int(origin[at])), int(ends[at])) if score[at] <= budget else None


def _regions(data: np.ndarray, index: Index, filter_: np.ndarray, lo: int, hi: int,
             reach: int) -> list[tuple[int, int, int, int]]:
    """Item, first diagonal, and first and last place of the shared q-grams of every band that reaches the bound."""
    codes = gram_codes(_FOLD[data[lo:hi]], index.q)
    shared = filter_[codes >> np.uint32(32 - _FILTER_BITS)]
    at, total = np.flatnonzero(shared), np.concatenate([[0], np.cumsum(shared, dtype=np.int32)])
    near = total[np.minimum(at + reach, len(shared))] - total[np.maximum(at - reach, 0)]
    at = at[near >= index.needed.min()]  # elsewhere no band can reach its bound
    first, last = np.searchsorted(index.codes, codes[at]), np.searchsorted(index.codes, codes[at], "right")
    counts = last - first
    at, first, counts = at[counts > 0], first[counts > 0], counts[counts > 0]
    if not len(at):
        return []
    entry = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    owner, place = index.owners[entry], np.repeat(at, counts)
    diagonal = place - index.places[entry] + (1 << 20)
    step = index.budgets[owner] + 1
    band = diagonal // step
    found = []
    for shift in (0, 1):  # bands are two steps wide, so each diagonal lies in two
        key = owner * (1 << 40) + band - shift
        order = np.argsort(key, kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0, [True]]))
        found.append((key[order], order, edges))
    out = []
    (key0, order0, edges0), (key1, order1, edges1) = found
    keys, sizes = np.concatenate([key0[edges0[:-1]], key1[edges1[:-1]]]), np.concatenate([np.diff(edges0), np.diff(edges1)])
    bands, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, sizes)
    low, high = np.full(len(bands), 1 << 60), np.full(len(bands), -1)
    np.minimum.at(low, which, np.concatenate([place[order0[edges0[:-1]]], place[order1[edges1[:-1]]]]))
    np.maximum.at(high, which, np.concatenate([place[order0[edges0[1:] - 1]], place[order1[edges1[1:] - 1]]]))
    for i in np.flatnonzero(total >= index.needed[bands >> 40]).tolist():
        item = int(bands[i] >> 40)
        start = (int(bands[i]) & (1 << 40) - 1) * (int(index.budgets[item]) + 1) - (1 << 20)
        out.append((item, start + lo, int(low[i]) + lo, int(high[i]) + lo))
    return out


def matches_in(texts: pa.Array, index: Index, filter_: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item number, byte span and edits of the best occurrence of each item in each text."""
    data, offsets = buffer_of(texts)
    reach = max(len(t) + 2 * int(b) + index.q for t, b in zip(index.items, index.budgets, strict=True))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for lo in range(int(offsets[0]), int(offsets[-1]), SEGMENT):
        for item, start, low, high in _regions(data, index, filter_, lo, min(lo + SEGMENT + reach, int(offsets[-1])), reach):
            text, budget = index.items[item], int(index.budgets[item])
            for doc in range(*(np.searchsorted(offsets, [low, high], "right") - [1, 0])):
                if best.get((doc, item), (1,))[0] == 0:
                    continue
                begin = max(start - budget, int(offsets[doc]))
                region = _FOLD[data[begin:min(start + 3 * budget + 2 + len(text), int(offsets[doc + 1]))]]
                got = align(text, region, budget)
                if got and got[0] < best.get((doc, item), (budget + 1,))[0]:
                    base = begin - int(offsets[doc])
                    best[doc, item] = (got[0], got[1] + base, got[2] + base)
    for (doc, item), (edits, start, end) in sorted(best.items()):
        yield doc, item, start, end, edits


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.where(F.col(text).isNotNull()).select(item, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark item that a document holds.

    An occurrence may differ by ``edit_rate`` edits per character; the best one
    is given, as a span of bytes of the document's UTF-8 text.  Null and empty
    texts match nothing, nor do items of fewer than SHORT_Q bytes, which are a
    word or two that any text may hold.  Rows with equal
    keys each give their own matches; a null key stays null.  The benchmark is
    the query set: it is searched in blocks of bounded size, one pass over the
    documents for each block.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for n, block in enumerate(_blocks(benchmark, item, item_text)):
        shared = spark.sparkContext.broadcast(build_indexes(block, edit_rate))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filters = [np.zeros(1 << _FILTER_BITS, bool) for _ in shared.value]
            for index, filter_ in zip(shared.value, filters, strict=True):
                filter_[index.codes >> np.uint32(32 - _FILTER_BITS)] = True
            for batch in batches:
                for index, filter_ in zip(shared.value, filters, strict=True):
                    rows = list(matches_in(batch.column(1), index, filter_))
                    doc, which, start, end, edits = (np.array(x, np.int64) for x in zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), pa.array(index.ids[which]), pa.array(start), pa.array(end),
                         pa.array(edits.astype(np.int32))], names=["doc_id", "item_id", "start", "end", "edits"])

        part = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, MATCHES)
        found = part if n == 0 else found.unionByName(part)
    return found
