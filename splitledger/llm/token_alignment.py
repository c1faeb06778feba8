"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens.  Where two tokens end at the
same byte, the tokens up to there form a group, and the two are linked.  Finding
these places means merging two sorted lists of ends.  Binary searches along the
diagonals of the merge cut it into pieces of equal work, which are merged
independently of each other; a pair of ends that a cut parts is put together
afterwards.  Many short texts are merged as one pair of lists, so neither short
nor very long texts make uneven pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm.byte_bpe import load_encoder, token_bytes
from splitledger.session import materialize

PIECE = 1 << 14  # ends that one piece of a merge takes
GROUP_BYTES = 1 << 20  # bytes of short texts merged together
HELD_PAIRS = 1 << 20  # most frequent linked pairs that every task holds; the others are joined
WANTED = ("a_ids", "b_ids", "a_ends", "b_ends")
TYPES = {"a_ids": pa.list_(pa.int32()), "b_ids": pa.list_(pa.int32()), "a_ends": pa.list_(pa.int32()), "b_ends": pa.list_(pa.int32()),
         "links": pa.list_(pa.int64()), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
SQL_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.list_(pa.int32()): "array<int>", pa.list_(pa.int64()): "array<bigint>"}


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two ascending lists every ``work`` steps: how much of each list lies before each cut.

    All cuts are found at once by binary search along their diagonals; equal values take ``a`` first.
    """
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(steps), bool)
        earlier[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low = np.where(open_ & earlier, middle + 1, low)
        high = np.where(open_ & ~earlier, middle, high)
    return low, steps - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where in each of two strictly ascending lists the values stand that both hold."""
    cut_a, cut_b = merge_cuts(a, b, work)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j, i_end, j_end in zip(cut_a, cut_b, cut_a[1:], cut_b[1:], strict=False):
        if i and j < len(b) and a[i - 1] == b[j]:  # the cut before this piece parts two equal ends
            found_a.append(np.array([i - 1]))
            found_b.append(np.array([j]))
        ends, others = a[i:i_end], b[j:j_end]
        if len(ends) and len(others):
            at = np.minimum(np.searchsorted(others, ends), len(others) - 1)
            same = np.flatnonzero(others[at] == ends)
            found_a.append(same + i)
            found_b.append(at[same] + j)
    return np.concatenate(found_a), np.concatenate(found_b)


class Vocabulary(NamedTuple):
    """Bytes of every token of one tokenizer, by id."""

    texts: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(pa.array(tokens, pa.large_binary()), np.array([len(t) for t in tokens], np.int64))

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, one after the other."""
        data = self.texts.take(pa.array(ids)).buffers()[2]
        return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


class Tokens(NamedTuple):
    """Tokens of several texts: text i has ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: list) -> Tokens:
        ids = np.concatenate([np.zeros(0, np.int32), *(np.asarray(x, np.int32) for x in lists)])
        return cls(ids, np.cumsum([0, *map(len, lists)]))


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.bytes_encoder = load_encoder(tokenizer_json)
        tokens = token_bytes(tokenizer_json)
        entries = [b""] * (max(tokens.values()) + 1)
        for entry, i in tokens.items():
            entries[i] = entry
        self.a = Vocabulary.of(entries)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b = Vocabulary.of([bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)]) if self.pieces.is_byte(i)
                                else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(self.pieces.vocab_size())])
        numbers = [f"{i}{mark}".encode() for size, marks in ((len(entries), ",|"), (self.pieces.vocab_size(), ",;"))
                   for mark in marks for i in range(size)]
        self.numbers = pa.array(numbers, pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of both kinds; texts that either kind does not give back have none."""
        spaced = [f" {t}" if t else "" for t in texts]
        a = [self.bytes_encoder.encode_to_numpy(t, disallowed_special=()) if t else [] for t in spaced]
        b = self.pieces.encode(texts, num_threads=1)
        want = [t.encode() for t in spaced]
        for vocabulary, lists in ((self.a, a), (self.b, b)):
            tokens = Tokens.of(lists)
            if vocabulary.joined(tokens.ids).tobytes() != b"".join(want):
                for i, ids in enumerate(lists):
                    if len(ids) and vocabulary.joined(np.asarray(ids, np.int32)).tobytes() != want[i]:
                        a[i], b[i], want[i] = [], [], b""
        return Tokens.of([x if w else [] for x, w in zip(a, want, strict=True)]), Tokens.of([x if w else [] for x, w in zip(b, want, strict=True)])

    def align(self, texts: list[str], wanted: Sequence[str]) -> dict[str, pa.Array]:
        """The wanted columns for some texts."""
        a, b = self.encode(texts)
        last_a, last_b = common_ends(np.cumsum(self.a.lengths[a.ids]), np.cumsum(self.b.lengths[b.ids]))
        groups = np.searchsorted(last_a, a.bounds)  # a text's last tokens end together, so no group spans two texts
        out = {}
        if "a_ids" in wanted or "b_ids" in wanted:
            out["a_ids"], out["b_ids"] = (pa.ListArray.from_arrays(pa.array(t.bounds, pa.int32()), pa.array(t.ids)) for t in (a, b))
        for name, last, tokens in (("a_ends", last_a, a), ("b_ends", last_b, b)):
            if name in wanted:
                ends = last + 1 - np.repeat(tokens.bounds[:-1], np.diff(groups))
                out[name] = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(ends, pa.int32()))
        if "links" in wanted:
            links = a.ids[last_a].astype(np.int64) << 32 | b.ids[last_b]
            out["links"] = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(links))
        out["n_a"], out["n_b"], out["n_groups"] = (pa.array(np.diff(x), pa.int64()) for x in (a.bounds, b.bounds, groups))
        if "groups_sha256" in wanted:
            out["groups_sha256"] = self.digests(a, b, last_a, last_b)
        return {name: out[name] for name in wanted}

    def digests(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
        """SHA-256 of every text's groups, written like ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
        n_a, n_b = len(self.a.lengths), len(self.b.lengths)
        code_a, code_b = a.ids.astype(np.int64), b.ids.astype(np.int64) + 2 * n_a
        code_a[last_a] += n_a
        code_b[last_b] += n_b
        before = np.concatenate([[0], last_b[:-1] + 1]) if len(last_b) else last_b
        codes = np.empty(len(code_a) + len(code_b), np.int64)
        codes[np.arange(len(code_a)) + np.repeat(before, np.diff(last_a, prepend=-1))] = code_a
        codes[np.arange(len(code_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = code_b
        written = self.numbers.take(pa.array(codes))
        _, offsets, data = written.buffers()
        ends = np.frombuffer(offsets, np.int64)[a.bounds + b.bounds]
        data = memoryview(data or b"")
        return pa.array([hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)], pa.string())


def align_tokens(df: DataFrame, tokenizer_file: str, piece_model_file: str, text: str = "text",
                 wanted: Sequence[str] = WANTED) -> DataFrame:
    """Replace the text column by the alignment of its tokens; other columns stay.

    A is the byte-level BPE tokenizer, which reads the text after one space,
    as B, the SentencePiece model, does by itself.  Columns to be had:

    * ``a_ids``, ``b_ids``: the tokens,
    * ``a_ends``, ``b_ends``: how many tokens of each kind end with each group,
    * ``links``: the last tokens of each group as ``a << 32 | b``,
    * ``n_a``, ``n_b``, ``n_groups``, and ``groups_sha256``, a digest of the groups.

    A null or empty text, or one that either tokenizer alters, has no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as one, open(piece_model_file, "rb") as two:
        files = df.sparkSession.sparkContext.broadcast((one.read(), two.read()))
    own = df.drop(*(c for c in wanted if c != text))
    kept = [f for f in own.schema if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            sizes = np.cumsum(np.concatenate([[0], pc.binary_length(batch.column(text).fill_null("")).to_numpy()]))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + GROUP_BYTES, "right")) - 1)
                part = batch.slice(at, end - at)
                columns = aligner.align([t or "" for t in part.column(text).to_pylist()], wanted)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *columns.values()],
                                                 names=[*(f.name for f in kept), *columns])
                at = end

    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} {SQL_TYPES[TYPES[c]]}" for c in wanted)]
    return own.mapInArrow(run, ", ".join(schema))


def rate_links(aligned: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Replace ``links`` by how usual they are in all texts together.

    A pair's count is the number of links that join it.  ``count_sum`` adds
    up the counts of a text's links, and ``n_best`` counts the links whose pair
    is the most frequent one of its B token.

    Every task holds the most frequent pairs, ``held_pairs`` at most, and rates
    their links where they lie; links of other pairs are joined with their
    counts.  No such pair is frequent, so none makes an uneven join.
    """
    texts = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    pairs = materialize(texts.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "linked-pairs")
    tops = pairs.groupBy(_b_of("pair").alias("b")).agg(F.max("n").alias("top"))  # at most one row per token of B
    pairs = pairs.join(F.broadcast(tops), _b_of("pair") == F.col("b")).select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("best"))
    least = _least_count(pairs, held_pairs)
    held = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([held.column(c).to_numpy() for c in ("pair", "n", "best")])
    kept = [f for f in texts.schema if f.name not in ("links", "n_best", "count_sum")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            keys, bounds = links.flatten().to_numpy(), np.cumsum(np.concatenate([[0], pc.list_value_length(links).to_numpy()]))
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            sums = [np.concatenate([[0], np.cumsum(np.where(found, x[at], 0) if len(known) else np.zeros(len(keys), np.int64))])[bounds]
                    for x in (best, counts)]
            others = np.concatenate([[0], np.cumsum(~found)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(np.diff(x), pa.int64()) for x in sums),
                 pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(keys[~found]))],
                names=[*(f.name for f in kept), "n_best", "count_sum", "others"])

    rated = texts.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                                             "n_best bigint, count_sum bigint, others array<bigint>"]))
    if least > 1:
        rated = materialize(rated, "rated")
        rest = (rated.select("_row", F.explode("others").alias("pair")).join(pairs.where(F.col("n") < least), "pair")
                .groupBy("_row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more")))
        rated = (rated.join(rest, "_row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                 .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).drop("more_best", "more"))
    return rated.drop("_row", "others")


def _b_of(pair: str) -> F.Column:
    return F.col(pair).bitwiseAND(F.lit(0xFFFFFFFF))


def _least_count(pairs: DataFrame, held_pairs: int) -> int:
    """The least power of two that at most ``held_pairs`` pairs reach in number."""
    sizes = dict(pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect())
    total, power = 0, max(sizes, default=0) + 1
    while power > 0 and total + sizes.get(power - 1, 0) <= held_pairs:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power
