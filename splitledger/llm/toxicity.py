"""Toxic passages of texts, as the maximum-scoring segments of their words.

Every word has log odds of standing in a toxic text rather than another, from
how many labelled texts of each kind hold it (or words that begin alike), under
a Dirichlet prior that draws rare words toward no evidence.  One linear scan
over a text's words finds all maximal segments: stretches whose total cannot be
raised by making them longer or shorter.  How high chance alone drives such
totals in texts of a given length follows an extreme-value law, fitted on
harmless texts; it tells which passages are significant and joins them into one
probability for the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.llm.words import LETTERS_ONLY, Words, buffer_of, mix, words_of
from splitledger.session import materialize

SAMPLE_TEXTS = 30_000  # labelled texts fitted on at most, chosen by a hash of their ids
MAX_STEMS = 200_000  # words and stems that the model keeps, the most telling ones
LEAST_Z = 4.5  # certainty of a stem, in standard errors: of a million that tell nothing, a handful reach it
PRIOR_TEXTS = 3.0  # weight of the prior, in texts
DRIFT = 0.1  # taken from every word's log odds, so that passages end where the evidence does
MOST_COUNTED = 5  # times that one text counts a stem at most, however often it repeats it
SIGNIFICANT = 0.01  # chance of a passage as telling in a harmless text of the same length
TAIL = 0.8  # quantile of harmless texts above which the extreme-value law is fitted
STEM_BYTES = (3, 4, 5, 6, 7, 8)
COPY_WORDS = 4  # shingle size of the sketches that tell copies
SKETCHES = 8  # of which near copies share at least one
SLOTS = 1 << 21
SEGMENT = 1 << 19  # bytes of text looked at together
STEM_COUNTS = ("toxic_texts", "other_texts", "toxic_times", "other_times")


class ToxicityModel(NamedTuple):
    """Log odds by word or stem, and the laws of what they add up to.  Its size has a fixed bound."""

    stems: np.ndarray  # SLOTS stem hashes, 0 where a slot is free
    odds: np.ndarray
    certainty: np.ndarray
    rate: float  # of the extreme-value law: a total of s by chance in n words has probability ~ size * n * exp(-rate * s)
    size: float
    slope: float  # from the surprise of a text to the log odds of its label
    bias: float


def stems_of(words: Words, data: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes (the word again where it is no longer)."""
    out, head = [words.hashes], np.zeros(len(words.starts), np.uint64)
    for i in range(max(STEM_BYTES)):
        byte = data[np.minimum(words.starts + i, words.ends - 1)]
        head = head << np.uint64(8) | (byte | ((byte >= 65) & (byte <= 90)).astype(np.uint8) << 5)
        if i + 1 in STEM_BYTES:
            out.append(np.where(words.ends - words.starts > i + 1, mix(head ^ np.uint64(i + 1 << 56)), words.hashes))
    return out


def _slot(stems: np.ndarray) -> np.ndarray:
    return (stems >> np.uint64(43)).astype(np.int64)


def word_scores(words: Words, data: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Log odds of every word by its most certain stem, less the drift; a word speaks against its text once."""
    score, best = np.zeros(len(words.starts), np.float32), np.zeros(len(words.starts), np.float32)
    for stems in stems_of(words, data):
        slot = _slot(stems)
        certain = np.where(model.stems[slot] == stems, model.certainty[slot], np.float32(0))
        better = np.flatnonzero(certain > best)
        score[better], best[better] = model.odds[slot[better]], certain[better]
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    hits = np.flatnonzero(score > 0)
    order = hits[np.lexsort((hits, words.hashes[hits], owner[hits]))]
    again = order[1:][(words.hashes[order[1:]] == words.hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])]
    score[again] = 0
    return score - np.float32(DRIFT)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, total)`` of a sequence, by one linear scan (Ruzzo and Tompa, 1999).

    They are disjoint and in order.  Segments of equal total stay apart.
    """
    first, last, low, high, lower = [], [], [], [], []  # low, high: sums before and after; lower: nearest earlier segment that begins lower
    total = 0.0
    for at, score in enumerate(scores):
        before = total
        total += score
        if score <= 0:
            continue
        begin = at
        near = len(low) - 1
        while True:
            while near >= 0 and low[near] >= before:
                near = lower[near]
            if near < 0 or high[near] >= total:
                break
            begin, before = first[near], low[near]
            for held in (first, last, low, high):
                del held[near:]
            near, _ = lower[near], lower.__delitem__(slice(near, None))
        first.append(begin)
        last.append(at)
        low.append(before)
        high.append(total)
        lower.append(near)
    return [(a, b, h - s) for a, b, s, h in zip(first, last, low, high, strict=True)]


class Scan(NamedTuple):
    """One text's words and toxic passages ``(first byte, end byte, total)``."""

    n_words: int
    passages: list[tuple[int, int, float]]


def scan_texts(column: pa.Array, model: ToxicityModel) -> Iterator[Scan]:
    """Scan whole texts; stretches of words without evidence of toxicity count as one step each."""
    data, offsets = buffer_of(column)
    for words in words_of(column, LETTERS_ONLY, SEGMENT):
        scores = word_scores(words, data, model).astype(np.float64)
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        hits = np.flatnonzero(scores > 0)
        cuts = np.searchsorted(hits, words.bounds)
        for doc in range(len(words.bounds) - 1):
            at = hits[cuts[doc]:cuts[doc + 1]]
            found = []
            if len(at):
                steps = np.zeros(2 * len(at) - 1)
                steps[::2] = scores[at]
                steps[1::2] = sums[at[1:]] - sums[at[:-1] + 1]
                base = int(offsets[words.first + doc])
                found = [(int(words.starts[at[a // 2]]) - base, int(words.ends[at[b // 2]]) - base, s)
                         for a, b, s in maximal_segments(steps.tolist())]
            yield Scan(int(words.bounds[doc + 1] - words.bounds[doc]), found)


def surprise(scan: Scan, rate: float, size: float) -> float:
    """Minus the log probability that chance alone gives passages as telling as the text's best ones together.

    The r best passages together follow the law of sums of extremes (Karlin
    and Altschul, 1993); the most surprising r counts, less ln 2 for each.  As
    that law holds for telling passages only, the second and later ones must be
    significant by themselves.
    """
    base, best, total = math.log(size * max(scan.n_words, 1)), 0.0, 0.0
    for r, s in enumerate(sorted((s for _, _, s in scan.passages), reverse=True), 1):
        if rate * s <= base - (math.log(SIGNIFICANT) if r > 1 else 0.0):
            break
        total += rate * s - base
        best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2))
    return best


def _law(scans: list[Scan]) -> tuple[float, float]:
    """Rate and size of the extreme-value law from how far the best passages of harmless texts exceed most others.

    Texts without any passage count by their length alone, as most are where chance words tell nothing.
    """
    some = [(max((s for _, _, s in x.passages), default=0.0), x.n_words) for x in scans if x.n_words]
    if len(some) < 10:
        return 1.0, 0.01
    best, length = np.array(some).T
    least = np.quantile(best, TAIL)
    beyond = best[best > least] - least
    rate = min(max((len(beyond) + 1) / (float(beyond.sum()) + 1), 0.2), 3.0)
    return rate, (len(beyond) + 1) / float(length.sum()) * math.exp(rate * least)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the log odds of ``y`` in ``x``, by Newton steps with a weak pull toward zero."""
    rows = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), rows.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def _sketches(texts: pa.Array) -> np.ndarray:
    """Pairs of least hashes of a text's shingles: all equal for copies, some for near copies, and seldom any for others."""
    out = np.tile(np.arange(SKETCHES, dtype=np.uint64), (len(texts), 1))
    for words in words_of(texts, LETTERS_ONLY):
        for doc, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
            h = words.hashes[a:b]
            if len(h):
                size = min(COPY_WORDS, len(h))
                rolled = h[:len(h) - size + 1].copy()
                for i in range(1, size):
                    rolled = mix(rolled * np.uint64(31) + h[i:len(h) - size + 1 + i])
                least = np.array([mix(rolled ^ np.uint64(i)).min() for i in range(2 * SKETCHES)])
                out[words.first + doc] = mix(least[::2] * np.uint64(31) + least[1::2])
    return out


def _held_stems(texts: pa.Array, toxic: np.ndarray) -> pa.RecordBatch:
    """How many toxic and other texts hold each word or stem, and how often."""
    data, _ = buffer_of(texts)
    stems, marks, times = [], [], []
    for words in words_of(texts, LETTERS_ONLY):
        owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        for held in stems_of(words, data):
            order = np.lexsort((held, owner))
            held, text = held[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], (held[1:] != held[:-1]) | (text[1:] != text[:-1])])[:len(held)])
            stems.append(held[starts])
            marks.append(toxic[words.first + text[starts]])
            times.append(np.minimum(np.diff(starts, append=len(held)), MOST_COUNTED))
    every, which = np.unique(np.concatenate(stems) if stems else np.zeros(0, np.uint64), return_inverse=True)
    marks, times = (np.concatenate(x) if x else np.zeros(0) for x in (marks, times))
    return pa.RecordBatch.from_arrays(
        [pa.array(every.view(np.int64)), *(pa.array(np.bincount(which, x, len(every))) for x in (marks, 1 - marks, marks * times, (1 - marks) * times))],
        names=["stem", *STEM_COUNTS])


def _slots_of(stems: np.ndarray, odds: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table, values, certainty = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    order = np.argsort(z)  # of two stems in one slot the more certain one stays
    slot = _slot(stems[order])
    table[slot], values[slot], certainty[slot] = stems[order], odds[order], z[order]
    return table, values, certainty


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
                 sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on at most ``sample_texts`` labelled texts.

    Copies of a text count once.  Two thirds of the texts give the log odds; the
    others, which those know nothing of, the extreme-value law and the
    probability.  Rows without a key, a label or a text are passed over.
    Without toxic or without other texts every text gets their share.
    """
    some = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("toxic")).dropDuplicates(["_key"])
            .orderBy(F.xxhash64("_key"), "_key").limit(sample_texts))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(_sketches(batch.column("text")).view(np.int64)), pa.list_(pa.int64()))],
                                             names=["_key", "toxic", "text", "sketches"])

    texts = (docs.select(F.col(key).cast("string").alias("_key"), F.col(text).alias("text")).where("text IS NOT NULL")
             .join(F.broadcast(some.withColumn("_key", F.col("_key").cast("string"))), "_key").select("_key", "toxic", "text"))
    sketched = materialize(texts.mapInArrow(sketch, "_key string, toxic double, text string, sketches array<long>"), "labelled-texts")
    # Of texts that share a sketch and the label, the first counts: else the chance words of a text copied often would tell.
    first_of = Window.partitionBy("sketch", "toxic")
    single = (sketched.select("_key", "toxic", F.explode("sketches").alias("sketch")).withColumn("first", F.min("_key").over(first_of))
              .groupBy("_key").agg(F.max(F.col("first") != F.col("_key")).alias("copy")).where("NOT copy"))  # at most sample_texts rows
    chosen = sketched.join(F.broadcast(single.select("_key")), "_key").withColumn(
        "part", F.when(F.pmod(F.xxhash64(F.col("sketches")[0], F.lit(7)), F.lit(3)) == 0, 1).otherwise(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _held_stems(batch.column("text"), batch.column("toxic").to_numpy())

    first = chosen.where("part = 0").select("text", "toxic")
    sizes = first.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")).first()
    n_toxic, n_other = sizes["t"] or 0.0, sizes["o"] or 0.0

    share = (n_toxic + 1) / (n_toxic + n_other + 2)  # of toxic texts

    def log_odds(toxic: str, other: str) -> F.Column:
        return F.log((F.col(toxic) + PRIOR_TEXTS * share) / (F.col(other) + PRIOR_TEXTS * (1 - share))) - math.log(share / (1 - share))

    def certainty(toxic: str, other: str) -> F.Column:
        a, b = F.col(toxic), F.col(other)
        gains = [F.when(x > 0, x * F.log(x / ((a + b) * expected))).otherwise(0.0) for x, expected in ((a, share), (b, 1 - share))]
        return F.sqrt(F.greatest(2 * (gains[0] + gains[1]), F.lit(0.0)))

    stems = (first.mapInArrow(count, ", ".join(["stem long", *(f"{c} double" for c in STEM_COUNTS)]))
             .groupBy("stem").agg(*[F.sum(c).alias(c) for c in STEM_COUNTS])
             .select("stem", log_odds(*STEM_COUNTS[2:]).alias("odds"), certainty(*STEM_COUNTS[:2]).alias("z"))
             .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "stem").limit(MAX_STEMS).toPandas())
    table = _slots_of(stems["stem"].to_numpy(np.int64).view(np.uint64), stems["odds"].to_numpy(np.float32), stems["z"].to_numpy(np.float32))
    model = ToxicityModel(*table, 1.0, 0.01, 1.0, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = list(scan_texts(batch.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([x.n_words for x in scans], pa.int64()),
                 pa.array([sorted((s for _, _, s in x.passages), reverse=True)[:100] for x in scans], pa.list_(pa.float64()))],
                names=["toxic", "n", "totals"])

    rows = chosen.where("part = 1").select("text", "toxic").mapInArrow(scan, "toxic double, n long, totals array<double>").toPandas()
    scans = [Scan(n, [(0, 0, s) for s in totals]) for n, totals in zip(rows["n"], rows["totals"], strict=True)]
    marks = rows["toxic"].to_numpy(np.float64)
    rate, size = _law([x for x, mark in zip(scans, marks, strict=True) if mark == 0])
    slope, bias = _logistic(np.array([surprise(x, rate, size) for x in scans]), marks) if len(scans) else (1e-3, 0.0)
    return model._replace(rate=rate, size=size, slope=slope, bias=bias)


def find_toxic_passages(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (probability of the toxic label) and ``passages`` to whole texts; other columns stay.

    ``passages`` are the significant ones in text order: ``start`` and ``end``
    in bytes of the text's UTF-8, and their ``total`` log odds.  A null or
    empty text has none, and the probability of a text without evidence.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    own = df.drop("toxicity", "passages")
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores, found = [], []
            for scan in scan_texts(batch.column(text), m):
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, m.slope * surprise(scan, m.rate, m.size) + m.bias)))))
                least = math.log(m.size * max(scan.n_words, 1) / SIGNIFICANT) / m.rate
                found.append([(a, b, s) for a, b, s in scan.passages if s >= least])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, passage)],
                                             names=[*batch.schema.names, "toxicity", "passages"])

    return own.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "toxicity double",
                                          "passages array<struct<start:bigint,end:bigint,total:double>>"]))
