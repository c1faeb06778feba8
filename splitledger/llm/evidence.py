"""A linear text classifier on hashed words and the look of a text.

Features of a text are which words and word stems (first four and five bytes)
it holds, letters only and hashed to ``BUCKETS``, and a few shares: capitals,
digits, symbols, repeated words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from splitledger.llm.words import LETTERS_ONLY, Words, buffer_of, mix, words_of

BUCKETS = 1 << 18
SEGMENT = 1 << 19  # bytes of text looked at together
_KINDS = np.zeros((5, 256), np.uint8)
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,!|"]] = 1
_KINDS[3, ord("!")] = 1
_KINDS[4, ord("|")] = 1
SHAPES = len(_KINDS) + 3


class Features(NamedTuple):
    """Words of text i: buckets[bounds[i]:bounds[i + 1]]; its look: shapes[i]."""

    bounds: np.ndarray
    buckets: np.ndarray
    shapes: np.ndarray


def _terms(words: Words, data: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words and of the stems of longer words."""
    stem, terms = np.zeros(len(words.starts), np.uint64), [words.hashes]
    for i in range(5):
        at = np.minimum(words.starts + i, words.ends - 1)
        byte = data[at]
        stem = stem << np.uint64(8) | (byte | ((byte >= 65) & (byte <= 90)).astype(np.uint8) << 5)
        if i >= 3:
            terms.append(np.where(words.ends - words.starts > i, mix(stem), words.hashes))
    return terms


def features_of(texts: pa.Array, used: np.ndarray | None = None) -> Features:
    """Features of whole texts; a null or empty text has no words and a look of zeros.

    ``used`` tells which buckets matter, if not all do.
    """
    data, offsets = buffer_of(texts)
    n = len(texts)
    shapes = np.zeros((n, SHAPES))
    buckets, sizes = [], np.zeros(n, np.int64)
    for words in words_of(texts, LETTERS_ONLY, SEGMENT):
        docs = len(words.bounds) - 1
        count = np.diff(words.bounds)
        owner = np.repeat(np.arange(docs), count)
        held = []
        for term in _terms(words, data):
            bucket = (term >> np.uint64(46)).astype(np.int64)
            keep = slice(None) if used is None else used[bucket]
            held.append(owner[keep] * BUCKETS + bucket[keep])
        held = np.unique(np.concatenate(held))
        buckets.append(held % BUCKETS)
        part = slice(words.first, words.first + docs)
        sizes[part] = np.bincount(held // BUCKETS, minlength=docs)
        again = np.bincount(owner[1:][(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=docs)
        some = np.maximum(count, 1)
        look = shapes[part]
        at = offsets[words.first:words.first + docs + 1]
        for lo in range(int(at[0]), int(at[-1]), 1 << 21):
            hi = min(lo + (1 << 21), int(at[-1]))
            inner = np.clip(at, lo, hi) - lo
            for k, kind in enumerate(_KINDS):
                total = np.concatenate([[0], np.cumsum(kind[data[lo:hi]], dtype=np.int64)])
                look[:, k] += np.diff(total[inner])
        look[:, :len(_KINDS)] = np.sqrt(look[:, :len(_KINDS)] / np.maximum(np.diff(at), 1)[:, None])
        look[:, -3] = again / some
        look[:, -2] = np.log1p(count) / 10
        look[:, -1] = np.diff(at) / some / 20
    return Features(np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(buckets) if buckets else np.zeros(0, np.int64), shapes)


class Model(NamedTuple):
    """Weights of a logistic regression."""

    words: np.ndarray
    shapes: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Log odds of the positive class for every text."""
        x = features_of(texts, self.words != 0)
        totals = np.concatenate([[0], np.cumsum(self.words[x.buckets])])
        return totals[x.bounds[1:]] - totals[x.bounds[:-1]] + x.shapes @ self.shapes + self.bias


def train(x: Features, positive: np.ndarray, least_texts: int = 5, least_score: float = 3.5, steps: int = 400,
          rate: float = 0.05, penalty: float = 1e-5) -> Model:
    """Fit by Adam on the whole sample.

    Only words whose share of texts differs between the classes by
    ``least_score`` standard errors get a weight, so scoring passes over most.
    """
    rows = np.repeat(np.arange(len(positive)), np.diff(x.bounds))
    n, n1 = len(positive), max(int(positive.sum()), 1)
    held, held1 = np.bincount(x.buckets, minlength=BUCKETS), np.bincount(x.buckets, positive[rows], BUCKETS)
    share, n0 = (held + 1) / (n + 2), max(n - n1, 1)
    score = np.abs(held1 / n1 - (held - held1) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    used = (held >= least_texts) & (score >= least_score)
    keep = used[x.buckets]
    columns = (np.cumsum(used) - 1)[x.buckets[keep]]
    rows = rows[keep]
    width = int(used.sum())
    weights = np.zeros(width + SHAPES + 1)
    weights[-1] = np.log((positive.sum() + 1) / (len(positive) - positive.sum() + 1))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    middle, spread = x.shapes.mean(axis=0), x.shapes.std(axis=0) + 1e-6
    dense = np.column_stack([(x.shapes - middle) / spread, np.ones(len(positive))])
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[:width][columns], len(positive)) + dense @ weights[width:]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - positive) / max(len(positive), 1)
        slope = np.concatenate([np.bincount(columns, error[rows], width), error @ dense]) + penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    words = np.zeros(BUCKETS)
    words[used] = weights[:width]
    shapes = weights[width:-1] / spread
    return Model(words, shapes, float(weights[-1] - shapes @ middle))
