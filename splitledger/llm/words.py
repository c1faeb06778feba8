"""Word hashing over whole Arrow string columns.

A word is a run of bytes other than white space (0x20, 0x09-0x0D), with A-Z
read as a-z.  Words are hashed where they lie in the column's own buffer, a few
megabytes at a time, so a column of long texts costs little more memory than
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 21  # bytes hashed at once; a longer word makes its segment longer

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
LETTERS_ONLY = _WHITE.copy()  # separators when only letters and bytes above 0x7F make words
LETTERS_ONLY[[c for c in range(128) if not chr(c).isalpha()]] = True
_BASE = 0x9E3779B97F4A7C15
_SYMBOL = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_SYMBOL[65:91] = _SYMBOL[97:123]
_POWERS: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of the documents ``first`` .. ``first + len(bounds) - 2`` of a column."""

    first: int
    bounds: np.ndarray  # words of document i: bounds[i] .. bounds[i + 1]
    hashes: np.ndarray
    starts: np.ndarray  # bytes in the column's buffer
    ends: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        n = 1 << max(n - 1, 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    return np.frombuffer(data, np.uint8), offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)


def _hash(data: np.ndarray, lo: int, hi: int, breaks: np.ndarray,
          gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in data[lo:hi]; a word also ends at a break."""
    part = data[lo:hi]
    dark = ~gaps[part]
    opens, closes = dark.copy(), dark.copy()
    opens[1:] &= ~dark[:-1]
    closes[:-1] &= ~dark[1:]
    inner = breaks[(breaks > lo) & (breaks < hi)] - lo
    opens[inner] = dark[inner]
    closes[inner - 1] = dark[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(len(part))
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_SYMBOL[part] * up[:len(part)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + lo, ends + lo


def _segments(data: np.ndarray, lo: int, hi: int, segment: int) -> Iterator[tuple[int, int]]:
    """Cut one long text after white space, so that no word is cut."""
    while hi - lo > segment:
        reach = segment
        while not len(white := np.flatnonzero(_WHITE[data[lo:min(hi, lo + reach)]])) and lo + reach < hi:
            reach *= 2
        cut = lo + int(white[-1]) + 1 if len(white) else hi
        yield lo, cut
        lo = cut
    if lo < hi:
        yield lo, hi


def words_of(column: pa.Array, gaps: np.ndarray = _WHITE, segment: int = SEGMENT) -> Iterator[Words]:
    """Words of a string column, for groups of short texts or one long text at a time.

    ``gaps`` tells for every byte whether it separates words; white space always does.
    Smaller segments take less memory.
    """
    data, offsets = buffer_of(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + segment, "right")) - 1)
        last = min(last, n)
        lo, hi = int(offsets[first]), int(offsets[last])
        breaks = offsets[first:last + 1]
        parts = [_hash(data, a, b, breaks, gaps) for a, b in (_segments(data, lo, hi, segment) if last == first + 1 else [(lo, hi)])
                 if b > a]
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        yield Words(first, np.searchsorted(starts, breaks), hashes, starts, ends)
        first = last
