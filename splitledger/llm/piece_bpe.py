"""SentencePiece BPE encoding by backtracking, and decoding.

Encoding does not replay merges over a whole text.  It walks over the text
taking the longest vocabulary piece at each place (all pieces that start there
come from one Aho-Corasick pass), and keeps a piece only if merging it together
with the piece before it gives just these two pieces again.  When no piece
fits, the place is marked in a bitfield and the walk steps back.  A sequence
in which every neighbouring pair survives merging is the one that merging the
whole text gives.

Texts are cut where no piece of the vocabulary can reach across, such as before
a space, and a task encodes each distinct part once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
MAX_PARTS = 500_000  # encoded parts that a task remembers before it starts afresh
LONGEST_KEPT = 64
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalpha())


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a model file; its size is the model's."""

    pieces: dict[str, tuple[int, float]]  # text: id and merge score
    texts: list[str]  # what each id decodes to, bytes above 0x7F as surrogate escapes
    bytes_: list[int]  # ids of the byte pieces


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback, without text normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, texts, bytes_ = {}, [], [0] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            bytes_[value] = i
            texts.append(chr(value) if value < 128 else chr(0xDC00 + value))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(" ⁇ " if model.is_unknown(i) else "")
        else:
            pieces[piece] = (i, model.get_score(i))
            texts.append(piece.replace(SPACE, " "))
    return Vocabulary(pieces, texts, bytes_)


class PieceEncoder(dict):
    """Maps a part of a text to its ids, packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pieces, self.bytes_ = vocabulary.pieces, vocabulary.bytes_
        self.finder = ahocorasick.Automaton()
        for piece in self.pieces:
            self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        self.reach = max(map(len, self.pieces))
        self.compatible: dict[tuple[str, str], bool] = {}
        self.parts = re.compile(self.cuts(), re.DOTALL)

    def cuts(self) -> str:
        """A pattern of parts such that no piece starts in one part and ends in a later one."""
        marks = set(MARKS)
        pairs = {(a, b) for p in self.pieces for a, b in zip(p, p[1:], strict=False)}
        if any("\n" in pair or pair[1] == SPACE != pair[0] for pair in pairs):
            return ".+"
        some, held = re.escape(MARKS), {a for a, b in pairs if b in marks and a not in marks and a != SPACE}
        rest = f"[^{SPACE}\\n{some}]"
        more = f"(?:(?<=[{re.escape(''.join(held))}])[{some}]+{rest}*)*" if held else ""
        return f"{SPACE}*{rest}+{more}|{SPACE}*[{some}]+{rest}*{more}|{SPACE}+|\\n"

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none can be merged."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two pieces again (left may be empty)."""
        if len(self.compatible) >= MAX_PARTS:
            self.compatible.clear()
        known = self.compatible[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def backtrack(self, part: str) -> list[str]:
        """The pieces of one part; characters outside the vocabulary stand alone."""
        pieces, fits, reach = self.pieces, self.compatible, self.reach
        out: list[str] = []
        at, failed, left, n = 0, 0, "", len(part)
        size = self.finder.longest_prefix(part[:reach]) or 1
        while at < n:
            while size > 0:
                piece = part[at:at + size]
                if (piece in pieces or size == 1) and not (failed and failed >> (at + size) & 1):
                    known = fits.get((left, piece))
                    if known or known is None and self.fits(left, piece):
                        break
                size -= 1
            if size > 0:
                out.append(piece)
                left = piece
                at += size
                size = self.finder.longest_prefix(part[at:at + reach]) or 1
            else:  # nothing can follow what stands before this place
                failed |= 1 << at
                size = len(out.pop())
                left = out[-1] if out else ""
                at -= size
                size -= 1
        return out

    def __missing__(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.backtrack(part):
            found = self.pieces.get(piece)
            ids.extend([found[0]] if found else [self.bytes_[b] for b in piece.encode("utf-8", "surrogatepass")])
        packed = np.array(ids, np.int32).tobytes()
        if len(part) <= LONGEST_KEPT:
            if len(self) >= MAX_PARTS:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers; an empty text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.parts.findall(SPACE + text.replace(" ", SPACE))))


def decode_ids(texts: list[str], ids: list[int]) -> str:
    """The text of some ids: pieces joined, byte pieces read as UTF-8, the added first space left out."""
    text = "".join(map(texts.__getitem__, ids))
    if not text.isascii():
        text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def _with_column(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [(f.name, batch.column(i)) for i, f in enumerate(batch.schema) if f.name not in (drop, name)]
    return pa.RecordBatch.from_arrays([*(c for _, c in kept), values], names=[*(n for n, _ in kept), name])


def _schema(df: DataFrame, drop: str, column: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in (drop, column.split()[0])),
                      column])


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Replace the text column by the ids that the model gives for the whole text.

    With ``decoded``, a last column of this name holds what the ids decode to;
    doing both at once saves a second pass.  A null or empty text has no ids.  Other columns stay as they are; a column
    that already has the name of the new one is replaced.  Repeated rows are
    encoded alike, and a table without rows gives one without rows.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                packed = [encoder.encode(t.as_py() or "") for t in batch.column(text)]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                encoded = _with_column(batch, text, ids, values)
                if decoded:
                    back = [decode_ids(vocabulary.value.texts, np.frombuffer(p, np.int32).tolist()) for p in packed]
                    encoded = _with_column(encoded, decoded, decoded, pa.array(back, pa.string()))
                yield encoded

    if decoded:
        df = df.drop(decoded) if decoded != text else df
        return df.mapInArrow(run, _schema(df, text, f"{ids} array<int>") + f", {decoded} string")
    return df.mapInArrow(run, _schema(df, text, f"{ids} array<int>"))


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids decode to; null ids give an empty text."""
    texts = df.sparkSession.sparkContext.broadcast(load_vocabulary(model_file).texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = texts.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                decoded = pa.array([decode_ids(pieces, x.as_py() or []) for x in batch.column(ids)], pa.string())
                yield _with_column(batch, text, text, decoded)

    return df.mapInArrow(run, _schema(df, text, f"{text} string"))
