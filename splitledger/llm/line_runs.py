"""Removal of line runs that repeat across a corpus.

The corpus is a sequence of line ids.  Prefix doubling names every run of 1, 2,
4, ... lines from the names of its two halves; as a name is a hash of what the
run says, tasks agree on names without exchanging them.  A suffix is ordered
by the name of its first lines, just as many as hold ``min_words`` words, so
suffixes with a common prefix of that length form one interval, and its
earliest member is the copy that stays.  Runs that are longer are covered by
the intervals of their inner suffixes and prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.llm.words import mix
from splitledger.session import materialize

MIN_WORDS = 50
BROADCAST_LINES = 2_000_000  # most deleted lines that are sent to every task, some 30 MB
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _ODD + (right ^ np.uint64(0xD6E8FEB86659FD93)))


def runs_of(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, name, first line and end line of every shortest run with ``min_words`` words.

    For each line there is the shortest run that starts with it and the
    shortest that ends with it, where the text has so many words before or
    after.  Lines without words count for nothing.
    """
    ids, words, at, texts_of = [], [], [], []
    for number, text in enumerate(texts):
        for i, line in enumerate(text.split("\n")):
            if n := len(line.split()):
                ids.append(xxhash.xxh3_64_intdigest(line.strip().encode("utf-8", "surrogatepass")))
                words.append(n)
                at.append(i)
                texts_of.append(number)
    n = len(ids)
    places, owners = np.array(at, np.int64), np.array(texts_of, np.int64)
    total = np.concatenate([[0], np.cumsum(np.array(words, np.int64))])
    every = np.arange(n)
    ahead = np.searchsorted(total, total[:-1] + min_words)  # runs every .. ahead
    back = np.searchsorted(total, total[1:] - min_words, "right") - 1  # runs back .. every + 1
    starts, ends = np.concatenate([every, back]), np.concatenate([ahead, every + 1])
    inside = (starts >= 0) & (ends <= n)
    starts, ends = starts[inside], ends[inside]
    inside = owners[starts] == owners[ends - 1] if n else np.zeros(0, bool)
    pairs = np.unique(starts[inside] * (n + 1) + ends[inside])
    starts, ends = pairs // (n + 1), pairs % (n + 1)
    lengths = ends - starts
    names = np.array(ids, np.uint64)
    found = np.zeros(len(starts), np.uint64)
    size = 1
    while len(starts) and size <= lengths.max():
        now = (lengths >= size) & (lengths < 2 * size)
        found[now] = _join_names(names[starts[now]], names[ends[now] - size]) + lengths[now].astype(np.uint64)
        names = _join_names(names[:-size], names[size:]) if len(names) > size else names[:0]
        size *= 2
    return owners[starts] if n else starts, found, places[starts] if n else starts, (places[ends - 1] + 1 if n else ends)


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc, body, run, start, end)``: the runs of all texts; ``body`` tells texts under one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                owner, names, starts, ends = runs_of(batch.column("text").to_pylist(), min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(owner)), batch.column("body").take(pa.array(owner)),
                     pa.array(names.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))],
                    names=["doc", "body", "run", "start", "end"])

    return docs.where(F.col("text").isNotNull()).mapInArrow(run, "doc long, body long, run long, start int, end int")


def drop_repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                       removed: str = "lines_removed") -> DataFrame:
    """Delete from every text the line runs of ``min_words`` or more words that stand earlier in the corpus.

    Earlier means under a smaller key, or further up in the same text without
    overlap; a null key comes first.  Rows that are equal in key and text count
    as one document and keep or lose the same lines.  Null and empty texts stay
    as they are, and so do all other columns.  ``removed`` counts the deleted
    lines; a column that already has this name is replaced.
    """
    body = F.xxhash64(text)
    keyed = df.select(F.col(key).cast("long").alias("doc"), body.alias("body"), F.col(text).alias("text"))
    runs = materialize(line_runs(keyed, min_words), "line-runs")
    place = F.struct("doc", "body", "start", "end")
    firsts = materialize(runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("run", "first"), "first-runs")
    same = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("body") == F.col("first.body"))
    copies = runs.join(firsts, "run").where(~same | (F.col("start") >= F.col("first.end")))
    lines = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "end")),
                                                   lambda r: F.sequence(r["start"], r["end"] - 1))))
    marks = materialize(copies.groupBy(F.col("doc").alias("_doc"), F.col("body").alias("_body")).agg(lines.alias("_lines")), "later-copies")
    marked = marks.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("_lines")), F.lit(0))).first()[0]
    if marked <= BROADCAST_LINES:  # then the texts needn't be shuffled
        marks = F.broadcast(marks)
    own = df.drop(removed)
    joined = own.join(marks, own[key].cast("long").eqNullSafe(marks["_doc"]) & (F.xxhash64(own[text]) == marks["_body"]), "left")
    joined = joined.select(*[F.col(f"`{c}`") for c in own.columns], F.col("_lines").alias(removed))
    return joined.mapInArrow(lambda batches: _delete_lines(batches, text, removed), ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), f"`{removed}` int"]))


def _delete_lines(batches: Iterator[pa.RecordBatch], text: str, lines: str) -> Iterator[pa.RecordBatch]:
    """Take the listed lines out of the texts, and put their number in place of the list."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            marks, texts = batch.column(lines), batch.column(text)
            marked = np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False))
            if len(marked):
                new = texts.to_pylist()
                for i in marked.tolist():
                    parts = np.array(new[i].split("\n"), object)
                    keep = np.ones(len(parts), bool)
                    keep[marks[i].values.to_numpy()] = False
                    new[i] = "\n".join(parts[keep])
                texts = pa.array(new, texts.type)
            sizes = pc.fill_null(pc.list_value_length(marks), 0).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([*(texts if n == text else batch.column(n) for n in batch.schema.names[:-1]), sizes],
                                             names=batch.schema.names)
