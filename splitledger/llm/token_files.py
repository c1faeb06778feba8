"""Files of token ids in patched frame-of-reference blocks.

A data set of token files is a folder of Parquet files.  Each row is a chunk of
whole documents in ascending order of their ids; within the chunk, every
``BLOCK`` token ids form a block: the block's minimum is subtracted, the rest is
packed at a width that ``PERCENTILE`` of the values fit, and the high bits of
the others stand in an exception list.  ``block_starts`` indexes where each
block begins in the packed bytes, so one block can be read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitledger.llm.byte_bpe import load_encoder

BLOCK = 256
PERCENTILE = 0.9
CHUNK_IDS = 1 << 18  # a chunk ends after the document that reaches this many ids

CHUNK_SCHEMA = ("shard int, chunk int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "minimums binary, widths binary, block_starts binary, packed binary, exception_at binary, exception_bits binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Encode unsigned 32-bit ids as blocks; no ids give no blocks."""
    blocks = -(-len(ids) // BLOCK)
    table = np.empty(blocks * BLOCK, np.uint32)
    table[:len(ids)] = ids
    table[len(ids):] = ids[-1] if len(ids) else 0
    table = table.reshape(blocks, BLOCK)
    low = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = table - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    at = min(BLOCK - 1, int(np.ceil(PERCENTILE * BLOCK)) - 1)
    widths = np.partition(bits, at, axis=1)[:, at] if blocks else np.zeros(0, np.uint8)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    packed = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        planes = rest[rows][:, :, None] >> np.arange(width - 1, -1, -1, dtype=np.uint32) & np.uint32(1)
        coded = np.packbits(planes.astype(np.uint8).reshape(len(rows), -1), axis=1)
        packed[starts[rows][:, None] + np.arange(coded.shape[1])] = coded
    over = np.flatnonzero((bits > widths[:, None]).reshape(-1))
    high = rest.reshape(-1)[over].astype(np.uint64) >> widths[over // BLOCK].astype(np.uint64)
    return {"minimums": low.tobytes(), "widths": widths.tobytes(), "block_starts": starts[:-1].tobytes(),
            "packed": packed.tobytes(), "exception_at": over.astype(np.uint32).tobytes(),
            "exception_bits": high.astype(np.uint32).tobytes()}


def unpack(chunk: dict, n_ids: int) -> np.ndarray:
    """The ids of a packed chunk."""
    low, widths = np.frombuffer(chunk["minimums"], np.uint32), np.frombuffer(chunk["widths"], np.uint8)
    starts, packed = np.frombuffer(chunk["block_starts"], np.int64), np.frombuffer(chunk["packed"], np.uint8)
    rest = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        coded = packed[starts[rows][:, None] + np.arange(int(width) * BLOCK // 8)]
        planes = np.unpackbits(coded, axis=1).reshape(len(rows), BLOCK, width)
        value = np.zeros((len(rows), BLOCK), np.uint32)
        for plane in range(width):
            value = value << np.uint32(1) | planes[:, :, plane]
        rest[rows] = value
    over = np.frombuffer(chunk["exception_at"], np.uint32).astype(np.int64)
    high = np.frombuffer(chunk["exception_bits"], np.uint32).astype(np.uint64)
    flat = rest.reshape(-1)
    flat[over] |= (high << widths[over // BLOCK].astype(np.uint64)).astype(np.uint32)
    return (rest + low[:, None]).reshape(-1)[:n_ids]


def _chunks(batches: Iterator[pa.RecordBatch], key: str, text: str, encoder: tiktoken.Encoding,
            end: bytes) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        *((n, pa.binary()) for n in ("minimums", "widths", "block_starts", "packed", "exception_at", "exception_bits"))])
    shard, chunk, start = TaskContext.get().partitionId(), 0, 0
    docs: list[int | None] = []
    parts: list[bytes] = []

    def close() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), np.uint32)
        row = {"shard": shard, "chunk": chunk, "shard_start": start, "n_ids": len(ids), "doc_ids": list(docs),
               "lengths": [len(p) // 4 for p in parts]} | pack(ids)
        return pa.RecordBatch.from_pylist([row], schema)

    waiting = 0
    for batch in batches:
        for doc, value in zip(batch.column(key), batch.column(text), strict=True):
            docs.append(doc.as_py())
            parts.append(encoder.encode_to_numpy(value.as_py() or "", allowed_special="all").tobytes() + end)
            waiting += len(parts[-1]) // 4
            if waiting >= CHUNK_IDS:
                yield close()
                chunk, start, waiting = chunk + 1, start + waiting, 0
                docs.clear()
                parts.clear()
    if docs:
        yield close()


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, end each document with ``end_id`` and write the ids in ascending order of the key.

    An added token that stands in a text gets its own id, as the tokenizer
    gives it.  A null or empty text gives the end id alone.  Documents without a key come
    first; documents with equal keys stand next to each other.  Other columns
    are left out.  A table without rows gives a folder without chunks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = df.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _chunks(batches, key, text, load_encoder(tokenizer_json.value, added=True), end)

    (df.select(F.col(key).cast("long").alias(key), text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
     .mapInArrow(run, CHUNK_SCHEMA).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids`` packed as 32-bit integers.

    The files' starts come from sums over files; each chunk is decoded by itself.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("files_before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row, row["n_ids"]).tobytes()
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["shard_start"] + row["files_before"]),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return chunks.join(F.broadcast(shards), "shard").mapInArrow(run, "doc_id long, start long, ids binary")
