"""A compact store for token ids: range-coded segments of documents in order of their id.

A store is a Parquet folder, so that it can lie wherever Spark writes. Each row is a
segment: whole documents in ascending order, their ids coded by ``range_coder`` in
blocks with a checksum each. Documents are dealt to tasks by ranges of their id.
A segment knows its part of the order and where it starts in there; with the sums of
the parts every document's place among all ids is known.

Segment layout, little-endian: ``TOKS``, then as 32-bit integers the number of
documents, of blocks, the block length and the bound of the ids; then 64-bit counts of
ids by document, the sizes and checksums of the blocks as 32-bit integers, the blocks.

Each document ends with an end id. Null texts count as empty. Rows with equal ids are
all stored, in the order of a hash of their text; null ids come first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.range_coder import decode_blocks, encode_blocks
from quayside.llm.token_ids import encode, tokenizer_file, with_end
from quayside.llm.words import sliced
from quayside.session import work_dir

_HEAD = struct.Struct("<4s4I")


def to_segment(ids: np.ndarray, counts: np.ndarray, ids_below: int) -> bytes:
    length, blocks, checksums = encode_blocks(ids, ids_below)
    return b"".join([_HEAD.pack(b"TOKS", len(counts), len(blocks), length, ids_below), counts.astype("<i8").tobytes(),
                     np.array([len(b) for b in blocks], "<u4").tobytes(), np.array(checksums, "<u4").tobytes(), *blocks])


def from_segment(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(ids, count of ids by document); raises ValueError if the segment is damaged."""
    magic, documents, blocks, length, ids_below = _HEAD.unpack_from(segment)
    if magic != b"TOKS":
        raise ValueError("not a token segment")
    counts = np.frombuffer(segment, "<i8", documents, _HEAD.size)
    sizes, checksums = np.frombuffer(segment, "<u4", 2 * blocks, at := _HEAD.size + 8 * documents).reshape(2, -1)
    ends = at + 8 * blocks + np.cumsum(sizes, dtype=np.int64)
    parts = [segment[e - s : e] for e, s in zip(ends.tolist(), sizes.tolist())]
    return decode_blocks(parts, checksums.tolist(), length, int(counts.sum()), ids_below), counts


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0, ids_below: int = 50257,
                 segment_ids: int = 6_000_000) -> None:
    """Encode ``docs`` (doc_id, text) and store the ids under ``path``."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def flushed() -> pa.RecordBatch:
            names, ids, counts = zip(*waiting)
            segment = to_segment(np.concatenate(ids), np.concatenate(counts), ids_below)
            return pa.RecordBatch.from_pylist([{"part": part, "start": before, "n_ids": size, "doc_ids": pa.concat_arrays(names).to_pylist(),
                                                "segment": segment}], _SEGMENT)

        for batch in sliced(batches, limit=12 << 20):
            ids, bounds = with_end(*encode(batch["text"], vocabulary), end_id)
            waiting.append((batch["doc_id"], ids, np.diff(bounds)))
            size += len(ids)
            if size >= segment_ids:
                yield flushed()
                before, waiting, size = before + size, [], 0
        if waiting:
            yield flushed()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(segments, "part int, start long, n_ids long, doc_ids array<long>, segment binary").write.parquet(path)


_SEGMENT = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("segment", pa.binary())])


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each stored document; ``digest``: ids_crc32 in place of the ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, counts = from_segment(batch["segment"][row].as_py())
                ends = np.cumsum(counts)
                starts = ends - counts
                if digest:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["first"][row].as_py()), pa.array(counts), last],
                    names=["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])

    stored = spark.read.parquet(path)
    sums = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    before = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_before"))
    placed = stored.join(F.broadcast(before), "part").select("doc_ids", "segment", (F.col("start") + F.col("_before")).alias("first"))
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, " + ("ids_crc32 long" if digest else "ids array<int>"))


def stored_digests(docs: DataFrame) -> DataFrame:
    """Store the ids of ``docs`` in the shared folder and return what the store gives back for each document."""
    path = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    return read_tokens(docs.sparkSession, path, digest=True)
