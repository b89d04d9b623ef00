"""Best-fit packing of tokenized documents into sequences of a fixed length.

A document is its ids and an end id. Only a document longer than a sequence is
cut: into full sequences, of which the first may be shorter. The pieces are packed
by hierarchical residual packing:

* The pieces are dealt evenly over partitions of at most some ``share`` pieces, so that
  each has the same mix of lengths, however the documents are ordered.
* Every partition packs its own pieces, longest first, each into the fullest
  sequence that still has room for it.
* Sequences that are full or nearly full are done. Of the others the emptiest go
  on, at most ``residual`` from each partition.
* Groups of partitions merge theirs as items of a new best-fit round, up to a
  single group, which is never larger than ``fan_in`` times ``residual`` items.

Only ids, lengths and places move between tasks, never tokens or texts. A packer
holds the pieces of one partition, some 50 bytes for each.

Null texts count as empty and give a piece with the end id alone. Repeated rows
are packed as often as they come. Null ids are kept. Further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.token_ids import encode, tokenizer_file, with_end
from quayside.llm.words import sliced
from quayside.session import shared_dir

_CUT = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECES = f"{_CUT}, sequence_id long, offset long, node int, open boolean"
_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item, longest first, into the fullest bin with room for it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free room
    rooms, count = 0, 0  # a bit for each room that some open bin has
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[item], offsets[item] = at, capacity - room
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets


def _still_open(used: np.ndarray, capacity: int, residual: int) -> np.ndarray:
    """Which bins go on: the emptiest of those that aren't nearly full."""
    emptiest = np.argsort(used, kind="stable")[:residual]
    going = np.zeros(len(used), bool)
    going[emptiest] = used[emptiest] < capacity - capacity // 256
    return going


def pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """Every piece of every document: its part of the document and the checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=12 << 20):
            ids, bounds = with_end(*encode(batch["text"], vocabulary), end_id)
            size = np.diff(bounds)
            count = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = (size - (count - 1) * capacity)[row]
            start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first)
            at = bounds[row] + start
            raw = ids.astype("<u4", copy=False)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                                              "length": length, "ids_crc32": np.array(crc, np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _CUT)


def pack_partitions(cut: DataFrame, capacity: int, residual: int) -> DataFrame:
    """Every piece with its place after packing inside its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if not found:
            return
        table = pa.Table.from_batches(found)
        length = table["length"].to_numpy()
        bins, offsets = best_fit(length, capacity)
        node = TaskContext.get().partitionId()
        going = _still_open(np.bincount(bins, length).astype(np.int64), capacity, residual)[bins]
        for name, values in (("sequence_id", bins + (node << 32)), ("offset", offsets), ("node", np.full(len(bins), node, np.int32)),
                             ("open", going)):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches(max_chunksize=1 << 16)

    return cut.mapInArrow(run, _PIECES)


def _merge(capacity: int, residual: int, fan_in: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        used = rows.groupby("sequence_id")["length"].sum()
        bins, offsets = best_fit(used.to_numpy(), capacity)
        item = used.index.get_indexer(rows["sequence_id"])
        names = np.zeros(bins.max() + 1, np.int64)
        names[bins] = used.index.to_numpy()  # a merged sequence takes the id of one of its parts
        going = _still_open(np.bincount(bins, used.to_numpy()).astype(np.int64), capacity, residual)
        return rows.assign(sequence_id=names[bins[item]], offset=rows["offset"].to_numpy() + offsets[item],
                           node=rows["node"] // fan_in, open=going[bins[item]])

    return run


def pack(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None, residual: int = 4096,
         fan_in: int = 8, share: int = 1 << 16) -> DataFrame:
    """A row for each piece of each document: its part of the document, checksum of its ids, sequence and offset there."""
    shared_dir(docs.sparkSession)
    cut = pieces(docs, capacity, end_id, vocabulary or tokenizer_file("byte_bpe_50k.json")).checkpoint()
    # in turn and not by a key: repeated rows would meet in one partition
    dealt = cut.repartition(max(1, -(-cut.count() // share)))
    level = pack_partitions(dealt, capacity, residual).checkpoint()
    done = level.where(~F.col("open")).select(_COLUMNS)
    nodes = (level.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 1:
        merged = level.where("open").groupBy(F.floor(F.col("node") / fan_in)).applyInPandas(
            _merge(capacity, residual, fan_in), _PIECES)
        level = merged.checkpoint()
        done = done.unionByName(level.where(~F.col("open")).select(_COLUMNS))
        nodes = -(-nodes // fan_in)
    return done.unionByName(level.where("open").select(_COLUMNS))
