"""Removal of word windows that occur earlier in the corpus.

A window is ``size`` consecutive words of one document. Every word that lies in
a window whose word sequence also starts earlier (in a document with a smaller
id, or further up in the same one) is removed. Documents are judged on their
original text, so a passage shared by many documents stays in the first one.

1. *Sketch.* A count-min sketch counts windows. A window is counted through its
   anchor, the shingle with the smallest hash among its shingles, so the windows
   around one anchor cost one count. Equal windows have equal anchors at
   different places, hence the count of an anchor is never below that of its
   windows. Every partition sends the cells it touched; their sums are merged
   and leave one bit per cell: touched twice or more.
2. *Exact groups.* Only windows whose anchor is estimated to repeat go on, with
   128-bit hashes of their word sequences. A slice of documents keeps the first
   of its equal windows as contender and marks the others right away, so a
   passage that a third of all documents share sends one window per slice. The
   contenders meet by anchor and all but the first are marked.
3. *Removal.* The marks meet the texts by document.

The sketch has ``lines`` lines of cells, sized by the amount of text up to
``max_sketch_bytes``, the most that is broadcast. In a corpus beyond that more
windows pass the sketch than repeat: that costs work in step 2, never a result.

Null texts count as empty. Rows with equal id and text are one document stored
twice: they get the same result and don't take words from each other. Among
different texts with the same id the order is that of a hash of the text. A null
id comes first. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, joined, sequence_hashes, sliced, sliding
from quayside.session import shared_dir

BLOCK = 1 << 16  # cells of a sketch line that are merged together
_LINE_SEEDS = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85], np.uint64)


def _cells(anchors: np.ndarray, line: int, cells: int) -> np.ndarray:
    return joined(anchors, np.broadcast_to(_LINE_SEEDS[line], anchors.shape)) & np.uint64(cells - 1)


class _Windows:
    """All windows of a slice of texts: start word, text and anchor."""

    def __init__(self, texts: pa.Array, size: int, shingle: int):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        text_of = self.words.text_of_word()
        count = max(0, len(self.words) - size + 1)
        self.within = text_of[:count] == text_of[size - 1 :] if count else np.empty(0, bool)
        if count:
            self.shingles = sequence_hashes(self.hashes[0], shingle) | np.uint64(1)
            self.anchor = np.where(self.within, sliding(self.shingles, size - shingle + 1), np.uint64(0))
        else:
            self.shingles = self.anchor = np.empty(0, np.uint64)
        self.text_of = text_of
        self.span = size - shingle + 1

    def anchors(self) -> np.ndarray:
        """The hash of every shingle that is the smallest of some window, once for each place."""
        if not len(self.anchor):
            return self.anchor
        edge = np.zeros(self.span - 1, np.uint64)
        smallest_around = sliding(np.concatenate([edge, self.anchor, edge]), self.span, np.maximum)
        return self.shingles[self.shingles == smallest_around]


def _sketch(docs: DataFrame, size: int, shingle: int, lines: int, cells: int) -> list[np.ndarray]:
    """For every line a bit per cell: set if windows touched it at least twice."""

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=4 * (8 << 20)):
            anchors = np.concatenate([_Windows(b["text"], size, shingle).anchors() for b in sliced([batch])])
            rows = []
            for line in range(lines):
                at = np.sort(_cells(anchors, line, cells))
                at = at[np.concatenate([np.ones(min(2, len(at)), bool), at[2:] != at[:-2]])]  # two tell as much as more
                blocks, starts = np.unique(at >> np.uint64(16), return_index=True)
                parts = np.split((at & np.uint64(BLOCK - 1)).astype(np.uint16), starts[1:])
                rows += [(line, int(b), p.tobytes()) for b, p in zip(blocks, parts)]
            yield pa.RecordBatch.from_pylist([dict(zip(("line", "block", "cells"), r)) for r in rows], _TOUCHED)

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        times = np.bincount(np.frombuffer(b"".join(rows["cells"]), np.uint16), minlength=BLOCK)
        return pd.DataFrame({"line": [key[0]], "block": [key[1]], "bits": [np.packbits(times > 1).tobytes()]})

    found = docs.select("text").mapInArrow(touched, "line int, block int, cells binary")
    bits = [np.zeros(cells // 8, np.uint8) for _ in range(lines)]
    for row in found.groupBy("line", "block").applyInPandas(merged, "line int, block int, bits binary").toLocalIterator():
        bits[row["line"]][row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


_TOUCHED = pa.schema([("line", pa.int32()), ("block", pa.int32()), ("cells", pa.binary())])
_RUNS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("tie", pa.int64()), ("start", pa.int32()),
                   ("length", pa.int32()), ("windows", pa.binary())])
_RUNS_DDL = "anchor long, doc_id long, tie long, start int, length int, windows binary"


def _runs(doc: np.ndarray, start: np.ndarray, anchor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive windows of one document (and one anchor)."""
    if not len(doc):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = (np.diff(doc) != 0) | (np.diff(start) != 1)
    if anchor is not None:
        new |= anchor[1:] != anchor[:-1]
    first = np.flatnonzero(np.concatenate([[True], new]))
    return first, np.diff(np.concatenate([first, [len(doc)]]))


def _first_of_equal(high: np.ndarray, low: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each window the smallest place among the windows with its hash."""
    order = np.lexsort((place, low, high))
    high, low = high[order], low[order]
    new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    out = np.empty(len(place), place.dtype)
    out[order] = place[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _candidates(bits, size: int, shingle: int, cells: int):
    """Windows that the sketch takes for repeated: contenders with hashes, and runs already known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = bits.value
        for batch in sliced(batches):
            windows = _Windows(batch["text"], size, shingle)
            at = np.flatnonzero(windows.within)
            for line, marked in enumerate(lines):
                cell = _cells(windows.anchor[at], line, cells)
                at = at[(marked[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1]
            if not len(at):
                continue
            high, low = (sequence_hashes(windows.hashes[lane], size, lane)[at] for lane in (0, 1))
            doc, tie = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "tie"))
            # rows by their place in the corpus; a stored copy of a row has the same place
            rank = np.unique(np.rec.fromarrays([doc, tie]), return_inverse=True)[1].ravel()
            row, start = windows.text_of[at], at - windows.words.bounds[windows.text_of[at]]
            place = rank[row].astype(np.int64) << 32 | start
            contends = _first_of_equal(high, low, place) == place
            for kept in (True, False):
                mine = np.flatnonzero(contends == kept)
                anchor = windows.anchor[at[mine]]
                first, length = _runs(row[mine], start[mine], anchor if kept else None)
                rows = row[mine][first]
                # settled runs only pass through: any key will do, and a spread one keeps tasks even
                key = anchor[first].view(np.int64) if kept else (doc[rows] * 1_000_003 + start[mine][first])
                packed = np.stack([high[mine], low[mine]], 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc[rows]), pa.array(tie[rows]), pa.array(start[mine][first].astype(np.int32)),
                     pa.array(length.astype(np.int32)),
                     pa.array([packed[a : a + n].tobytes() if kept else None for a, n in zip(first, length)], pa.binary())],
                    schema=_RUNS)

    return run


def _later_windows(runs: pd.DataFrame) -> pd.DataFrame:
    """The runs of windows of which an equal one starts earlier."""
    settled = runs["windows"].isna()
    out = [runs.loc[settled, ["doc_id", "tie", "start", "length"]]]
    runs = runs[~settled].sort_values(["doc_id", "tie", "start"], ignore_index=True)
    if len(runs):
        length = runs["length"].to_numpy()
        row = np.repeat(np.arange(len(runs)), length)
        start = runs["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        high, low = np.frombuffer(b"".join(runs["windows"]), np.uint64).reshape(-1, 2).T
        document = runs.groupby(["doc_id", "tie"], sort=True).ngroup().to_numpy()[row]
        place = document.astype(np.int64) << 32 | start
        later = np.flatnonzero(_first_of_equal(high, low, place) != place)
        first, size = _runs(document[later], start[later])
        at = row[later][first]
        out.append(pd.DataFrame({"doc_id": runs["doc_id"].to_numpy()[at], "tie": runs["tie"].to_numpy()[at],
                                 "start": start[later][first], "length": size}))
    return pd.concat(out)


def _without(size: int):
    """Texts without the words of their marked windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            out = []
            for text, marks in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["marks"].to_pylist()):
                text = text or b""
                words = kept = text.split()
                if marks:
                    keep = bytearray(b"\1") * len(words)
                    for mark in marks:
                        covered = mark["length"] + size - 1
                        keep[mark["start"] : mark["start"] + covered] = bytes(covered)
                    kept = [w for w, k in zip(words, keep) if k]
                line = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(line).hexdigest(), line if marks else text))
            words, removed, digests, texts = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def text_key(column: str = "text"):
    """Tells apart different texts under one id."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def remove_repeated_windows(
    docs: DataFrame, size: int = 20, shingle: int = 8, lines: int = 2, max_sketch_bytes: int = 64 << 20
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row, n_words, n_removed, kept_sha256, kept_text.

    ``row`` has all columns of the row but the text. ``kept_text`` has the kept words
    joined by one space, or is the text itself if no word was removed;
    ``kept_sha256`` is always that of the joined words.
    """
    if not 1 <= shingle <= size or not 1 <= lines <= len(_LINE_SEEDS):
        raise ValueError("shingle must be 1 to size, lines 1 to 4")
    spark = docs.sparkSession
    shared_dir(spark)
    # a null id takes part as the smallest one
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    keyed = docs.select(doc_id.alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"),
                        F.col("text").cast("string").alias("text"), rest.alias("row"))
    characters = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = BLOCK
    while cells < characters // 10 and 2 * cells * lines <= 8 * max_sketch_bytes:  # about four cells for each anchor
        cells *= 2
    bits = spark.sparkContext.broadcast(_sketch(keyed, size, shingle, lines, cells))
    found = keyed.select("doc_id", "tie", "text").mapInArrow(_candidates(bits, size, shingle, cells), _RUNS_DDL)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = (
        found.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
        .applyInPandas(_later_windows, "doc_id long, tie long, start int, length int")
        .groupBy("doc_id", "tie")
        .agg(F.collect_list(F.struct("start", "length")).alias("marks"))
    )
    joined_marks = keyed.join(marks, ["doc_id", "tie"], "left").select("row", "text", "marks")
    return joined_marks.mapInArrow(
        _without(size),
        f"row {keyed.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def removal_digests(docs: DataFrame, size: int = 20) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of the kept words joined by one space."""
    return remove_repeated_windows(docs.select("doc_id", "text"), size).select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256")
