"""Words and word sequences of many texts at once, as numpy arrays.

A word is a run of characters other than space and the control characters
9 to 13. Texts are split by Arrow and each distinct word of a slice is hashed
once, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text worked on at a time; a longer single text is taken whole.
SLICE_BYTES = 8 << 20
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose texts hold at most ``limit`` bytes (or one text)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a slice of texts: ``codes`` into ``distinct``, and ``bounds`` of each text's words."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        flat = split.flatten()
        real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        self.bounds = np.concatenate([[0], np.cumsum(real)])[ends].astype(np.int64)
        coded = flat.filter(pa.array(real)).dictionary_encode()
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.distinct = coded.dictionary

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """128 bits for each word as two rows of unsigned 64-bit integers; equal words have equal bits."""
        return hashes_of(self.distinct)[:, self.codes]

    def text_of_word(self) -> np.ndarray:
        """For each word the row of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts)


def hashes_of(strings: pa.Array) -> np.ndarray:
    seen = b"".join(xxhash.xxh3_128_digest(s) for s in strings.cast(pa.binary()).to_pylist())
    return np.frombuffer(seen, np.uint64).reshape(-1, 2).T


def joined(left: np.ndarray, right: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of two neighbouring sequences from the hashes of both; their order counts."""
    mixed = left * _ODD[lane] + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _ODD[1 - lane]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sequence_hashes(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on (fewer positions than words)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, covered, block, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = block[covered : covered + count]
            out = part if out is None else joined(out, part, lane)
            covered += width
        if covered == size:
            return out
        block = joined(block[:-width], block[width:], lane)
        width *= 2


def sliding(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """Smallest (or largest, by ``pick``) of the ``size`` values from each position on."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values
