"""SimHash fingerprints and the groups that documents form at a few differing bits.

A text is lower-cased (A to Z only), cut into words and hashed by its runs of
``shingle`` words, repeats included. A bit of the 64-bit fingerprint is set if it
is set in over half of those hashes. Texts without words have fingerprint zero.

Fingerprints are compared by pigeonring filtering. The 64 bits form a ring of
``max_distance + 1`` segments. If two fingerprints differ in at most
``max_distance`` bits, some segment starts a chain in which the first segment is
equal and the first n segments together differ in at most n - 1 bits. As the
second segment of the chain then differs in at most one bit, one of its halves
is equal too: fingerprints meet by an equal segment and an equal half of the next
one. The longer prefixes of the chain then prune the pairs met before all 64 bits
are compared.

Equal fingerprints are collapsed first. Pairs are compared inside sorted
partitions and only links that connect something new leave a task, so a group of
n near copies gives n - 1 links at most.

Null texts count as empty. Repeated rows are returned as often as they come. Rows
with a null id take part; a group of nothing else has a null component. Further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import sliced
from quayside.operators.components import linked_components
from quayside.session import shared_dir

SEED = 42


def text_fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], ">u8")
    times = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):  # bounds the memory for very long texts
        bits = np.unpackbits(hashes[part : part + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1)
        times += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * times > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) per row of ``docs``: the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            bits = np.array([text_fingerprint(t or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, bits long")


def _ring(max_distance: int) -> list[tuple[int, int, int]]:
    """(start, width, width of the next) of each segment, in bits from the highest."""
    edges = [round(64 * k / (max_distance + 1)) for k in range(max_distance + 2)]
    widths = np.diff(edges).tolist()
    return [(edges[k], widths[k], widths[(k + 1) % len(widths)]) for k in range(len(widths))]


def _turned(bits: np.ndarray, by: np.ndarray | int) -> np.ndarray:
    """The ring of bits turned so that position ``by`` comes first."""
    by = np.asarray(by, np.uint64)
    return bits << by | bits >> (np.uint64(64) - by) % np.uint64(64)


def _keyed(max_distance: int):
    """Every fingerprint once for each segment and each half of the next segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            keys = []
            for chain, (start, width, following) in enumerate(_ring(max_distance)):
                turned = _turned(bits, start)
                first = turned >> np.uint64(64 - width)
                left = following // 2
                for half, (skip, size) in enumerate(((0, left), (left, following - left))):
                    part = turned << np.uint64(width + skip) >> np.uint64(64 - size)
                    keys.append((first << np.uint64(size) | part) << np.uint64(8) | np.uint64(2 * chain + half))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(bits.view(np.int64), len(keys)))],
                names=["key", "bits"])

    return run


def _within_chain(differing: np.ndarray, chain: np.ndarray, max_distance: int) -> np.ndarray:
    """Indices of the pairs whose chain keeps to its budget throughout; the last prefix is the whole fingerprint."""
    ring = _ring(max_distance)
    starts = np.array([s for s, _, _ in ring], np.uint64)
    widths = np.array([w for _, w, _ in ring], np.int64)
    turned = _turned(differing, starts[chain])
    alive, reach = np.arange(len(differing)), np.zeros(len(differing), np.int64)
    for budget in range(max_distance + 1):
        reach = reach + widths[(chain[alive] + budget) % len(ring)]
        prefix = turned[alive] >> (64 - reach).astype(np.uint64)
        good = np.bitwise_count(prefix) <= budget
        alive, reach = alive[good], reach[good]
    return alive


def _linked(max_distance: int):
    """Links between fingerprints with equal keys, from rows sorted by key; a forest for each run of keys."""

    def links(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(keys))
        left, right = [], []
        at, step = np.arange(len(keys)), 0
        while len(at):
            step += 1
            at = at[at + step < len(keys)]
            at = at[keys[at + step] == keys[at]]
            apart = at[root[at] != root[at + step]]  # what is connected already needs no other link
            chain = ((keys[apart] & 0xFF) >> 1).astype(np.int64)
            near = apart[_within_chain(bits[apart] ^ bits[apart + step], chain, max_distance)]
            for one, other in zip(near.tolist(), (near + step).tolist()):
                a, b = one, other
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    left.append(one)
                    right.append(other)
            while len(near) and (root[root] != root).any():
                root = root[root]
        signed = bits.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[np.array(left, np.int64)]), pa.array(signed[np.array(right, np.int64)])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            if whole:
                yield links(keys[:whole], bits[:whole])
                keys, bits = keys[whole:], bits[whole:]
        if len(keys):
            yield links(keys, bits)

    return run


def near_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``bits``) at ``max_distance`` bits or fewer."""
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be 1 to 15")
    keyed = distinct.select("bits").mapInArrow(_keyed(max_distance), "key long, bits long")
    return keyed.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(_linked(max_distance), "a long, b long")


def near_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row: 16 hex digits, and the smallest id reachable by links."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("_id"))
    labels = linked_components(near_links(distinct, max_distance)).select(F.col("id").alias("bits"), "label")
    member = distinct.join(labels, "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    smallest = member.groupBy("label").agg(F.min("_id").alias("component_id"))
    groups = member.join(smallest, "label").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
