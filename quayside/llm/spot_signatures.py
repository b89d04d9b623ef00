"""Document fingerprints from spot signatures, and how alike they are.

A spot is a common word (an article, a conjunction, a short verb). Its signature is
that word with the next ``chain`` content words after it, whatever common words stand
between. Navigation and lists have few common words, so signatures describe the prose.
A text without any signature is described by its words instead.

The fingerprint is the sorted set of 32-bit signature hashes in hexadecimal, 8 digits
each. Two fingerprints are compared by the Jaccard likeness of their sets. Sets are
partitioned by length: if the shorter of two has less than ``least`` times as many
members as the longer, their likeness is lower too, and they are never intersected.

``with_successors`` compares each document with the next one and with an edited version
of itself: a test of how a fingerprint reacts to a text that is half replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, hashes_of, joined, sliced

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was "
    "we were which will with you aber als auch auf aus das dem den der des die ein eine er es für ich im ist mit nicht sich sie "
    "sind und von war wie wir zu au avec ce dans du elle en est et il ils je la le les mais ne ou par pas pour que qui sont sur un "
    "une vous al como con de del el ella ellos era los las lo más no para pero por se sin son su sus una y"
).split()
_COMMON = frozenset(COMMON_WORDS)


def signature_sets(texts: pa.Array, chain: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, bounds): the sorted distinct signature hashes of each text in a row, and where each text's begin and end."""
    words = Words(texts)
    plain = [w.lower().strip(".,;:!?()[]{}\"'«»„“”–-*_#|") for w in words.distinct.to_pylist()]
    hashes = hashes_of(pa.array(plain, pa.string()))[0][words.codes]
    common = np.array([w in _COMMON for w in plain], bool)[words.codes]
    content = np.flatnonzero(~common & np.array([bool(w) for w in plain], bool)[words.codes])
    text_of = words.text_of_word()
    spots = np.flatnonzero(common)
    following = np.searchsorted(content, spots)
    fits = following + chain <= len(content)
    spots, following = spots[fits], following[fits]
    whole = text_of[content[following + chain - 1]] == text_of[spots]
    spots, following = spots[whole], following[whole]
    signature = hashes[spots]
    for step in range(chain):
        signature = joined(signature, hashes[content[following + step]])
    owner = text_of[spots].astype(np.uint64)
    bare = np.bincount(text_of[spots], minlength=len(texts)) == 0
    rest = bare[text_of]
    keyed = np.unique(np.concatenate([owner, text_of[rest].astype(np.uint64)]) << np.uint64(32)
                      | np.concatenate([signature, hashes[rest]]) >> np.uint64(32))
    counts = np.bincount((keyed >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    return (keyed & np.uint64(0xFFFFFFFF)).astype(">u4"), np.concatenate([[0], np.cumsum(counts)])


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets, or 0 if their lengths alone put it below ``least``; two empty sets are alike."""
    longer = max(len(left), len(right))
    if not longer:
        return 1.0
    if min(len(left), len(right)) < least * longer or not min(len(left), len(right)):
        return 0.0
    at = np.minimum(np.searchsorted(left, right), len(left) - 1)
    both = int(np.count_nonzero(left[at] == right))
    return both / (len(left) + len(right) - both)


def _in_order(docs: DataFrame, ranges: int) -> DataFrame:
    """All rows by ranges of their id, each range sorted and followed by a copy of the first row of the next (``guest``)."""
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       place.alias("place"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"))
    shares = [k / ranges for k in range(1, ranges)]
    edges = sorted(set(rows.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] or []))
    rows = rows.withColumn("range", F.size(F.filter(F.lit(edges) if edges else F.array().cast("array<long>"), lambda e: e < F.col("place"))))
    first = {r["range"]: r["first"] for r in rows.groupBy("range").agg(F.min(F.struct("place", "tie")).alias("first")).collect()}
    filled = sorted(first)
    home = F.struct("range", F.lit(False).alias("guest"))
    if not filled:
        return rows.select("doc_id", "text", home.alias("seat"))
    before = dict(zip(filled, [filled[-1], *filled]))
    known = [first.get(k, (0, 0)) for k in range(filled[-1] + 1)]
    at = F.col("range")
    leads = (F.get(F.lit([k[0] for k in known]), at) == F.col("place")) & (F.get(F.lit([k[1] for k in known]), at) == F.col("tie"))
    visit = F.struct(F.get(F.lit([before.get(k, 0) for k in range(filled[-1] + 1)]), at).cast("int").alias("range"), F.lit(True).alias("guest"))
    seated = rows.withColumn("seat", F.explode(F.when(leads, F.array(home, visit)).otherwise(F.array(home))))
    return seated.repartition("seat.range").sortWithinPartitions("seat", "place", "tie").select("doc_id", "text", "seat")


def with_successors(docs: DataFrame, chain: int = 2) -> DataFrame:
    """Per row: fingerprints of the text and of its edited version, and their likeness to each other and to the next text's.

    In the edited version the last half of the code points, rounded down, is replaced by
    as many (or all) from the start of the next document in ascending order of the id;
    after the last comes the first. Null texts count as empty, null ids come first, and
    different texts with the same id are ordered by a hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in sliced(batches, limit=4 << 20):
            # the last row waits for its successor
            table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            held = table.slice(len(table) - 1).to_batches()[0]
            texts = table["text"].to_pylist()
            guest = table["seat"].combine_chunks().field("guest").to_pylist()
            own = [k for k in range(len(texts) - 1) if not guest[k]]
            if not own:
                continue
            edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in own]
            sets, bounds = signature_sets(table["text"].combine_chunks(), chain)
            edited_sets, edited_bounds = signature_sets(pa.array(edited, pa.string()), chain)
            one = lambda k: sets[bounds[k] : bounds[k + 1]]
            new = [edited_sets[a:b] for a, b in zip(edited_bounds, edited_bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].combine_chunks().take(pa.array(own)), pa.array([len(texts[k]) for k in own]),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
                pa.array([one(k).tobytes().hex() for k in own]), pa.array([n.tobytes().hex() for n in new]),
                pa.array([likeness(one(k), n) for k, n in zip(own, new)]), pa.array([likeness(one(k), one(k + 1)) for k in own]),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _in_order(docs, ranges).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
