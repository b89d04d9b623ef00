"""Stretches of text that repeat one phrase over and over, and texts with each of them cut to one phrase.

A run is a stretch of words with a period: every word equals the one ``period`` words further on.
It covers at least ``repeats`` periods and ``shortest`` words, and neither neighbouring
word could join it. Its period is the smallest it has.

Two places of a text form a maximal pair if the words from each on agree for ``common`` words and no longer, and the
words to their left differ. If the places are close enough, ``common >= (repeats - 1) * distance``, the pair
spans ``common + distance`` words with that distance as a period that can't be extended on either side:
it is a run. Runs are therefore read off the maximal pairs, without extending anything:

1. Only places whose next words recur near by can be part of such a pair; all others are set aside.
2. The texts' suffixes are sorted. Suffixes with a common beginning form an interval, and intervals nest into a tree.
3. From the bottom up, each interval joins the places of its parts. Places are classed by the word to their
   left: parts of one and the same class have no maximal pair between them and are joined unseen. Otherwise each
   place of the smaller part is paired with its neighbours in the larger one. Farther places would only give multiples of the period.

Texts are split over tasks, and a text is worked on whole. Null and empty texts have no runs. Rows with equal ids or
texts are judged one by one, an empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, joined, sequence_hashes, sliced

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _recurring(words: Words, text_of: np.ndarray, size: int, repeats: int) -> np.ndarray:
    """Places that may lie in a run: their next ``size`` words recur at a distance that fits the stretch of such places."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.int64)
    ahead = joined(sequence_hashes(words.codes.astype(np.uint64), size), text_of[:count].astype(np.uint64))
    at = np.flatnonzero(text_of[:count] == text_of[size - 1 :])
    order = at[np.argsort(ahead[at], kind="stable")]
    gap = np.where(ahead[order[1:]] == ahead[order[:-1]], np.diff(order), np.iinfo(np.int64).max)
    nearest = np.full(count, np.iinfo(np.int64).max)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    kept = np.flatnonzero(nearest < count)
    for _ in range(3):
        first = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
        stretch = np.diff(np.append(first, len(kept)))
        kept = kept[nearest[kept] * repeats <= np.repeat(stretch, stretch) + size - 1]
    return kept


def _starts(new: np.ndarray) -> np.ndarray:
    """For each element the index of the last one marked as new."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """The place of each suffix in sorted order, by doubling the number of words compared."""
    count = len(codes)
    rank = np.full(count + 1, -1, np.int64)
    own, following, rows, compared = np.zeros(count, np.int64), codes, np.arange(count), 0
    while len(rows):
        order = np.lexsort((following, own))
        rows, own, following = rows[order], own[order], following[order]
        group = np.diff(own, prepend=-1) != 0
        part = group | (np.diff(following, prepend=-2) != 0)
        first = _starts(part)
        rank[rows] = own + first - _starts(group)
        alone = part & np.append(part[1:], True)
        rows = rows[~alone]
        compared = max(1, 2 * compared)
        own, following = rank[rows], rank[np.minimum(rows + compared, count)]
    return rank[:count]


def _common(codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words agree from each left place and its right place on; the last code equals no other."""
    length = np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    for step in range(64):
        open_ = open_[codes[left[open_] + step] == codes[right[open_] + step]]
        if not len(open_):
            return length
        length[open_] += 1
    for k in open_.tolist():
        a, b, block = int(left[k]) + 64, int(right[k]) + 64, 256
        while True:
            width = min(block, len(codes) - max(a, b))
            differ = codes[a : a + width] != codes[b : b + width]
            if differ.any():
                length[k] = a + int(differ.argmax()) - left[k]
                break
            a, b, block = a + width, b + width, 4 * block
    return length


def _shared(codes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """How many words each sorted suffix shares with the one before it."""
    before = np.full(len(codes), -9, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    at = np.sort(suffixes[1:])
    # one word on, a pair shares one word less
    goes_on = (before[at - 1] == before[at] - 1) & (codes[at - 1] == codes[before[at] - 1]) & (at > 0) & (before[at] > 0)
    head = _starts(~goes_on)
    first = np.flatnonzero(~goes_on)
    length = np.zeros(len(at), np.int64)
    length[first] = _common(codes, before[at[first]], at[first])
    shared = np.zeros(len(codes), np.int64)
    shared[at] = length[head] - (at - at[head])
    return shared[suffixes]


def maximal_pairs(suffixes: list[int], shared: list[int], left: list[int], size: int, repeats: int, shortest: int) -> list:
    """(start, length, distance) of the maximal pairs that are runs, from sorted suffixes; ``left`` has the word before each place."""
    found = []

    def merged(one: tuple[list[int], int | None], other: tuple[list[int], int | None], length: int):
        (many, word), (few, word_of_few) = (one, other) if len(one[0]) >= len(other[0]) else (other, one)
        if word is None or word != word_of_few:
            reach = length // (repeats - 1)
            for place in few:
                k = bisect_left(many, place)
                for near in many[max(k - 1, 0) : k + 1]:
                    distance = abs(place - near)
                    if distance <= reach and length + distance >= shortest and left[place] != left[near]:
                        found.append((min(place, near), length + distance, distance))
            if word != word_of_few:
                word = None
        if few[0] > many[-1]:
            many += few
        elif 16 * len(few) < len(many):
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        return many, word

    intervals: list[tuple[int, tuple]] = []  # open ones, outermost first: common words, places so far with their class
    part = None
    for place, length in zip([*suffixes, None], [*shared, 0]):
        while intervals and intervals[-1][0] >= length:
            common, places = intervals.pop()
            part = merged(places, part, common)
            if common == length:
                break
        if part and length >= size:
            intervals.append((length, part))
        if place is not None:
            part = [place], left[place]
    return found


def runs_of(texts: pa.Array, repeats: int = 4, shortest: int = 6) -> dict[int, list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text that has some, by row."""
    if repeats < 3:
        raise ValueError("a run must cover at least 3 periods")
    # so many words recur one period on from every place of a run but its end, without a gap
    size = min(max(repeats * period, shortest) - 2 * period + 1 for period in range(1, shortest + 2))
    words = Words(texts)
    text_of = words.text_of_word()
    kept = _recurring(words, text_of, size, repeats)
    if not len(kept):
        return {}
    touched = np.zeros(len(texts), bool)
    touched[text_of[kept]] = True
    place = np.flatnonzero(touched[text_of])  # all words of the texts that may have runs
    codes = np.unique(text_of[place].astype(np.int64) << 32 | words.codes[place], return_inverse=True)[1]
    kept = np.searchsorted(place, kept)
    suffixes = kept[np.argsort(suffix_ranks(codes)[kept])]
    codes = np.append(codes, -1)
    shared = _shared(codes, suffixes)
    shared[0] = 0
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(suffixes.tolist(), shared.tolist(), np.roll(codes, 1).tolist(), size, repeats, shortest):
        smallest[start, length] = min(period, smallest.get((start, length), period))
    out = defaultdict(list)
    for (start, length), period in smallest.items():
        text = int(text_of[place[start]])
        out[text].append((int(place[start] - words.bounds[text]), length, period))
    return {text: sorted(runs, key=lambda r: (r[0], r[2])) for text, runs in out.items()}


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Per row: doc_id, its ``runs`` by start and period, and ``collapsed_text``.

    The collapsed text has the words joined by one space, without those that only repeat a run's first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = runs_of(batch["text"], repeats, shortest)
            texts = []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                if row in found:
                    keep = bytearray(b"\1") * len(words)
                    for start, length, period in found[row]:
                        keep[start + period : start + length] = bytes(length - period)
                    words = [w for w, k in zip(words, keep) if k]
                texts.append(b" ".join(words))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(row, ())] for row in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed_text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest (the first of equals), and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    found = collapse_runs(docs).withColumn("longest", longest)
    start, period = -F.col("longest.col2"), -F.col("longest.col3")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), F.col("longest.length").alias("length"),
        period.alias("period"), F.call_function("div", 1000 * F.col("longest.length"), period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
