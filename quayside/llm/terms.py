"""Terms of texts, counted a slice of texts at a time.

Terms are runs of letters; only A to Z are lower-cased, and every character beyond ASCII counts
as a letter. The functions return sums of slices, for Spark to add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, sliced

GROUP = ["lang", "source"]
_SLICE_BYTES = 2 << 20
#: Bytes A to Z in lower case, all others up to 127 as spaces; those beyond are parts of letters.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(texts: pa.Array) -> Words:
    """All terms of each text in order, repeats included."""
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    plain = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(_LETTERS) if data else b""
    return Words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)]))


def _numbers(rows: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, pa.RecordBatch]:
    """The number of each row's combination of values, and a row with each combination."""
    number = np.zeros(len(rows), np.int64)
    for c in columns:
        coded = rows[c].dictionary_encode()
        number = number * len(coded.dictionary) + coded.indices.to_numpy()
    _, first, number = np.unique(number, return_index=True, return_inverse=True)
    return number, rows.take(pa.array(first))


def _named(found: Words, langs: pa.Array, key: np.ndarray) -> pa.Array:
    """Terms with their language, from numbers that stand for both."""
    lang, code = np.divmod(key, len(found.distinct) or 1)
    return pc.binary_join_element_wise(langs.take(pa.array(lang)), found.distinct.take(pa.array(code)).cast(langs.type), " ")


def documents_by_term(docs: DataFrame) -> DataFrame:
    """``term, docs``: in how many documents each term of a language is."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=_SLICE_BYTES):
            found = terms(batch["text"])
            kinds = len(found.distinct)
            lang, langs = _numbers(batch, ["lang"])
            document, code = np.divmod(np.unique(found.text_of_word() * np.int64(kinds) + found.codes), kinds or 1)
            key, times = np.unique(lang[document] * kinds + code, return_counts=True)
            yield pa.RecordBatch.from_arrays([_named(found, langs["lang"], key), pa.array(times)], names=["term", "docs"])

    return docs.select("lang", "text").mapInArrow(rows, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def terms_by_group(docs: DataFrame) -> DataFrame:
    """``lang, source, times, terms``: the terms that a group has ``times`` times in a slice; each group has a row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=_SLICE_BYTES):
            found = terms(batch["text"])
            kinds = len(found.distinct)
            group, groups = _numbers(batch, GROUP)
            key, times = np.unique(group[found.text_of_word()] * kinds + found.codes, return_counts=True)
            own = key // (kinds or 1)
            order = np.lexsort((times, own))
            own, often = own[order], times[order]
            ends = np.append(np.flatnonzero((np.diff(own) != 0) | (np.diff(often) != 0)) + 1, len(own))[: len(own)]
            bare = np.arange(len(groups))  # an empty list for each group, for those without terms
            which = pa.array(np.concatenate([bare, own[ends - 1]]))
            bounds = np.concatenate([[0], 0 * bare, ends])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), _named(found, groups["lang"], key[order]))
            yield pa.RecordBatch.from_arrays(
                [groups["lang"].take(which), groups["source"].take(which), pa.array(np.concatenate([0 * bare, often[ends - 1]])), lists],
                names=[*GROUP, "times", "terms"])

    return docs.select(*GROUP, "text").mapInArrow(rows, "lang string, source string, times long, terms array<string>")
