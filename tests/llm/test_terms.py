"""Terms of texts, and how few of them are left for Spark once a slice is counted."""

import re

import pyarrow as pa

from quayside.llm.terms import documents_by_term, terms, terms_by_group


def test_terms_of_a_part_of_an_array():
    texts = ["left out", "The éÉ don't\x00x_y", None, "", " 漢字 A1b ", "left out too"]
    found = terms(pa.array(texts).slice(1, 4))
    words = [found.distinct[c].as_py() for c in found.codes]
    got = [words[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
    assert got == [[t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
                   for text in texts[1:5]]


def test_repeated_terms_are_passed_on_once(spark):
    rows = [("one two two", "en", "a")] * 300 + [("", "en", "b"), ("two", "fr", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    assert {tuple(r) for r in documents_by_term(docs).collect()} == {("en one", 300), ("en two", 300), ("fr two", 1)}
    got = [(r["lang"], r["source"], r["times"], r["terms"]) for r in terms_by_group(docs).collect() if r["terms"]]
    assert sorted(got) == [("en", "a", 300, ["en one"]), ("en", "a", 600, ["en two"]), ("fr", "a", 1, ["fr two"])]
    assert {(r["lang"], r["source"]) for r in terms_by_group(docs).collect()} == {("en", "a"), ("en", "b"), ("fr", "a")}
