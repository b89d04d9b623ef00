"""Property checks against plain-Python references on generated inputs, odd cases included."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.functions import iso_day
from quayside.operators.checks import compare_fingerprints, diff_tables

SLOW = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _python_object(text):
    if text is None:
        return False

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return False
    return isinstance(value, dict)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=8,
)
SUFFIXES = ["", " ", "\n", "}", "]", " x", '{"a":1}', ",", '"', "\x0b", "\t\r\n", "0", "[1]"]


def _mutants(rnd, value):
    """Made up for the test: a JSON text and deliberately broken variants of it."""
    text = json.dumps(value, indent=rnd.choice([None, 1]), ensure_ascii=rnd.random() < 0.5)
    cut = rnd.randint(0, len(text))
    return [text, " " + text + "\n", text[:cut], text + rnd.choice(SUFFIXES), rnd.choice(SUFFIXES) + text,
            text.replace(":", ": ", 1), text.replace('"', "'", 1)]


def _python_day(text):
    if text is None or len(text) != 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


@SLOW
@given(st.lists(st.text(alphabet="0123456789-/. ", min_size=0, max_size=12), min_size=20, max_size=80),
       st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)), min_size=5, max_size=20))
def test_iso_day_matches_python(spark, texts, days):
    texts = texts + [d.isoformat() for d in days] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r["i"]: r["day"] for r in df.select("i", iso_day("d").alias("day")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_day(t), repr(t)


rows = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "", "a", " a"])), max_size=12)


@SLOW
@given(rows, rows)
def test_diff_and_fingerprint_match_multiset_difference(spark, a, b):
    schema = "k bigint, v string"
    left, right = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    ca, cb = Counter(a), Counter(b)
    want = {("source_only", *r, n) for r, n in (ca - cb).items()} | {("copy_only", *r, n) for r, n in (cb - ca).items()}
    got = {tuple(r) for r in diff_tables(left, right).collect()}
    assert got == want
    assert compare_fingerprints(left, right).first()["match"] is (ca == cb)


cells = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6))


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**15, 10**15)), cells, cells), min_size=1, max_size=30))
def test_render_line_matches_python(spark, rows):
    from quayside.functions import render_line

    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a bigint, b string, c string")
    got = {r["i"]: r["line"] for r in df.select("i", render_line(["a", "b", "c"]).alias("line")).collect()}
    for i, r in enumerate(rows):
        assert got[i] == "\t".join("" if v is None else str(v) for v in r)
