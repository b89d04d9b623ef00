"""Periodic runs against a brute-force search in short and long texts made up for the test."""

import hashlib
import random

import pyarrow as pa

from quayside.llm.periodic_runs import collapse_runs, run_digests, runs_of

SCHEMA = "doc_id long, text string"


def brute(words, repeats=4, shortest=6):
    """For each period, the longest stretches that keep it; a stretch belongs to its smallest period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(seed, texts):
    rng = random.Random(seed)
    for _ in range(texts):
        words = []
        for _ in range(rng.randint(0, 8)):
            phrase = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 9))]
            times = rng.choice([1, 1, 2, 4, 5, 11])
            words += (phrase * times)[: rng.randint(1, len(phrase) * times)]
        yield words


def test_equals_brute_force():
    texts = [*made_up(1, 700), ["a"] * 50, ["a", "b"] * 40 + ["a"], [], ["x"]]
    array = pa.array([" ".join(t) for t in texts])
    for repeats, shortest in ((4, 6), (3, 3), (5, 30)):
        got = runs_of(array, repeats, shortest)
        assert all(got.get(k, []) == brute(t, repeats, shortest) for k, t in enumerate(texts))


def test_long_texts():
    rng = random.Random(2)
    period = [str(rng.randint(0, 999)) for _ in range(700)]
    texts = [["start"] + period * 5 + ["end"], ["-"] * 60_000, (["-"] * 9 + ["x"]) * 900, [w for k in range(3000) for w in [*"------", str(k)]]]
    got = runs_of(pa.array([" ".join(t) for t in texts]))
    assert got[0] == [(1, 3500, 700)] and got[1] == [(0, 60_000, 1)]
    assert len(got[2]) == 901 and (0, 9000, 10) in got[2]
    assert got[3] == [(7 * k, 6, 1) for k in range(3000)]


def test_digests_and_collapsed_text(spark):
    rows = [(1, "so a b a b\na b a b a end"), (2, None), (3, ""), (4, "no  run"), (4, "no  run"), (None, "x " * 7 + "y " * 7)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", runs int")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {r[0]: r[2] for r in collapse_runs(frame).collect()} == {1: "so a b end", 2: "", 3: "", 4: "no run", None: "x y"}
    got = sorted((tuple(r) for r in run_digests(frame).collect()), key=lambda r: r[0] or 0)
    assert got == [
        (None, 2, 0, 7, 1, 7000, sha("0,7,1\n7,7,1\n"), sha("x y")),
        (1, 1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("so a b end")),
        *[(d, 0, None, None, None, None, sha(""), sha(t)) for d, t in ((2, ""), (3, ""), (4, "no run"), (4, "no run"))]]
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
