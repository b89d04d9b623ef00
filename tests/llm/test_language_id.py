"""Language identification: sums over segmentations by brute force, and held-out accuracy."""

import itertools

import numpy as np
import pyarrow as pa

from quayside.llm.language_id import UNSEEN, Model, Pieces, chances, identify, vocabulary_pieces
from quayside.sources.tables import read_table


def test_forward_sums_all_segmentations():
    names = ["a", "b", "ab", "ba", "aba", "é"]
    chance = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.1, UNSEEN])
    runs = ["a", "abab", "zab", "éaba", "bbbbbb"]
    pieces = Pieces(names)
    got = pieces.lattice(runs)
    total = got.forward(chance)[got.last]
    for run, value in zip(runs, total):
        want = 0
        for cuts in itertools.product([0, 1], repeat=len(run) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(run)]
            parts = [run[a:b] for a, b in zip(at, at[1:])]
            want += np.prod([chance[names.index(p)] if p in names else UNSEEN if len(p) == 1 else 0 for p in parts])
        assert np.isclose(value, want, rtol=1e-9)
    assert np.allclose(got.backward(chance)[got.first], total)


def _cut(run, names):
    """All ways to cut a run, as lists of piece numbers."""
    if not run:
        return [[]]
    found = [(n, names.index(run[:n]) if run[:n] in names else len(names)) for n in range(1, len(run) + 1) if n == 1 or run[:n] in names]
    return [[piece, *rest] for n, piece in found for rest in _cut(run[n:], names)]


def test_runs_on_their_own_are_summed_whole():
    names = ["a", "b", "ab", "ba", "aba"]
    chance = np.array([[0.3, 0.2, 0.1, 0.15, 0.05, 1e-8], [0.1, 0.4, 0.05, 0.05, 0.2, 1e-8]]).T
    pieces = Pieces(names)
    for run in ("a", "z", "abab", "zabaab", "babazbaba"):
        ways = _cut(run, names)
        weights = np.array([np.prod(chance[way], axis=0) for way in ways])
        assert np.allclose(np.exp(pieces.log_sum(run, np.log(chance))), weights.sum(axis=0), rtol=1e-9)
        used = np.array([np.bincount(way, minlength=6) for way in ways])
        assert np.allclose(pieces.expected(run, np.log(chance[:, 0])), weights[:, 0] @ used / weights[:, 0].sum())


def test_a_piece_across_the_33rd_letter_counts():
    names = ["a", "b", "ab"]
    chance = np.array([[0.4, 0.1, 0.4, UNSEEN], [0.4, 0.1, 1e-7, UNSEEN]]).T
    model, run = Model(names, ["de", "en"], chance), "a" * 32 + "b"
    best, score = model.scores(Pieces(names), pa.array([run, f"{run} b"]))
    assert best.tolist() == [0, 0] and np.allclose(score, 11 / 12, rtol=1e-5)  # 0.4 * 0.1 + 0.4 against 0.4 * 0.1, for the last two letters


def test_long_pieces_take_part():
    assert max(map(len, vocabulary_pieces())) == 16
    lattice = Pieces(["a", "abcdefghijklmnop"]).lattice(["abcdefghijklmnop", "abcdefghijklmno"])
    total = lattice.forward(np.array([0.1, 0.5, UNSEEN]))[lattice.last]
    assert np.allclose(total, [0.5, 0])


def test_long_foreign_runs_after_learning_from_a_large_corpus():
    names = ["a", "b", "日"]
    times = np.array([[1e6, 1e12], [1e12, 1e6], [0, 0], [0, 0]])
    best, score = Model(names, ["de", "en"], chances(times)).scores(Pieces(names), pa.array(["a a " + "日" * 32, "b b " + "日" * 32]))
    assert best.tolist() == [1, 0] and (score > 0.99).all()


def test_held_out_accuracy(spark, small):
    docs = read_table(spark, small, "documents")
    rows = identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 40
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, None, "en", 1), (2, "", "en", 2), (3, "12 -- ²", "de", 3), (4, "the house", "en", 4), (4, "the house", "en", 4),
            (None, "das Haus", "de", 5), (5, "x" * 100_000, None, 6), (6, "日本 häuser", "de", 7), (7, "the", "en", 8), (8, "das", "de", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in identify(frame).collect()]
    assert len(got) == len(rows)
    assert {d for d, lang, _ in got if lang == "und"} == {1, 2, 3}
    assert all(s == 0 for _, lang, s in got if lang == "und")


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify(frame).collect()] == [(1, frame.selectExpr("crc32('1') % 3 = 1").first()[0], "und", 0.0)]
    assert identify(frame.limit(0)).count() == 0
