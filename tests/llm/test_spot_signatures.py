"""Fingerprints and successors against plain Python on made-up documents."""

import hashlib
import random

import pyarrow as pa

from quayside.llm.spot_signatures import likeness, signature_sets, with_successors


def test_signatures_follow_common_words():
    texts = ["The quick brown fox, and the lazy dog", "quick the and brown (fox) jumps", "nothing here", None, "the end", "Nothing, here!"]
    sets, bounds = signature_sets(pa.array(texts))
    one = [set(sets[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    # the+quick+brown, and+lazy+dog, the+lazy+dog; the+brown+fox, and+brown+fox; then texts without a signature
    assert [len(s) for s in one] == [3, 2, 2, 0, 2, 2]
    assert one[2] == one[5] and not one[0] & one[1]


def test_likeness_is_pruned_by_length():
    sets, bounds = signature_sets(pa.array(["the red fox of blue sky and green tree", "the red fox", ""]))
    one, two, none = (sets[a:b] for a, b in zip(bounds, bounds[1:]))
    assert likeness(one, one) == likeness(none, none) == 1 and likeness(one, none) == 0
    full = likeness(one, two)
    assert 0 <= full < 1 and likeness(one, two, least=0.9) == 0


def test_successors_and_edits(spark):
    rng = random.Random(2)
    words = "the of and a zebra über stone river cloud ñandú 𝒳 light".split()
    docs = [(d, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for d in rng.sample(range(-50, 10_000), 150)]
    docs += [(20_001, None), (20_002, ""), (20_003, docs[0][1])]
    rng.shuffle(docs)
    got = {r["doc_id"]: r for r in with_successors(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string")).collect()}
    order = sorted((d, t or "") for d, t in docs)
    assert len(got) == len(docs)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc_id]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        sets, bounds = signature_sets(pa.array([text, edited, following]))
        one, new, after = (sets[a:b] for a, b in zip(bounds, bounds[1:]))
        assert (row["fingerprint"], row["edited_fingerprint"]) == (one.tobytes().hex(), new.tobytes().hex())
        assert (row["near_edited"], row["near_next"]) == (likeness(one, new), likeness(one, after))


def test_repeated_rows_and_few_rows(spark):
    rows = [(1, "the a b"), (1, "the a b"), (None, "x"), (2, "y")]
    assert with_successors(spark.createDataFrame(rows, "doc_id long, text string")).count() == 4
    alone = with_successors(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["near_next"], r["edited_sha256"]) for r in alone] == [(5, 1.0, hashlib.sha256(b"abab").hexdigest())]
    assert with_successors(spark.createDataFrame([], "doc_id long, text string")).count() == 0
