"""The vector forest against brute force on made-up vectors."""

import numpy as np

from quayside.llm import vector_forest
from quayside.llm.vector_forest import near_vectors


def brute(vectors, cosine):
    """{id: (number of links, smallest id reachable)}"""
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids])
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= cosine
    np.fill_diagonal(linked, False)
    label = np.arange(len(ids))
    while True:
        new = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1))
        if (new == label).all():
            return {i: (int(n), ids[k]) for i, n, k in zip(ids, linked.sum(axis=1), label)}
        label = new


def made_up_vectors():
    random = np.random.default_rng(8)
    vectors = list(random.standard_normal((1500, 32)))
    for size, noise in ((300, 0.05), (40, 0.2), (5, 0.3), (2, 0.3)):
        for _ in range(3):
            centre = random.standard_normal(32)
            vectors += list(centre + noise * random.standard_normal((size, 32)))
    vectors += [vectors[0]] * 50
    order = random.permutation(len(vectors))
    return {int(i) * 3: vectors[k] for i, k in enumerate(order)}


def test_links_and_components(spark):
    vectors = made_up_vectors()
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: r for r in near_vectors(frame, leaf=100).collect()}
    want = brute(vectors, 0.9)
    assert set(got) == set(want)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    assert np.mean([got[i]["component_id"] == c for i, (_, c) in want.items()]) >= 0.99
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_blocks_of_a_large_component_count_each_link_once():
    rows = []
    random = np.random.default_rng(9)
    vectors = {i: [1.0, *(0.01 * random.standard_normal(3))] for i in range(30)}
    for i, v in vectors.items():
        for other in range(3):
            rows.append((7, i, 1, v, i % 3, min(i % 3, other), max(i % 3, other)))
    import pandas as pd

    frame = pd.DataFrame(rows, columns=["component", "node", "weight", "embedding", "block", "first", "second"])
    links = vector_forest._link_counts(4, 0.9)(frame).groupby("node")["links"].sum()
    assert (links == 29).all() and len(links) == 30


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (None, [1.0, 1.0]),
            (7, [1.0, 1.0]), (8, [2.0, 2.0]), (8, [2.0, 2.0]), (9, [1e300, 1e300, 0.0]), (10, [-1.0, 1.0])]
    got = sorted((r[0] or 0, *r[1:]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert [r[:3] for r in got] == [(0, 0, None), *((i, 0, i) for i in range(1, 7)), (7, 3, 7), (8, 3, 7), (8, 3, 7), (9, 3, 7), (10, 0, 10)]
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
