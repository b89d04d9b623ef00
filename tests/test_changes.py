"""Change feed and identity clusters against brute-force Python on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quayside.operators import changes as C
from quayside.operators.components import linked_components
from quayside.operators.identity import identity_clusters

SCHEMA = ("change_id bigint, customer_id bigint, op string, name string, city string, "
          "changed_at timestamp_ntz, received_at timestamp_ntz")


def _feed(seed=5, n=400):
    """Made up for the test: a feed with a hot customer spanning many days, ties, deletes and replays."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2019, 1, 1)
    rows = []
    for cid in range(1, n + 1):
        customer = 1 if rnd.random() < 0.3 else rnd.randint(2, 40)
        at = t0 + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        if rnd.random() < 0.05 and rows:
            at = rows[-1][5]  # a tie with the previous change
            customer = rows[-1][1]
        op = "delete" if rnd.random() < 0.15 else "upsert"
        name = None if op == "delete" else rnd.choice(["Ann", "Bo", None])
        city = None if op == "delete" else rnd.choice(["X", " x", None])
        rows.append((cid, customer, op, name, city, at, at + dt.timedelta(hours=rnd.randint(0, 100))))
    rows += rows[:20]  # replays
    return rows


def _ordered(rows):
    once = {r[0]: r for r in rows}
    return sorted(once.values(), key=lambda r: (r[1], r[5], r[0]))


def test_history_versions_match_brute_force(spark):
    rows = _feed()
    want = set()
    ordered = _ordered(rows)
    for i, r in enumerate(ordered):
        if r[2] != "upsert":
            continue
        nxt = ordered[i + 1][5] if i + 1 < len(ordered) and ordered[i + 1][1] == r[1] else None
        want.add((r[1], r[0], r[3], r[4], r[5], nxt))
    got = {tuple(x) for x in C.history_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_as_of_and_upsert_match_brute_force(spark):
    rows = _feed(7)
    feed = spark.createDataFrame(rows, SCHEMA)
    as_of = dt.datetime(2019, 2, 1)
    last = {}
    for r in _ordered(rows):
        if r[5] <= as_of:
            last[r[1]] = r
    want = {(c, r[3], r[4], r[0]) for c, r in last.items() if r[2] == "upsert"}
    assert {tuple(x) for x in C.customers_as_of(feed, as_of).collect()} == want

    base = spark.createDataFrame([(1, "b1", "c1"), (2, "b2", None), (999, "keep", "me"), (999, "keep", "me")],
                                 "id bigint, name string, city string")
    winner = {}
    for r in _ordered(rows):
        winner[r[1]] = r
    want = {(999, "keep", "me", None)}
    want |= {(c, r[3], r[4], r[0]) for c, r in winner.items() if r[2] == "upsert"}
    got = {tuple(x) for x in C.upsert(base, feed).collect()}
    assert got == want


def test_tie_conflicts(spark):
    t = dt.datetime(2019, 1, 1)
    rows = [(1, 1, "upsert", "a", "x", t, t), (2, 1, "upsert", "b", "x", t, t), (2, 1, "upsert", "b", "x", t, t),
            (3, 2, "upsert", "a", "x", t, t)]
    got = [tuple(r) for r in C.tie_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(1, t, [1, 2])]


def _union_find(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(s):
        return " ".join(s.split()).lower() if s is not None else None

    by_key = {}
    for i, n, c in records:
        find(i)
        if n is not None and c is not None:
            k = (norm(n), norm(c))
            if k in by_key:
                parent[find(i)] = find(by_key[k])
            else:
                by_key[k] = i
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_identity_clusters_follow_long_chains(spark):
    # made up for the test: a chain 1-2-...-40 where each id shares a name with the next
    customers = [(i, f"P{i}", "Town") for i in range(1, 41)] + [(100, "solo", None), (101, "Dup", "Here"),
                                                                (102, " dup ", "HERE")]
    changes = [(i, i + 1, "upsert", f"p{i}", " town", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1))
               for i in range(1, 40)]
    records = customers + [(c[1], c[3], c[4]) for c in changes]
    want = _union_find(records)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(
        spark.createDataFrame(customers, "id bigint, name string, city string"),
        spark.createDataFrame(changes, SCHEMA)).collect()}
    assert got == want
    assert got[40] == (1, 40) and got[102] == (101, 2) and got[100] == (100, 1)


def test_components_follow_shuffled_chains(spark):
    order = list(range(400))
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1002), (1002, 1000), (5000, 5000)]
    got = {r["id"]: r["label"] for r in linked_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(400)} | {1000: 1000, 1001: 1000, 1002: 1000}


def _nfc_key(s):
    import unicodedata

    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pytest.mark.parametrize("where", ["small", "odd"])
def test_identity_clusters_on_tables_match_union_find(spark, request, where):
    from quayside.plans import reports

    from .compare import duck

    folder = request.getfixturevalue(where)
    con = duck(folder)
    records = con.execute("SELECT id, name, city FROM customers UNION ALL "
                          "SELECT customer_id, name, city FROM customer_updates WHERE op = 'upsert'").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, n, c in records:
        find(i)
        if n is not None and c is not None:
            k = (_nfc_key(n), _nfc_key(c))
            if k in first:
                parent[find(i)] = find(first[k])
            else:
                first[k] = i
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in reports.customer_identity_clusters(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["small", "odd"])
def test_upsert_customers_on_tables_match_replay(spark, request, where):
    from quayside.plans import reports

    from .compare import duck

    folder = request.getfixturevalue(where)
    con = duck(folder)
    base = {}
    for i, n, c in con.execute("SELECT id, name, city FROM customers").fetchall():
        base.setdefault(i, set()).add((n, c))
    winner = {}
    for cid, cust, op, n, c, at in con.execute(
            "SELECT DISTINCT change_id, customer_id, op, name, city, changed_at FROM customer_updates").fetchall():
        if cust not in winner or (at, cid) > winner[cust][0]:
            winner[cust] = ((at, cid), op, n, c)
    got = {r["id"]: r for r in reports.upsert_customers(spark, folder).collect()}
    want_ids = {i for i in base if i not in winner} | {c for c, w in winner.items() if w[1] == "upsert"}
    assert set(got) == want_ids
    for i, r in got.items():
        if i in winner:
            assert (r["name"], r["city"], r["last_change_id"]) == (winner[i][2], winner[i][3], winner[i][0][1])
        else:
            assert (r["name"], r["city"]) in base[i] and r["last_change_id"] is None
