"""Estimates stay within their stated error against exact counts over the same tables."""

from __future__ import annotations

import pytest

from quayside.plans import reports

from .compare import duck

DAY = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
       "THEN try_strptime(date, '%Y-%m-%d')::DATE END")


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_buyers_per_day(spark, folder):
    exact = dict(duck(folder).execute(
        f"SELECT day, count(DISTINCT customer_id) FROM (SELECT *, {DAY} AS day FROM purchases) "
        "WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY day").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_buyers_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, e in exact.items():
        assert abs(got[day] - e) <= (1 if e < 20 else 0.05 * e), day


def test_distinct_keys(spark, folder):
    con = duck(folder)
    got = {r[0]: (r[1], r[2]) for r in reports.approx_distinct_keys(spark, folder).collect()}
    for table, key in [("purchases", "id"), ("customers", "id"), ("customer_updates", "change_id"),
                       ("resource_records", "record_id")]:
        rows, keys = con.execute(f"SELECT count(*), count(DISTINCT {key}) FROM {table}").fetchone()
        assert got[table][0] == rows
        assert abs(got[table][1] - keys) <= 0.02 * keys


def test_heavy_buyers(spark, folder):
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM purchases WHERE customer_id IS NOT NULL").fetchone()[0]
    counts = dict(con.execute("SELECT customer_id, count(*) FROM purchases WHERE customer_id IS NOT NULL "
                              "GROUP BY customer_id").fetchall())
    got = {r[0]: r[1] for r in reports.approx_heavy_buyers(spark, folder).collect()}
    assert {c for c, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_upload_size_quantiles(spark, folder):
    con = duck(folder)
    got = {r["table_name"]: r for r in reports.approx_upload_size_quantiles(spark, folder).collect()}
    for table, uploads in con.execute(
            "SELECT table_name, count(DISTINCT upload_id) FROM dataset_uploads GROUP BY 1").fetchall():
        sizes = sorted(v for (v,) in con.execute(
            f"SELECT bytes FROM (SELECT DISTINCT * FROM dataset_uploads) WHERE table_name = '{table}'").fetchall())
        assert got[table]["uploads"] == uploads
        for col, p in [("q50", 0.5), ("q90", 0.9), ("q99", 0.99)]:
            ranks = [i + 1 for i, v in enumerate(sizes) if v == got[table][col]]
            assert ranks and min(abs(r - p * uploads) for r in ranks) <= 0.01 * uploads + 1, (table, col)


def test_sample_is_repeatable_and_about_one_percent(spark, folder):
    a = reports.sample_purchases(spark, folder)
    b = reports.sample_purchases(spark, folder)
    assert a.exceptAll(b).count() == 0
    total = duck(folder).execute("SELECT count(*) FROM purchases").fetchone()[0]
    k = a.count()
    sd = (total * 0.01 * 0.99) ** 0.5
    assert abs(k - 0.01 * total) <= 4 * sd
    assert a.exceptAll(reports.read_table(spark, folder, "purchases")).count() == 0
    other = reports.sample_purchases(spark, folder, seed=8)
    assert a.exceptAll(other).count() > 0
