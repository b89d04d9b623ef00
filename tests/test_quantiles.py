"""Exact nearest-rank percentiles against a direct computation."""

from __future__ import annotations

import math
import random

from quayside.operators.quantiles import exact_percentiles


def _nearest_rank(values, pct):
    if not values:
        return None
    s = sorted(values)
    return s[max(1, math.ceil(pct * len(s) / 100)) - 1]


def test_exact_percentiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(5000)]  # many ties
    rows += [("b", rnd.random() * 1000) for _ in range(777)]
    rows += [("c", 4.0), ("d", None), ("e", 1.0), ("e", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p50"], r["p95"]) for r in exact_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95}).collect()}
    for g in "abcde":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (_nearest_rank(vals, 50), _nearest_rank(vals, 95)), g
    assert got["d"] == (None, None)


def test_a_million_equal_values_are_one_row(spark):
    ids = spark.range(1_000_000).selectExpr("'a' AS g", "CASE WHEN id < 10 THEN CAST(id AS double) ELSE 600.0 END AS v")
    assert [tuple(r) for r in exact_percentiles(ids, ["g"], "v", {"p50": 50}).collect()] == [("a", 600.0)]
