"""Queries over large tables keep a task's memory small: no sort of a frequent key's rows, and many shuffle partitions."""

from __future__ import annotations

import pytest

from quayside.plans import reports
from quayside.session import session_with


@pytest.fixture()
def tables(spark, scratch) -> str:
    """Half of the purchases, made up for the test, are one customer's, and each is stored twice."""
    spark.sql("SELECT id, if(id % 2 = 0, 1, id) customer_id, id inventory_id, id quantity, '2019-01-01' date FROM range(100), range(2) AS twice(n)") \
        .write.parquet(f"{scratch}/purchases.parquet")
    spark.sql("SELECT id, concat('n', id) name, 'c' city FROM range(50)").write.parquet(f"{scratch}/customers.parquet")
    return scratch


def test_enriched_purchases_are_not_sorted(spark, tables):
    out = reports.purchases_enriched(session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                                                          "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}), tables)
    names = [r["name"] for r in out.collect()]
    assert (len(names), names.count("n1"), names.count(None)) == (200, 102, 50)
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ShuffledHashJoin" in final and "Sort" not in final


@pytest.mark.parametrize("query, rows", [(reports.exact_duplicate_rows, 100), (reports.key_conflicts, 0)])
def test_grouped_rows_start_from_many_partitions(spark, tables, query, rows):
    out = query(spark, tables)
    assert out.count() == rows
    assert ", 200)" in out._jdf.queryExecution().executedPlan().toString()
