"""Generated tables and Python generator resources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans.loading import load_generators
from quayside.sources.generate import gen_purchases, inline_customers, sequence_ids
from quayside.sources.python_resource import read_resource, stage_dicts, stage_resource


def test_sequence_ids(spark):
    ids = sequence_ids(spark, 1000, 7)
    assert ids.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first() == (1000, 1000, 1, 1000)
    assert sequence_ids(spark, 0).count() == 0


def test_gen_purchases_sample_defaults(spark):
    rows = gen_purchases(spark).collect()
    assert [r["id"] for r in rows] == list(range(1, 11))
    for r in rows:
        assert 1 <= r["customer_id"] <= 10 and 1 <= r["inventory_id"] <= 6 and 1 <= r["quantity"] <= 5
        assert "2018-10-01" <= r["date"] <= "2018-10-14"


def test_gen_purchases_repeatable_on_any_partitioning_and_uniform(spark):
    a = gen_purchases(spark, 20_000, 42, partitions=1)
    b = gen_purchases(spark, 20_000, 42, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = gen_purchases(spark, 20_000, 43)
    assert a.exceptAll(c).count() > 15_000
    shares = a.groupBy("inventory_id").count().collect()
    assert len(shares) == 6 and all(abs(r["count"] / 20_000 - 1 / 6) < 0.02 for r in shares)
    days = a.select("date").distinct().count()
    assert days == 14
    assert a.where(F.col("customer_id").isNull() | F.col("date").isNull()).count() == 0


def test_inline_customers(spark):
    assert [tuple(r) for r in inline_customers(spark).collect()] == [
        (1, "Alice", "Berlin"), (2, "Bob", "Lisbon"), (3, "Carol", "Taipei")]


def squares(partition, partitions, n):
    batch = []
    for k in range(partition, n, partitions):
        batch.append({"k": k, "square": k * k, "tag": f"r{k}"})
        if len(batch) == 7:
            yield batch
            batch = []
    if batch:
        yield batch


def test_python_resource_runs_per_partition_and_stores_once(spark, scratch):
    lazy = read_resource(spark, squares, "k bigint, square bigint, tag string", 3, {"n": 50})
    assert lazy.rdd.getNumPartitions() == 3
    stored = stage_resource(spark, squares, "k bigint, square bigint, tag string", 3, {"n": 50}, f"{scratch}/out")
    rows = sorted(tuple(r) for r in stored.collect())
    assert rows == [(k, k * k, f"r{k}") for k in range(50)]
    one = stage_resource(spark, squares, "k bigint, square bigint, tag string", 1, {"n": 50}, f"{scratch}/one")
    assert stored.exceptAll(one).count() == 0


def test_sample_source_loads_publishes_and_previews(spark, scratch):
    from quayside.operators.preview import preview_lines
    from quayside.plans.run import Run
    from quayside.sources.generate import sample_source

    run = Run.start(spark, scratch)
    run.load(sample_source(spark))
    run.publish(["purchases", "customers"])
    run.emit_manifest(["purchases", "customers"])
    names = run.manifest()["tables"]
    lines = preview_lines(spark, {n: run.table(n) for n in names}, names).collect()
    by_table = {}
    for r in lines:
        by_table.setdefault(r["table_name"], []).append((r["line_no"], r["line"]))
    assert [t for t in sorted(by_table)] == ["customers", "purchases"]
    assert sorted(by_table["customers"]) == [(0, "id\tname\tcity"), (1, "1\tAlice\tBerlin"), (2, "2\tBob\tLisbon"),
                                             (3, "3\tCarol\tTaipei")]
    assert len(by_table["purchases"]) == 11


def ragged(partition, partitions, n):
    for k in range(partition, n, partitions):
        record = {"k": k, "day": dt.date(2019, 1, 1) + dt.timedelta(k)}
        yield [record | ({"rare": 0.5} if k == n - 1 else {}), record | {"tags": ["a\nb"], "rare": 2}] if k % 2 else record


def test_dicts_get_their_types_from_all_records(spark, scratch):
    table = stage_dicts(spark, ragged, 3, {"n": 10}, f"{scratch}/dicts")
    assert table.schema.simpleString() == "struct<day:string,k:bigint,rare:double,tags:array<string>>"
    rows = table.collect()
    assert len(rows) == 15 and {r["k"] for r in rows} == set(range(10))
    assert {r["rare"] for r in rows if r["k"] == 9} == {0.5, 2.0}
    assert {r["day"] for r in rows if r["k"] == 1} == {"2019-01-02"}


def test_a_failing_generator_publishes_nothing(spark):
    def broken(partition, partitions):
        yield {"a": 1}
        raise RuntimeError("source is gone")

    before = {d.name for d in spark.catalog.listDatabases()}
    with pytest.raises(Exception, match="source is gone"):
        load_generators(spark, {"good": lambda partition, partitions: [{"a": 1}], "broken": broken}, 1)
    assert not [t for d in spark.catalog.listDatabases() if d.name not in before for t in spark.catalog.listTables(d.name)]
