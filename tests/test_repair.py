"""Locating differences between tables, and repairs that replace only what differs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.checks import diff_tables
from quayside.operators.locate import diff_by_bucket, differing_buckets
from quayside.plans import repair as R
from quayside.plans.run import Run
from quayside.sources.tables import read_table

SCHEMA = "id long, text string"


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _some_rows(rng, ids):
    return [(i, rng.choice([None, "", "a", "é"])) for i in ids for _ in range(rng.choice([1, 1, 1, 3]))]


def test_one_changed_order_leaves_one_bucket_to_compare(spark, small):
    lines = read_table(spark, small, "lineitem")
    changed = F.col("l_orderkey") == lines.agg(F.min("l_orderkey")).first()[0]
    copy = lines.withColumn("l_quantity", F.when(changed, F.col("l_quantity") + 1).otherwise(F.col("l_quantity")))
    assert len(differing_buckets(lines, copy, F.col("l_orderkey"))) == 1
    assert _rows(diff_by_bucket(lines, copy, F.col("l_orderkey"))) == _rows(diff_tables(lines, copy))
    assert differing_buckets(lines, lines.repartition(3), F.col("l_orderkey")) == []


def test_repairs_follow_a_changing_source(spark):
    rng, run = random.Random(3), Run.start(spark)
    ids = [None, None, *range(-25, 60)]
    now = _some_rows(rng, ids)
    R.publish_repairable(run, "notes", spark.createDataFrame(now, SCHEMA), block_size=10)
    for gone in (range(0, 0), range(10, 20), range(-30, -20), range(15, 41)):
        before, now = now, [r for r in now if r[0] not in gone]
        touched = rng.sample(ids, 3)
        now = [r for r in now if r[0] not in touched] + _some_rows(rng, touched)
        rng.shuffle(now)
        blocks = {None if i is None else i // 10 for i in ids}
        missing, extra = Counter(now) - Counter(before), Counter(before) - Counter(now)

        def held(rows, block):
            return sum(n for (i, _), n in Counter(rows).items() if (None if i is None else i // 10) == block)

        wanted = {(b, held(missing.elements(), b), held(extra.elements(), b), held(now, b)) for b in blocks}
        source = spark.createDataFrame(now, SCHEMA)
        assert set(_rows(R.repair(run, "notes", source))) == {w for w in wanted if w[1] or w[2]}
        assert _rows(run.table("notes")) == Counter(now)
        assert R.repair(run, "notes", source).count() == 0
    assert run.key_of("notes") == ["id"]


def test_only_differing_blocks_are_written(spark):
    run, rows = Run.start(spark), [(i, "x") for i in range(100)]
    R.publish_repairable(run, "notes", spark.createDataFrame(rows, SCHEMA), block_size=10)
    R.repair(run, "notes", spark.createDataFrame([(i, "y" if i == 42 else "x") for i, _ in rows], SCHEMA))
    layers = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in run.table("notes").inputFiles() if "-owners" not in f})
    assert layers.groupBy("_layer").count().select("count").orderBy("count").collect() == [(10,), (100,)]


def test_a_stopped_repair_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    run, rows = Run.start(spark), [(i, "x") for i in range(30)]
    R.publish_repairable(run, "notes", spark.createDataFrame(rows[5:], SCHEMA), block_size=10)
    source = spark.createDataFrame(rows, SCHEMA)

    def stop(*_):
        raise InterruptedError

    for step in ("_store", "_show"):
        with monkeypatch.context() as patched:
            patched.setattr(R, step, stop)
            with pytest.raises(InterruptedError):
                R.repair(run, "notes", source)
        assert _rows(run.table("notes")) == Counter(rows[5:])
    assert R.repair(run, "notes", source).collect() == [(0, 5, 0, 10)]
    assert _rows(run.table("notes")) == Counter(rows)


def test_an_empty_table_is_filled_and_emptied(spark):
    run, rows = Run.start(spark), spark.createDataFrame([(1, "a"), (2001, None)], SCHEMA)
    R.publish_repairable(run, "notes", rows.limit(0))
    assert sorted(R.repair(run, "notes", rows).collect()) == [(0, 1, 0, 1), (2, 1, 0, 1)]
    assert sorted(R.repair(run, "notes", rows.limit(0)).collect()) == [(0, 0, 1, 0), (2, 0, 1, 0)]
    assert run.table("notes").isEmpty()
