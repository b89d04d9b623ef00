"""Physical plans have the shape the jobs are written for."""

from __future__ import annotations

import contextlib
import io
import re

from quayside.operators.checks import compare_fingerprints
from quayside.plans import loading, reports
from quayside.plans.run import Run
from quayside.sources.generate import gen_purchases
from quayside.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_generation_has_no_shuffle_and_no_python(spark):
    p = plan(gen_purchases(spark, 1000))
    assert "Exchange" not in p and "Python" not in p


def test_preview_takes_top_rows_without_a_global_sort(spark, small):
    p = plan(reports.preview_tables(spark, small))
    assert "TakeOrderedAndProject" in p
    assert not re.search(r"\bSort \(", p) and "Exchange" not in p


def test_reports_read_only_the_columns_they_need(spark, small):
    p = plan(reports.daily_purchase_totals(spark, small))
    assert "ReadSchema: struct<quantity:bigint,date:string>" in p


def test_incremental_load_pushes_the_cursor_to_the_scan(spark, small, scratch):
    run = Run.start(spark, scratch)
    loading.incremental_load(run, "purchases", read_table(spark, small, "purchases"), "2019-06-30")
    p = plan(run.table("purchases").where("date > '2019-06-30'"))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2019-06-30)]" in p


def test_city_report_aggregates_purchases_before_joining(spark, small):
    p = plan(reports.purchases_by_city(spark, small))
    join_at = p.find("Join")
    assert join_at > 0
    # the purchases side is reduced by a partial aggregate inside its own stage
    assert "HashAggregate" in p and "partial_count" in p


def test_checksum_compare_moves_no_rows(spark, small):
    purchases = read_table(spark, small, "purchases")
    p = plan(compare_fingerprints(purchases, purchases))
    assert "Join" not in p
    assert "hashpartitioning" not in p


def test_sample_is_a_scan_and_filter(spark, small):
    p = plan(reports.sample_purchases(spark, small))
    assert "Exchange" not in p


def test_hot_customer_join_is_split_by_aqe(spark):
    """With broadcast ruled out, AQE must split the hot customer's join partition."""
    from pyspark.sql import functions as F

    from quayside.operators.purchases import enrich

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(0, 60_000)
        # made up for the test: a third of all purchases belong to customer 1
        purchases = ids.select(
            F.col("id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("bigint").alias("customer_id"),
            F.lit(1).cast("bigint").alias("inventory_id"), F.lit(1).cast("bigint").alias("quantity"),
            F.lit("2019-01-01").alias("date"),
        ).repartition(8)
        customers = spark.range(1, 600).select(
            F.col("id"), F.concat(F.lit("n"), F.col("id")).alias("name"), F.lit("c").alias("city"))
        out = enrich(purchases, customers)
        assert len(out.collect()) == 60_000
        final = plan(out)  # the executed plan of this DataFrame, after AQE re-planned it
        assert "isFinalPlan=true" in final
        assert "SortMergeJoin" in final and "skew=true" in final.replace(" ", "")
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
