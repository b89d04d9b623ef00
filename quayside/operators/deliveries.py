"""How long records wait between emission and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.quantiles import exact_percentiles
from quayside.session import shared_dir


def delivery_delay(records: DataFrame, deliveries: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per resource and day of emission: records, median, 95th percentile and longest wait, late and redelivered shares.

    A record's wait ends with its earliest delivery. Records count once per id,
    deliveries once per id; those without a counterpart are left out. Clocks may
    differ, so a wait can be negative.
    """
    shared_dir(records.sparkSession)
    once = records.groupBy("record_id").agg(F.min(F.struct("resource", "emitted_at")).alias("_r"))
    arrived = (
        deliveries.groupBy("delivery_id", "record_id").agg(F.min("ingested_at").alias("_at"))
        .groupBy("record_id").agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("_n"))
    )
    wait = F.timestamp_diff("MICROSECOND", F.col("_r.emitted_at"), F.col("_at")) / 1_000_000.0
    waits = once.join(arrived, "record_id").select(
        F.col("_r.resource").alias("resource"), F.to_date("_r.emitted_at").alias("day"), wait.cast("double").alias("_wait"), "_n"
    ).checkpoint()  # read several times below
    totals = waits.groupBy("resource", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("_wait").alias("max_s"),
        F.avg((F.col("_wait") > late_after_s).cast("int")).alias("late_share"),
        F.avg((F.col("_n") > 1).cast("int")).alias("redelivered_share"),
    )
    ranks = exact_percentiles(waits, ["resource", "day"], "_wait", {"p50_s": 50, "p95_s": 95})
    return totals.join(ranks, ["resource", "day"]).select(
        "resource", "day", "records", "p50_s", "p95_s", "max_s", "late_share", "redelivered_share")
