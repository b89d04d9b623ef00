"""Structured Streaming over the record stream.

Every query here keeps its progress (source offsets and operator state) in
a checkpoint folder, so a stopped query restarts where it left off with no
record lost or repeated. Redelivered records are dropped with streaming
de-duplication on ``record_id`` without a watermark: a copy is recognised
however late it comes, at the cost of keeping every seen id in the state
store (use the RocksDB state store for large streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import iso_day
from quayside.sources.records import json_fields, typed_fields
from quayside.streaming.sinks import epoch_log_writer, latest_by_key

# Typed fields of a purchase record; other fields are ignored.
PURCHASE_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("date", T.StringType()),
])


def dedup_records(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each record_id once to a Parquet sink; malformed payloads pass through unchanged.

    The file sink's own commit log makes the output exactly once; the seen
    ids live in the query's state, so a restart never lets a copy through.
    """
    return (
        stream.dropDuplicates(["record_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def ingest_purchase_records(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Ingest purchase records once each into a typed table, bad payloads into quarantine.

    One query writes one Parquet sink partitioned by ``status``: 'valid' rows
    carry the typed fields, 'quarantine' rows the raw payload. Read them with
    ``ingested`` and ``quarantined``.
    """
    fields = json_fields(F.col("payload"))
    typed = (
        stream.where(F.col("resource") == "purchases")
        .dropDuplicates(["record_id"])
        .select("record_id", "resource", "batch_id", "emitted_at", "payload", fields.alias("_f"))
        .select(
            "record_id", "resource", "batch_id", "emitted_at",
            *typed_fields(F.col("_f"), PURCHASE_RECORD),
            F.when(F.col("_f").isNull(), F.col("payload")).alias("payload"),
            F.when(F.col("_f").isNull(), F.lit("quarantine")).otherwise(F.lit("valid")).alias("status"),
        )
    )
    return (
        typed.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("status")
        .outputMode("append")
        .start()
    )


def ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The typed purchase table written by ``ingest_purchase_records``."""
    return spark.read.parquet(sink).where(F.col("status") == "valid").select(
        "record_id", "emitted_at", *[f.name for f in PURCHASE_RECORD.fields]
    )


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined records written by ``ingest_purchase_records``, payload as delivered."""
    return spark.read.parquet(sink).where(F.col("status") == "quarantine").select(
        "record_id", "resource", "batch_id", "emitted_at", "payload"
    )


def hourly_record_counts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running count of delivered rows and distinct records per resource and hour of emission.

    Every delivery adds to ``rows``; the de-duplicated stream (one row per
    record_id, kept in state without a watermark) adds to ``records``. Both
    feed one aggregation in update mode; the epoch log holds the running values.
    """
    start = F.window("emitted_at", "1 hour").start.alias("window_start")
    deliveries = stream.select("resource", start, F.lit(1).alias("_d"), F.lit(0).alias("_r"))
    firsts = stream.dropDuplicates(["record_id"]).select("resource", start, F.lit(0).alias("_d"), F.lit(1).alias("_r"))
    counts = deliveries.unionByName(firsts).groupBy("resource", "window_start").agg(
        F.sum("_d").cast("bigint").alias("rows"), F.sum("_r").cast("bigint").alias("records")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_log_writer(sink))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def hourly_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(spark, sink, ["resource", "window_start"]).select(
        "resource", "window_start", "rows", "records"
    )


def daily_purchase_units(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running records and units per purchase day; late records update their own day.

    Only well-formed purchase records with a valid ``yyyy-MM-dd`` day count,
    each record_id once. A missing quantity adds nothing to units.
    """
    f = F.col("_f")
    purchases = (
        stream.where(F.col("resource") == "purchases")
        .dropDuplicates(["record_id"])
        .select(json_fields(F.col("payload")).alias("_f"))
        .where(f.isNotNull())
        .select(*typed_fields(f, PURCHASE_RECORD))
        .select(iso_day("date").alias("day"), "quantity")
        .where(F.col("day").isNotNull())
    )
    totals = purchases.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("units")
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(epoch_log_writer(sink))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def daily_units_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(spark, sink, ["day"]).select(
        "day", "records", F.coalesce(F.col("units"), F.lit(0.0)).alias("units")
    )
