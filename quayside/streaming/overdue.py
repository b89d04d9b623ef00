"""Records that were not delivered in time, found while both streams run.

Records and their deliveries are joined by id as two streams, both in the order of their times. A record
waits in the join's state until the deliveries have passed its deadline; if none came by then, it is appended to the
alerts, once. Spark advances the common clock with the slower of the two streams, so it doesn't matter which runs
ahead.

The last records wait for a clock that no longer moves. ``close_streams``, called when both streams have ended, moves
it past every deadline. Nothing may follow after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DELIVERIES_SCHEMA = "delivery_id bigint, record_id bigint, ingested_at timestamp"
_CLOSING = "id bigint, at timestamp"


def _clock(time: str) -> Column:
    """A time without zone as the instant it is in UTC, whatever the session's zone: event times must be instants."""
    t = F.col(time)
    seconds = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")) * F.lit(86_400).cast("long") + F.hour(t) * 3600 + F.minute(t) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long"))


def _with_end(spark: SparkSession, events: DataFrame, closing: str, disorder: str) -> DataFrame:
    """The stream (id, at, ...) followed by the mark that ``close_streams`` writes, with its clock."""
    key, time = events.columns[:2]
    end = spark.readStream.schema(_CLOSING).parquet(closing).select(F.col("id").alias(key), F.col("at").alias(time))
    return events.unionByName(end, allowMissingColumns=True).withWatermark(time, disorder)


def overdue_records(records: DataFrame, deliveries: DataFrame, folder: str, within: str = "1 hour", disorder: str = "1 minute",
                    early: str | None = None) -> StreamingQuery:
    """Start appending to ``<folder>/alerts`` the records without a delivery ``within`` that time of their emission.

    A record counts once, however often it or its delivery is repeated. Each stream may be out of order by
    ``disorder``. Deliveries before the emission are in time. They are all kept in state for a record that may
    still come, unless ``early`` says how long before it a delivery can be.
    """
    spark, closing = records.sparkSession, f"{folder}/closing"
    spark.createDataFrame([], _CLOSING).write.mode("ignore").parquet(closing)
    emitted = _with_end(spark, records.select("record_id", _clock("emitted_at").alias("at"), "resource", "emitted_at"), closing, disorder)
    delivered = _with_end(spark, deliveries.select(F.col("record_id").alias("delivered_id"), _clock("ingested_at").alias("delivered")),
                          closing, disorder)
    in_time = (F.col("record_id") == F.col("delivered_id")) & (F.col("delivered") <= F.col("at") + F.expr(f"INTERVAL {within}"))
    if early:
        in_time &= F.col("delivered") >= F.col("at") - F.expr(f"INTERVAL {early}")
    waited = emitted.dropDuplicates(["record_id", "at"]).join(delivered, in_time, "left")
    return (
        waited.where(F.col("delivered_id").isNull()).select("record_id", "resource", "emitted_at")
        .writeStream.format("parquet").option("path", f"{folder}/alerts").option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append").start()
    )


def close_streams(spark: SparkSession, folder: str) -> None:
    """Say that both streams have ended; the running or next query then judges the last records."""
    spark.sql("SELECT -1L AS id, TIMESTAMP '9999-01-01 00:00:00' AS at").write.mode("append").parquet(f"{folder}/closing")


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("record_id bigint, resource string, emitted_at timestamp").parquet(f"{folder}/alerts")
