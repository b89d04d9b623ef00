"""Streaming jobs over a folder of tables: each table file is a stream source.

Each job starts its query with a new sink and checkpoint folder under the
shared folder, processes everything available, stops, and returns the result
table as a batch DataFrame. Restarting a query on the same checkpoint resumes
it; files added to the source later become new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.session import work_dir
from quayside.sources.records import RECORDS_SCHEMA
from quayside.sources.tables import table_stream
from quayside.streaming import customers as SC
from quayside.streaming import overdue as SO
from quayside.streaming import records as SR


def run_to_end(query: StreamingQuery) -> None:
    """Process everything the sources hold now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "stream-dedup")
    run_to_end(SR.dedup_records(table_stream(spark, folder, "resource_records", RECORDS_SCHEMA), sink, ck))
    return spark.read.parquet(sink)


def stream_ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "stream-ingest")
    run_to_end(SR.ingest_purchase_records(table_stream(spark, folder, "resource_records", RECORDS_SCHEMA), sink, ck))
    return SR.ingested(spark, sink)


def stream_record_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "stream-hourly")
    run_to_end(SR.hourly_record_counts(table_stream(spark, folder, "resource_records", RECORDS_SCHEMA), sink, ck))
    return SR.hourly_counts_result(spark, sink)


def stream_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "stream-daily")
    run_to_end(SR.daily_purchase_units(table_stream(spark, folder, "resource_records", RECORDS_SCHEMA), sink, ck))
    return SR.daily_units_result(spark, sink)


def stream_customer_upserts(spark: SparkSession, folder: str) -> DataFrame:
    target, ck = _paths(spark, "stream-customers")
    stream = table_stream(spark, folder, "customer_updates", SC.CHANGES_SCHEMA)
    run_to_end(SC.apply_customer_changes(stream, target, ck))
    return SC.current_customers(spark, target)


def stream_overdue_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records not delivered within an hour of their emission, to find what a source or its transport held back."""
    base = work_dir(spark, "stream-overdue")

    def run() -> None:
        records = table_stream(spark, folder, "resource_records", RECORDS_SCHEMA)
        run_to_end(SO.overdue_records(records, table_stream(spark, folder, "record_deliveries", SO.DELIVERIES_SCHEMA), base))

    run()
    SO.close_streams(spark, base)
    run()
    return SO.alerts(spark, base)
