"""The customer change feed applied as a stream to a current-state customer table.

The state store holds, per customer, the winning change so far: the maximum
of (changed_at, change_id, op, name, city). That maximum ignores replays and
arrival order, so a late change older than the current state changes
nothing, and a delete stays the winner (a tombstone) until a newer change
arrives. Each micro-batch emits the customers it touched (update mode) and
merges them by ``customer_id`` into the target through the epoch log; the
current table keeps, per customer, the greatest change and drops deletes.

``compact`` folds the update folders into one snapshot, deletes included, so that a late
change older than a delete stays without effect. Reads then take the snapshot and the
update folders after it; what was folded is neither listed nor read again and can be
left to the storage's own expiry.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming.sinks import epoch_log_writer, folders_from

CHANGES_SCHEMA = (
    "change_id bigint, customer_id bigint, op string, name string, city string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)


def apply_customer_changes(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Start the query merging the change stream into the customer table at ``target``."""
    winners = stream.groupBy("customer_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "name", "city")).alias("_w")
    )
    return (
        winners.writeStream.outputMode("update")
        .foreachBatch(epoch_log_writer(target))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def _last_fold(spark: SparkSession, target: str) -> Row | None:
    """The newest snapshot's folder and the first epoch that isn't part of it."""
    try:
        folds = spark.read.parquet(f"{target}-folds")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return folds.orderBy(F.desc("next_epoch")).first()


def _updates(spark: SparkSession, target: str, fold: Row | None) -> DataFrame:
    """The logged winners after a fold, with their epoch."""
    return spark.read.option("basePath", target).parquet(folders_from(target, fold["next_epoch"] if fold else 0))


def _winners(updates: DataFrame, fold: Row | None) -> DataFrame:
    rows = updates.select("customer_id", "_w")
    if fold:
        rows = rows.unionByName(updates.sparkSession.read.parquet(fold["snapshot"]))
    return rows.groupBy("customer_id").agg(F.max("_w").alias("_w"))


def compact(spark: SparkSession, target: str) -> None:
    """Fold all finished update folders of the table at ``target`` into a new snapshot.

    May run while the stream does: the newest epoch, which may still be written, stays as it
    is. The snapshot counts from the moment that a single row names it, so a compaction
    that stops earlier changes nothing, and repeating one is harmless. Epochs are
    numbered by the stream's checkpoint; go on with that same checkpoint afterwards.
    """
    fold = _last_fold(spark, target)
    updates = _updates(spark, target, fold)
    newest = updates.agg(F.max("epoch")).first()[0]
    finished = updates.where(F.col("epoch") < newest)
    if newest is None or finished.isEmpty():
        return
    snapshot = f"{target}-snapshots/{uuid.uuid4().hex[:12]}"
    _winners(finished, fold).write.mode("errorifexists").parquet(snapshot)
    named = spark.createDataFrame([(int(newest), snapshot)], "next_epoch long, snapshot string")
    named.coalesce(1).write.mode("append").parquet(f"{target}-folds")


def current_customers(spark: SparkSession, target: str) -> DataFrame:
    """Customers whose winning change is an upsert: name, city, changed_at and change_id of it."""
    fold = _last_fold(spark, target)
    return _winners(_updates(spark, target, fold), fold).where(F.col("_w.op") == "upsert").select(
        "customer_id",
        F.col("_w.name").alias("name"),
        F.col("_w.city").alias("city"),
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.change_id").alias("change_id"),
    )
