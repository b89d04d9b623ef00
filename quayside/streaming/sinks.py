"""Sinks for running aggregates: an epoch log of updated rows and its current-state reader.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key the batch touched. ``epoch_log_writer`` appends those rows
under ``<path>/epoch=<batch id>/attempt=<id>``, never touching earlier
output. A batch re-run after a failure carries the same rows (the state store
restores the previous version), so a second attempt of an epoch only repeats
identical rows, which the readers take once: ``latest_by_key`` keeps, per
key, a row of the highest epoch. Keys, not the whole result, are written per
batch, and the reader is one aggregation with map-side partial aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to ``<path>/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex[:12]}")
    return write


def folders_from(path: str, epoch: int) -> str:
    """A path pattern for the log's folders of ``epoch`` and later, so that older ones aren't even listed."""
    first = f"{epoch:012d}"
    later = [f"{first[:k]}[{int(first[k]) + 1}-9]{'?' * (11 - k)}" for k in range(12) if first[k] != "9"]
    return f"{path}/epoch={{{','.join([first, *later])}}}"


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row from the newest epoch that updated the key."""
    log = spark.read.parquet(path).drop("attempt")
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
