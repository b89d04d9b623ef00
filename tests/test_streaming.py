"""Streaming jobs over several micro-batches, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from fnmatch import fnmatch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from quayside.sources.tables import read_table, table_stream
from quayside.streaming import customers as SC
from quayside.streaming.customers import CHANGES_SCHEMA
from quayside.streaming.sinks import epoch_log_writer, folders_from

T0 = dt.datetime(2019, 1, 1, 10)


def _drop(folder, batch, rows, names, types):
    """Write one arriving file named like the table into its own sub-folder."""
    os.makedirs(f"{folder}/b{batch}", exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    table = pa.table({n: pa.array(list(c), type=t) for n, c, t in zip(names, cols, types)})
    pq.write_table(table, f"{folder}/b{batch}/resource_records.parquet")


REC_NAMES = ["record_id", "resource", "batch_id", "emitted_at", "payload"]
REC_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.timestamp("us"), pa.string()]


def _rec(i, minutes, payload, resource="purchases"):
    return (i, resource, 1, T0 + dt.timedelta(minutes=minutes), payload)


def _finish(q):
    q.processAllAvailable()
    q.stop()


CHANGE_NAMES = ["change_id", "customer_id", "op", "name", "city", "changed_at", "received_at"]
CHANGE_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.timestamp("us"), pa.timestamp("us")]


def _change(cid, customer, op, name, hours, arrived):
    at = T0 + dt.timedelta(hours=hours)
    return (cid, customer, op, name, None if op == "delete" else "C", at, T0 + dt.timedelta(hours=arrived))


def test_customer_upserts_ignore_late_and_replayed_changes(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"

    def drop(batch, rows):
        os.makedirs(f"{src}/b{batch}", exist_ok=True)
        cols = list(zip(*rows))
        pq.write_table(pa.table({n: pa.array(list(c), type=t) for n, c, t in zip(CHANGE_NAMES, cols, CHANGE_TYPES)}),
                       f"{src}/b{batch}/customer_updates.parquet")

    drop(1, [_change(1, 1, "upsert", "a", 1, 1), _change(2, 2, "upsert", "b", 1, 1), _change(3, 2, "delete", None, 5, 5)])
    drop(2, [_change(4, 2, "upsert", "late", 3, 9),       # older than the delete: no effect
             _change(1, 1, "upsert", "a", 1, 1),          # replay
             _change(5, 1, "upsert", "tie-lo", 8, 9), _change(6, 1, "upsert", "tie-hi", 8, 9),
             _change(7, 3, "upsert", None, 2, 9)])

    def run_once():
        stream = table_stream(spark, src, "customer_updates", SC.CHANGES_SCHEMA, deliveries=True)
        _finish(SC.apply_customer_changes(stream, f"{out}/t", f"{out}/ck"))

    run_once()
    run_once()
    got = {r["customer_id"]: (r["name"], r["change_id"]) for r in SC.current_customers(spark, f"{out}/t").collect()}
    assert got == {1: ("tie-hi", 6), 3: (None, 7)}


def test_compaction_never_changes_the_customer_table(spark, scratch):
    target = f"{scratch}/customers"
    write = epoch_log_writer(target)

    def epoch(number, *changes):
        winners = spark.createDataFrame(changes, CHANGES_SCHEMA).groupBy("customer_id").agg(
            F.max(F.struct("changed_at", "change_id", "op", "name", "city")).alias("_w"))
        write(winners, number)

    def names():
        return {r["customer_id"]: r["name"] for r in SC.current_customers(spark, target).collect()}

    epoch(8, _change(1, 1, "upsert", "a", 1, 1), _change(2, 2, "upsert", "b", 1, 1))
    SC.compact(spark, target)  # the only epoch may still be written
    assert not os.path.exists(f"{target}-folds")
    epoch(9, _change(3, 2, "delete", None, 5, 5))
    epoch(10, _change(4, 3, "upsert", "c", 2, 6))
    assert names() == {1: "a", 3: "c"}
    for _ in range(2):
        SC.compact(spark, target)
        assert names() == {1: "a", 3: "c"}
    assert len(os.listdir(f"{target}-snapshots")) == 1
    shutil.rmtree(f"{target}/epoch=000000000009")  # folded, so no longer needed

    epoch(11, _change(5, 2, "upsert", "late", 3, 9), _change(6, 1, "upsert", "new", 7, 9))
    assert names() == {1: "new", 3: "c"}
    epoch(100, _change(7, 4, "upsert", "d", 7, 9))
    SC.compact(spark, target)
    assert names() == {1: "new", 3: "c", 4: "d"}

    # a compaction that stopped before its snapshot was named
    spark.createDataFrame([(9, None)], "customer_id long, _w string").write.parquet(f"{target}-snapshots/stopped")
    assert names() == {1: "new", 3: "c", 4: "d"}


def test_folder_patterns_match_later_epochs_only():
    for first in (0, 9, 10, 137, 1999):
        options = folders_from("t", first)[len("t/epoch={"):-1].split(",")
        for epoch in {*range(2300), 10**11}:
            assert any(fnmatch(f"{epoch:012d}", o) for o in options) == (epoch >= first)


def test_a_stream_reads_a_table_stored_as_a_directory(spark, small, scratch):
    from quayside.plans import streams
    from quayside.sources.tables import read_table

    read_table(spark, small, "resource_records").repartition(5).write.parquet(f"{scratch}/resource_records.parquet")
    one, many = (sorted(map(tuple, streams.stream_daily_units(spark, f).collect())) for f in (small, scratch))
    assert one == many and one
