"""End-to-end load jobs: reports, publish listings, quarantine, ingestion, incremental appends."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from quayside.plans import loading
from quayside.plans.run import Run
from quayside.sources.tables import read_table

from .compare import duck


def test_load_report_counts_every_row_once(spark, small):
    con = duck(small)
    report = {r["table_name"]: r for r in loading.load_report(spark, small).collect()}
    for t in ["purchases", "customers", "customer_updates"]:
        assert report[t]["row_count"] == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert report[t]["bytes"] > 0
    assert {t for t, r in report.items() if r["published"]} == {"purchases", "customers"}


def test_publish_tables_lists_only_the_published(spark, small):
    rows = {r["table_name"]: r for r in loading.publish_tables(spark, small).collect()}
    assert set(rows) == {"customers", "purchases"}
    assert rows["customers"]["publish_order"] == 1 and rows["purchases"]["publish_order"] == 2
    ns = rows["customers"]["label"][: -len("_customers")]
    assert rows["purchases"]["label"] == f"{ns}_purchases" and ns.startswith("agent_") and len(ns) == 38


def test_validate_and_quarantine_cover_every_row(spark, odd):
    run = Run.start(spark)
    counts = loading.validate_quarantine(run, read_table(spark, odd, "purchases"))
    total = duck(odd).execute("SELECT count(*) FROM purchases").fetchone()[0]
    assert counts["valid"] + counts["quarantined"] == total
    q = run.table("purchases_quarantine")
    assert q.where(F.size("reasons") == 0).count() == 0
    assert dict(run.table("purchases").dtypes)["date"] == "date"


def test_incremental_load_appends_once(spark, small):
    run = Run.start(spark)
    source = read_table(spark, small, "purchases")
    before, after = loading.incremental_load(run, "purchases", source, "2019-06-30")
    appended = run.table("purchases").count()
    want = duck(small).execute(
        "SELECT count(*), max(try_strptime(date, '%Y-%m-%d'))::DATE::VARCHAR FROM purchases "
        "WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') > DATE '2019-06-30'"
    ).fetchone()
    assert (before, appended, after) == ("2019-06-30", want[0], want[1])
    # loading again with the stored cursor appends nothing
    assert loading.incremental_load(run, "purchases", source, "2019-06-30")[1] == after
    assert run.table("purchases").count() == appended


def test_incremental_load_stopped_anywhere_appends_once(spark, monkeypatch):
    run = Run.start(spark)
    rows = [(1, 1, 1, 1, "2019-06-30"), (2, 1, 1, 1, "2019-07-01"), (2, 1, 1, 1, "2019-07-01"), (3, 1, 1, 1, "2019-7-2")]
    source = spark.createDataFrame(rows, "id bigint, customer_id bigint, inventory_id bigint, quantity bigint, date string")
    loading.incremental_load(run, "purchases", source.where("date = '2019-06-30'"), "2019-01-01")
    with monkeypatch.context() as stopped:  # after the rows were written, before they became part of the table
        stopped.setattr(Run, "set_parts", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            loading.incremental_load(run, "purchases", source, "2019-01-01")
    assert run.table("purchases").count() == 1
    assert loading.incremental_load(run, "purchases", source, "2019-01-01") == ("2019-06-30", "2019-07-01")
    assert loading.incremental_load(run, "purchases", source, "2019-01-01") == ("2019-07-01", "2019-07-01")
    assert sorted(r["id"] for r in run.table("purchases").collect()) == [1, 2, 2]
    assert run.key_of("purchases") == ["id"]


def test_dedupe_by_key_keeps_one_whole_original_row_per_id(spark, odd):
    from quayside.plans import reports

    originals = {}
    for row in duck(odd).execute("SELECT id, customer_id, inventory_id, quantity, date FROM purchases").fetchall():
        originals.setdefault(row[0], set()).add(row)
    merged = [tuple(r) for r in reports.dedupe_purchases_by_key(spark, odd).collect()]
    assert len(merged) == len(originals) == len({r[0] for r in merged})
    assert all(r in originals[r[0]] for r in merged)
