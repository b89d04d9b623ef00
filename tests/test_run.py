"""The run lifecycle: namespaces, load, publish, labels, keys, manifest, reports, failures, resume."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quayside.operators.checks import compare_fingerprints
from quayside.plans.run import Resource, Run, check_identifier, new_run_id, resume_publish


def _people(spark, rows=None):
    rows = rows if rows is not None else [(1, "Alice", "Berlin"), (2, "Bob", None), (2, "Bob", "Lisbon")]
    return spark.createDataFrame(rows, "id bigint, name string, city string")


def test_run_ids_and_namespaces(spark, scratch):
    rid = new_run_id()
    assert re.fullmatch(r"[0-9a-f]{32}", rid)
    run = Run.start(spark, scratch)
    assert run.namespace == f"agent_{run.run_id}"
    assert spark.catalog.databaseExists(run.namespace)
    assert run.published() == []
    with pytest.raises(Exception):
        Run.start(spark, scratch, run.run_id)


@pytest.mark.parametrize("bad", ["agent-x", "1abc", "a b", "x;drop", ""])
def test_invalid_names_are_rejected(bad):
    with pytest.raises(ValueError):
        check_identifier(bad)


def test_two_runs_with_the_same_table_name_stay_apart(spark, scratch):
    a, b = Run.start(spark, scratch), Run.start(spark, scratch)
    a.load([Resource("t", _people(spark, [(1, "a", "x")]), ["id"])])
    b.load([Resource("t", _people(spark, [(2, "b", "y"), (3, "c", "z")]), ["id"])])
    a.publish(["t"])
    b.publish(["t"])
    assert a.sql("SELECT count(*) FROM t").first()[0] == 1
    assert b.sql("SELECT count(*) FROM t").first()[0] == 2
    assert spark.catalog.currentDatabase() == "default"


def test_load_publish_labels_keys_order_and_manifest(spark, scratch):
    run = Run.start(spark, scratch)
    run.load([
        Resource("purchases", spark.range(5).withColumnRenamed("id", "id"), ["id"]),
        Resource("customers", _people(spark), ["id"]),
        Resource("customer_updates", spark.range(3).select(F.col("id").alias("change_id")), ["change_id"]),
    ])
    assert run.publish(["customers", "purchases", "customers"]) == ["customers", "purchases"]
    assert run.published() == ["customers", "purchases"]
    assert not run.is_published("customer_updates")
    assert run.read_table("customer_updates").count() == 3
    tables = {t.name: t for t in spark.catalog.listTables(run.namespace)}
    assert tables["customers"].description == f"agent_{run.run_id}_customers"
    assert run.publish_order("customers") == 1 and run.publish_order("purchases") == 2
    assert run.key_of("customers") == ["id"]
    assert run.publish(["customers"]) == []
    run.emit_manifest(["customers", "purchases"])
    assert run.manifest() == {"tables": ["customers", "purchases"]}
    report = {r["table_name"]: r for r in run.load_report().collect()}
    assert report["customers"]["row_count"] == 3 and report["customers"]["published"] is True
    assert report["customer_updates"]["published"] is False
    assert all(r["bytes"] > 0 for r in report.values())


def test_published_copy_keeps_rows_nulls_and_types(spark, scratch):
    import datetime as dt

    src = spark.createDataFrame(
        [(1, None, "x", dt.datetime(2019, 1, 1, 0, 0, 0, 7)), (1, None, "x", dt.datetime(2019, 1, 1, 0, 0, 0, 7)),
         (2, "", " y ", None)],
        "id bigint, a string, b string, t timestamp_ntz",
    )
    run = Run.start(spark, scratch)
    run.load([Resource("t", src, ["id"])])
    run.publish(["t"])
    back = run.table("t")
    assert back.schema == src.schema or [f.dataType for f in back.schema] == [f.dataType for f in src.schema]
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert compare_fingerprints(src, back).first()["match"] is True


def test_empty_table_is_loaded_with_its_schema(spark, scratch):
    run = Run.start(spark, scratch)
    empty = spark.createDataFrame([], "id bigint, name string")
    run.load([Resource("empty", empty, ["id"])])
    run.publish(["empty"])
    assert run.table("empty").columns == ["id", "name"]
    assert run.load_report().where("table_name = 'empty'").first()["row_count"] == 0


def test_failing_resource_fails_the_load_and_publishes_nothing(spark, scratch):
    def broken():
        raise RuntimeError("source went away")

    run = Run.start(spark, scratch)
    with pytest.raises(RuntimeError):
        run.load([Resource("ok", _people(spark), ["id"]), Resource("bad", broken)])
    assert run.published() == []


def test_write_refuses_existing_data(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    with pytest.raises(Exception):
        spark.range(5).write.mode("errorifexists").parquet(path)
    assert spark.read.parquet(path).count() == 3


def test_sql_resolves_only_inside_the_run(spark, scratch):
    run = Run.start(spark, scratch)
    run.load([Resource("only_here", _people(spark), ["id"])])
    run.publish(["only_here"])
    assert run.sql("SELECT count(*) FROM IDENTIFIER(:t)", {"t": "only_here"}).first()[0] == 3
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM only_here").collect()


def test_resume_publishes_the_rest_once(spark, scratch):
    run = Run.start(spark, scratch)
    tables = ["a", "b", "c"]
    resources = [Resource(t, _people(spark), ["id"]) for t in tables]
    run.load(resources[:1])
    run.publish(["a"])
    # a stopped attempt left part of b behind, never registered
    _people(spark).limit(1).write.parquet(f"{run.folder}/tables/b/stopped")
    again = Run.attach(spark, run.namespace, scratch)
    assert resume_publish(again, resources, tables) == {"a": False, "b": True, "c": True}
    assert resume_publish(again, resources, tables) == {"a": False, "b": False, "c": False}
    assert {t: again.table(t).count() for t in tables} == {"a": 3, "b": 3, "c": 3}
    assert again.manifest() == {"tables": tables}


def test_a_temporary_view_is_not_published_and_settings_carry_over(spark):
    run = Run.start(spark)
    spark.range(1).createOrReplaceTempView("only_in_session")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        assert run.published() == []
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert run.sql("SELECT current_timezone()").first()[0] == "Asia/Tokyo"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.catalog.dropTempView("only_in_session")
