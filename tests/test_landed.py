"""Files that land in several goes, with a stop after each step; all lines are made up for the test."""

from __future__ import annotations

import os
import uuid

import pytest

from quayside.plans.run import Run
from quayside.streaming import landed


def _land(folder, table, delivery, *lines):
    os.makedirs(f"{folder}/{table}/{delivery}", exist_ok=True)
    with open(f"{folder}/{table}/{delivery}/part-{len(lines)}.jsonl", "w") as file:
        file.write("".join(f"{line}\n" for line in lines))


def _report(run):
    names = [n for n in run.published() if n != "quarantine"]
    return {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in landed.column_report(run, names).collect()}


def test_tables_widen_and_files_load_once(spark, scratch):
    run, landing = Run.start(spark), f"{scratch}/in"
    _land(landing, "sales", "1", '{"id": 1, "n": 5, "m": null, "o": {"b": 1}}', "{broken", '{"id": 2, "n": 6}')
    _land(landing, "people", "1", '{"name": "x"}')
    assert landed.load_landed(run, landing) == ["people", "quarantine", "sales"]
    assert _report(run)["sales", "n"] == ("bigint", 2, 2) and _report(run)["sales", "m"] == ("string", 2, 0)
    part_before = run.appended_parts("people")
    landed.load_landed(run, landing)
    assert run.appended_parts("people") == part_before

    _land(landing, "people", "2", '{"name": "y", "age": 3}')
    _land(landing, "sales", "2", '{"id": "3", "n": 1.5, "m": [1], "o": {"a": true}}', '{"id": 4}}')
    landed.load_landed(run, landing)
    assert len(run.appended_parts("people")[1]) == 2 and len(run.appended_parts("sales")[1]) == 1
    assert _report(run) == {
        ("people", "age"): ("bigint", 2, 1), ("people", "name"): ("string", 2, 2), ("sales", "id"): ("string", 3, 3),
        ("sales", "m"): ("array<bigint>", 3, 1), ("sales", "n"): ("double", 3, 3), ("sales", "o"): ("struct<a:boolean,b:bigint>", 3, 2)}
    assert sorted(tuple(r) for r in run.table("sales").select("id", "n").collect()) == [("1", 5.0), ("2", 6.0), ("3", 1.5)]
    bad = run.table("quarantine").collect()
    assert sorted((r["line"], r["file"].split("/")[-3]) for r in bad) == [('{"id": 4}}', "sales"), ("{broken", "sales")]


@pytest.mark.parametrize("step", ["is_json_object", "json_types", "typed_rows", "_publish"])
def test_a_stop_neither_loses_nor_repeats(spark, scratch, monkeypatch, step):
    run, landing = Run.start(spark), f"{scratch}/in"
    _land(landing, "sales", "1", '{"id": 1}', '{"id": 2}')
    landed.load_landed(run, landing)
    _land(landing, "sales", "2", '{"id": 2.5}', "bad")

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(landed, step, stopped)
        with pytest.raises(Exception, match="stopped for the test"):
            landed.load_landed(run, landing)
    assert run.table("sales").count() == 2
    for _ in range(2):
        landed.load_landed(run, landing)
        assert sorted(r["id"] for r in run.table("sales").collect()) == [1.0, 2.0, 2.5]
        assert run.table("quarantine").count() == 1


def test_a_load_in_the_ledger_is_not_repeated(spark, scratch, monkeypatch):
    run, landing, take = Run.start(spark), f"{scratch}/in", landed._take
    _land(landing, "sales", "1", '{"id": 1}')

    def stopped_after(*args):
        take(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(landed, "_take", stopped_after)
        with pytest.raises(Exception, match="stopped for the test"):
            landed.load_landed(run, landing)
    landed.load_landed(run, landing)
    assert run.table("sales").count() == 1


def test_many_files_are_looked_up_in_few_tasks(spark, scratch):
    for k in range(40):
        _land(scratch, "t", k, f'{{"a": {k}}}')
    tracker = spark.sparkContext.statusTracker()

    def newest() -> int:
        spark.sparkContext.setJobGroup(group := uuid.uuid4().hex, "newest stage")
        spark.sparkContext.parallelize([1], 1).count()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return max(s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds)

    before, run = newest(), Run.start(spark)
    landed.load_landed(run, scratch)
    stages = [tracker.getStageInfo(s) for s in range(before + 1, newest())]
    assert run.table("t").count() == 40
    assert max(s.numTasks for s in stages if s) < 40
