"""Generators as streams: every batch once, wherever the stream stops."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from quayside.plans.run import Run
from quayside.plans.streams import run_to_end
from quayside.streaming import generated as G

SCHEMA = StructType().add("n", "long").add("text", "string").add("at", "timestamp_ntz")
AT = datetime(2019, 1, 2, 3, 4, 5, 678901)


def rows_of(number):
    """Every fourth batch is empty; a row may occur twice and may lack fields."""
    return [] if number % 4 == 0 else [{"n": number, "text": "é" * number, "at": AT}, {"n": number}, {"n": number}]


def numbered(after, ready):
    for number in range(after + 1, ready + 1):
        yield rows_of(number)


def _wanted(ready):
    return Counter((r["n"], r.get("text"), r.get("at")) for k in range(1, ready + 1) for r in rows_of(k))


def _got(run):
    return Counter(map(tuple, run.table("feed").collect()))


@pytest.mark.parametrize("per_step", [1, 3])
def test_batches_are_taken_once_across_stops(spark, monkeypatch, per_step):
    run = Run.start(spark)

    def go_on(ready):
        run_to_end(G.stream_generator(run, "feed", numbered, SCHEMA, {"ready": ready}, per_step))

    for ready in (0, 4, 4, 6):
        go_on(ready)
        assert _got(run) == _wanted(ready)

    note = run.set_parts

    def stop_before(*_, **__):
        raise InterruptedError("stopped before the batch is noted")

    def stop_after(*args, **kwargs):
        note(*args, **kwargs)
        raise InterruptedError("stopped after the batch is noted")

    for stop, ready in ((stop_before, 8), (stop_after, 10)):
        monkeypatch.setattr(run, "set_parts", stop)
        with pytest.raises(StreamingQueryException, match="is noted"):
            go_on(ready)
        monkeypatch.setattr(run, "set_parts", note)
        go_on(ready)
        assert _got(run) == _wanted(ready)


def test_parts_are_joined_as_they_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(G, "FOLD", 2)
    run = Run.start(spark)
    run_to_end(G.stream_generator(run, "feed", numbered, SCHEMA, {"ready": 7}, 1))
    assert _got(run) == _wanted(7)
    assert [p.split("-")[0] for p in run.appended_parts("feed")[1]] == ["2", "1", "0"]
