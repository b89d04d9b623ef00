"""Tables by month: one month is replaced, the others and a refused delivery change nothing."""

from __future__ import annotations

import pytest

from quayside.plans.monthly import MONTH, publish_by_month, reload_month
from quayside.plans.run import Run

SCHEMA = "id long, date string"


def _ids(run):
    return sorted(r["id"] for r in run.table("sales").drop(MONTH).collect())


def test_reload_replaces_one_month(spark):
    run = Run.start(spark)
    rows = [(1, "2019-02-28"), (2, "2019-03-01"), (3, "2019-03-31"), (4, "2019-03-32"), (5, None), (6, "2019-3-01")]
    publish_by_month(run, "sales", spark.createDataFrame(rows, SCHEMA), ["id"])
    assert run.key_of("sales") == ["id"] and _ids(run) == [1, 2, 3, 4, 5, 6]

    for date in ("2019-04-01", None):
        with pytest.raises(ValueError, match="not of 2019-03"):
            reload_month(run, "sales", "2019-03", spark.createDataFrame([(7, "2019-03-02"), (8, date)], SCHEMA))
    assert _ids(run) == [1, 2, 3, 4, 5, 6]

    delivery = spark.createDataFrame([(7, "2019-03-02")], SCHEMA)
    for _ in range(2):
        assert reload_month(run, "sales", "2019-03", delivery) == 1
        assert _ids(run) == [1, 4, 5, 6, 7]
    reload_month(run, "sales", "2020-01", spark.createDataFrame([(9, "2020-01-02")], SCHEMA))
    reload_month(run, "sales", "2019-03", delivery.limit(0))
    assert _ids(run) == [1, 4, 5, 6, 9]
