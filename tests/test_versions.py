"""Versions of several tables; a load that fails shows nothing. All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.plans.run import Resource, Run
from quayside.plans.versions import publish_version, snapshot, version_report, versions


def test_readers_see_whole_versions_only(spark):
    catalog = Run.start(spark)
    tables = lambda n: [Resource("a", spark.range(n)), Resource("b", spark.range(2 * n))]
    with pytest.raises(KeyError):
        snapshot(catalog)
    assert publish_version(catalog, tables(2)) == 1
    reader = snapshot(catalog)
    failing = Resource("b", spark.range(1).select(F.raise_error(F.lit("gone")).cast("long").alias("id")))
    with pytest.raises(Exception, match="gone"):
        publish_version(catalog, [tables(9)[0], failing])
    assert list(versions(catalog)) == [1]
    assert publish_version(catalog, tables(3)) == 2
    assert [reader.table(t).count() for t in "ab"] == [2, 4] == [snapshot(catalog, 1).table(t).count() for t in "ab"]
    assert snapshot(catalog).manifest() == {"tables": ["a", "b"], "version": 2}
    assert {tuple(r) for r in version_report(catalog).collect()} == {(1, "a", 2, False), (1, "b", 4, False), (2, "a", 3, True), (2, "b", 6, True)}
