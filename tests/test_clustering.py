"""Clustered tables keep their rows, and lookups by either column skip most files."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.operators.checks import compare_fingerprints
from quayside.operators.clustering import clustered, read_shares
from quayside.sources.tables import read_table


def test_lookups_read_few_files(spark, small, scratch):
    lines = read_table(spark, small, "lineitem")
    # made up for the test: a third of all rows are one row with nulls
    lone = lines.limit(1).withColumn("l_partkey", F.lit(None).cast(lines.schema["l_partkey"].dataType))
    lines = lines.unionByName(lone.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(lines.count() // 2)))).drop("_n"))
    clustered(lines, ["l_partkey", "l_shipdate"]).write.parquet(f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    assert compare_fingerprints(lines, stored).first()["match"]
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= 64 and max(sizes) <= sum(sizes) / 20
    for row in read_shares(stored, ["l_partkey", "l_shipdate"]).collect():
        bounds = stored.groupBy("_metadata.file_path").agg(F.min(row["column_name"]), F.max(row["column_name"])).collect()
        values = [r[0] for r in stored.select(row["column_name"]).distinct().collect() if r[0] is not None]
        read = sum(b[1] is not None and b[1] <= v <= b[2] for b in bounds for v in values)
        assert abs(row["read_share"] - read / len(values) / len(bounds)) < 1e-9 and row["read_share"] <= 0.3
        assert (row["row_count"], row["blocks"]) == (sum(sizes), len(sizes))
