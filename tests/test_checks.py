"""Checks: key violations, duplicates, conflicts, merges, profiles, checksums and diffs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quayside.functions.columns import row_digest
from quayside.operators.checks import (
    compare_copies,
    compare_fingerprints,
    diff_tables,
    exact_duplicate_rows,
    key_conflicts,
    key_violations,
    merge_by_key,
    profile_table,
    split_by_key,
)

SCHEMA = "id bigint, customer_id bigint, inventory_id bigint, quantity bigint, date string"
ROWS = [
    (1, 5, 1, 2, "2019-01-01"),
    (1, 5, 1, 2, "2019-01-01"),      # exact repeat
    (2, 6, 2, 1, "2019-01-02"),
    (2, 6, 2, 9, "2019-01-02"),      # same id, other quantity
    (3, None, 3, 1, " 2019-01-03"),  # leading space is a different text
    (3, None, 3, 1, "2019-01-03"),
    (None, 7, 4, 1, None),
]


def _df(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_key_violations_lists_null_and_repeated_keys_only(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id bigint, v string")
    got = {(r["id"], r["occurrences"], r["reason"]) for r in key_violations(df, "t").collect()}
    assert got == {(None, 1, "null"), (1, 2, "repeated")}
    assert df.count() == 4


def test_duplicates_and_conflicts(spark):
    df = _df(spark)
    dups = [tuple(r) for r in exact_duplicate_rows(df).collect()]
    assert dups == [(1, 5, 1, 2, "2019-01-01", 2)]
    conflicts = sorted(tuple(r) for r in key_conflicts(df).collect())
    assert conflicts == [(2, 2, 2), (3, 2, 2)]


def test_merge_by_key_keeps_whole_rows(spark):
    df = _df(spark)
    merged = merge_by_key(df).collect()
    assert len(merged) == df.select("id").distinct().count()
    originals = {tuple(r) for r in df.collect()}
    assert all(tuple(r) in originals for r in merged)


def test_profile_counts_empty_text_as_value(spark):
    df = spark.createDataFrame([(1, ""), (10, None), (9, "b")], "n bigint, s string")
    got = {r["column_name"]: r for r in profile_table(df).collect()}
    assert (got["n"]["min_value"], got["n"]["max_value"], got["n"]["position"]) == ("1", "10", 1)
    assert (got["s"]["nulls"], got["s"]["distinct"], got["s"]["min_value"]) == (1, 2, "")


def test_fingerprint_matches_equal_multisets_only(spark):
    df = _df(spark)
    assert compare_fingerprints(df, df.orderBy(F.rand(3))).first()["match"] is True
    changed = df.withColumn("quantity", F.when(F.col("id") == 2, F.col("quantity") + 1).otherwise(F.col("quantity")))
    dropped = df.limit(6)
    repeated = df.unionByName(df.limit(1))
    swapped = spark.createDataFrame([(1, None, "a")], "k bigint, x string, y string")
    swapped2 = spark.createDataFrame([(1, "a", None)], "k bigint, x string, y string")
    for other in (changed, dropped, repeated):
        assert compare_fingerprints(df, other).first()["match"] is False
    assert compare_fingerprints(swapped, swapped2).first()["match"] is False
    # a repeat moved to another row keeps counts but not the multiset
    moved = spark.createDataFrame(ROWS[1:] + [ROWS[2]], SCHEMA)
    assert compare_fingerprints(df, moved).first()["match"] is False


def test_diff_tables_with_multiplicity(spark):
    src = _df(spark)
    copy = spark.createDataFrame(ROWS[1:] + [ROWS[2], ROWS[2]], SCHEMA)
    got = sorted((r["side"], r["id"], r["occurrences"]) for r in diff_tables(src, copy).collect())
    assert got == [("copy_only", 2, 2), ("source_only", 1, 1)]
    assert diff_tables(src, src).count() == 0


def test_compare_copies_checks_each_copy_against_one_source_pass(spark):
    src = _df(spark)
    changed = src.withColumn("quantity", F.when(F.col("id") == 1, F.col("quantity") + 1).otherwise(F.col("quantity")))
    got = {r["copy"]: tuple(r)[1:] for r in compare_copies(src, {"intact": src.orderBy("id"), "changed": changed}).collect()}
    assert got == {"intact": (7, 7, True), "changed": (7, 7, False)}


def test_a_key_of_two_columns(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, None)]
    got = {(r["id"], r["occurrences"], r["reason"]) for r in key_violations(spark.createDataFrame(rows, "x int, y string"), "t", ["x", "y"]).collect()}
    assert got == {('{"x":2,"y":"a"}', 2, "repeated"), (None, 1, "null")}


def test_digests_see_microseconds_in_nested_columns(spark):
    at = "timestamp_ntz'2019-01-01 00:00:00.00000%d'"
    one, two = (spark.sql(f"SELECT array({at % k}) AS a, named_struct('t', {at % k}, 'n', CAST(NULL AS int)) AS s") for k in (1, 2))
    for column in "as":
        digest = row_digest(one.select(column).schema, 1)
        assert one.select(column).select(digest).first() != two.select(column).select(digest).first()


def test_split_by_key_keeps_disputed_and_null_keys_apart(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (2, 1, None), (2, 1, "c"), (3, None, "d"), (3, None, "d")]
    sound, others = split_by_key(spark.createDataFrame(rows, "o int, l int, v string"), ["o", "l"])
    assert sorted(map(tuple, sound.collect())) == [(1, 1, "a"), (1, 2, "b")]
    assert Counter(map(tuple, others.collect())) == Counter({
        (2, 1, "c", "conflict"): 2, (2, 1, None, "conflict"): 1, (3, None, "d", "null"): 2})
