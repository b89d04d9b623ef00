"""Checks on loaded tables: keys, duplicates, conflicts, profiles, checksums and diffs.

All of them are aggregations with map-side partial aggregation, so a hot key
or a heavily repeated row is collapsed inside each task before the shuffle,
and the checksum comparison never moves rows at all: each side reduces to one
row of totals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import row_digest


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


# ---------------------------------------------------------------- keys

def key_violations(df: DataFrame, table_name: str, key: str | list[str] = "id") -> DataFrame:
    """Key values that are null or occur more than once, with their row counts.

    Nothing is dropped or changed: the check only reads. ``reason`` is 'null'
    for the null key and 'repeated' otherwise. Values of a key of several
    columns are written as JSON; such a key is null if any of them is.
    """
    columns = [key] if isinstance(key, str) else key
    value = F.col(columns[0])
    if len(columns) > 1:
        filled = reduce(and_, [F.col(c).isNotNull() for c in columns])
        value = F.when(filled, F.to_json(F.struct(*columns)))
    counts = df.groupBy(value.alias("id")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("id").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"),
        "id",
        "occurrences",
        F.when(F.col("id").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
    )


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, identical in every column, with their counts.

    Grouping treats null as equal to null and compares text byte for byte.
    """
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def key_conflicts(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values whose rows disagree: two or more distinct rows share the key.

    First the distinct rows are counted (grouped by every column), then per
    key. Both steps aggregate partially before shuffling, so a key with very
    many rows is reduced inside each task.
    """
    distinct_rows = df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("occurrences"))
        .where(F.col("variants") >= 2)
        .select(F.col(key).alias(key), "variants", "occurrences")
    )


def split_by_key(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(one row per sound key, all rows of other keys with a ``reason``).

    A key is sound if none of its columns is null and all its rows are equal. The
    reason is 'null' or 'conflict'; disputed rows are kept as they are, repeats included.
    A key is disputed if its smallest row differs from its largest, which takes no more
    than two rows per key and task. Rows with a null in the key never join the rest.
    """
    filled = reduce(and_, [F.col(c).isNotNull() for c in key])
    whole = df.where(filled)
    rest = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in key])
    ends = whole.groupBy(*key).agg(F.min(rest).alias("_least"), F.max(rest).alias("_most"))
    disputed = ends.where(F.col("_least") != F.col("_most")).select(*key)
    sound = whole.join(disputed, key, "left_anti").dropDuplicates(key).select(*_cols(df))
    conflicts = whole.join(disputed, key, "left_semi").withColumn("reason", F.lit("conflict"))
    return sound, df.where(~filled).withColumn("reason", F.lit("null")).unionByName(conflicts)


def merge_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One whole row per key value.

    When a key's rows differ, the smallest of them (comparing the other
    columns in order, nulls first) is kept whole; values of different rows are
    never mixed. ``min`` of a struct aggregates partially, so hot keys are
    cheap, and the choice does not depend on row order.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in others])).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


# ---------------------------------------------------------------- profiles

def profile_table(df: DataFrame) -> DataFrame:
    """Per column, in table order: rows, nulls, distinct non-null values, min and max as text.

    Integers compare as numbers and text by binary order; empty text is a
    value. Two passes, each light: one aggregation without shuffle gives
    rows, nulls, minima and maxima of every column; one unpivot to
    (position, value as text) followed by ``distinct`` counts distinct values
    of all columns in a single shuffle, repeated values collapsing map-side.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        exprs += [F.count(c).alias(f"_nn{i}"), F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    totals = df.agg(*exprs)
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_min{i}").cast("string").alias("min_value"),
            F.col(f"_max{i}").cast("string").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    summary = totals.select(F.inline(F.array(*per_column)))
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"`{f.name}`").cast("string").alias("v"))
        for i, f in enumerate(fields)
    ])).alias("_c")).select("_c.*")
    distinct = cells.where(F.col("v").isNotNull()).distinct().groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct")
    )
    return summary.join(distinct, "position", "left").select(
        "column_name", "position", "rows", "nulls",
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "min_value", "max_value",
    )


def approx_distinct_keys(tables: dict[str, tuple[DataFrame, str]], lg_k: int = 16) -> DataFrame:
    """Exact row count and estimated distinct non-null key values per table.

    ``tables`` maps a table name to (DataFrame, key column). Each task builds
    a HyperLogLog sketch with 2^lg_k buckets (relative error about
    1.04 / 2^(lg_k/2), 0.4% by default); sketches are merged map-side, so
    each table reduces to one row whatever its size.
    """
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("keys"),
        )
        for name, (df, key) in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- checksums

def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and two independent order-free sums of 64-bit row digests.

    Equal multisets of rows always give equal fingerprints; a changed, dropped
    or added row changes them except with negligible probability. Sums are
    taken as ``decimal(38,0)`` so they cannot overflow.
    """
    d1 = row_digest(df.schema, 1).cast("decimal(38,0)")
    d2 = row_digest(df.schema, 2).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(d1).alias("sum1"),
        F.sum(d2).alias("sum2"),
    )


def compare_fingerprints(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: source_rows, copy_rows and whether the two tables hold the same multiset of rows.

    Columns are compared by name, so the copy may store them in another order.
    """
    copy = copy.select(*[F.col(f"`{c}`") for c in source.columns])
    both = fingerprint(source).withColumn("_side", F.lit("s")).unionByName(
        fingerprint(copy).withColumn("_side", F.lit("c"))
    )

    def side(name: str, col: str) -> Column:
        return F.max(F.when(F.col("_side") == name, F.col(col)))

    totals = both.agg(
        side("s", "rows").alias("source_rows"), side("c", "rows").alias("copy_rows"),
        side("s", "sum1").alias("s1"), side("c", "sum1").alias("c1"),
        side("s", "sum2").alias("s2"), side("c", "sum2").alias("c2"),
    )
    return totals.select(
        "source_rows",
        "copy_rows",
        (
            (F.col("source_rows") == F.col("copy_rows"))
            & F.col("s1").eqNullSafe(F.col("c1"))
            & F.col("s2").eqNullSafe(F.col("c2"))
        ).alias("match"),
    )


def compare_copies(source: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """One row per copy: copy name, source_rows, copy_rows and whether it holds the source's rows.

    The source is fingerprinted once and every copy once, all in one job, so
    checking several copies reads the source a single time.
    """
    cols = [F.col(f"`{c}`") for c in source.columns]
    parts = fingerprint(source).withColumn("_side", F.lit(None).cast("string"))
    for name, copy in copies.items():
        parts = parts.unionByName(fingerprint(copy.select(*cols)).withColumn("_side", F.lit(name)))
    rows = parts.collect()  # one row of totals per table
    src = next(r for r in rows if r["_side"] is None)
    out = [
        (r["_side"], src["rows"], r["rows"],
         r["rows"] == src["rows"] and r["sum1"] == src["sum1"] and r["sum2"] == src["sum2"])
        for r in rows if r["_side"] is not None
    ]
    return source.sparkSession.createDataFrame(out, "copy string, source_rows bigint, copy_rows bigint, match boolean")


def diff_tables(source: DataFrame, copy: DataFrame, precheck: bool = True) -> DataFrame:
    """Rows by which a copy differs from its source, with multiplicity.

    Source rows count +1 and copy rows -1; one aggregation over all columns
    (null equal to null) leaves the distinct rows whose counts differ.
    ``side`` is 'source_only' when the source holds the row more often.

    With ``precheck`` the two tables' fingerprints are compared first (one
    pass each, no shuffle); an intact copy then returns no rows without ever
    shuffling the tables.
    """
    cols = source.columns
    copy = copy.select(*[F.col(f"`{c}`") for c in cols])
    if precheck and compare_fingerprints(source, copy).first()["match"]:
        return source.limit(0).select(
            F.lit("source_only").alias("side"), *[F.col(f"`{c}`") for c in cols],
            F.lit(0).cast("bigint").alias("occurrences"),
        )
    signed = source.withColumn("_sign", F.lit(1)).unionByName(copy.withColumn("_sign", F.lit(-1)))
    net = signed.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.sum("_sign").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("source_only")).otherwise(F.lit("copy_only")).alias("side"),
        *[F.col(f"`{c}`") for c in cols],
        F.abs(F.col("_net")).cast("bigint").alias("occurrences"),
    )
