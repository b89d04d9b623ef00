"""Finding where two large tables differ without shuffling what they have in common.

Rows fall into buckets by a hash of the part of the table they belong to. Each task adds up
digests of its rows by bucket, source rows counting up and copy rows down, so the
first pass shuffles no more than one small row for each task and bucket. A bucket that
both tables fill alike adds up to zero. Only rows of other buckets are then compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import row_digest
from quayside.operators.checks import diff_tables


def _bucket(part: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(part), F.lit(buckets)).cast("int")


def differing_buckets(source: DataFrame, copy: DataFrame, part: Column, buckets: int = 4096) -> list[int]:
    """Numbers of the buckets whose rows differ, repeats counted; at most ``buckets`` of them."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        digests = [(row_digest(df.schema, salt).cast("decimal(20,0)") * sign).alias(f"d{salt}") for salt in (1, 2)]
        return df.select(_bucket(part, buckets).alias("bucket"), F.lit(sign).alias("n"), *digests)

    copy = copy.select(*[F.col(f"`{c}`") for c in source.columns])
    sums = signed(source, 1).unionByName(signed(copy, -1)).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "d1", "d2")])
    return [r["bucket"] for r in sums.where("n != 0 OR d1 != 0 OR d2 != 0").select("bucket").collect()]


def diff_by_bucket(source: DataFrame, copy: DataFrame, part: Column, buckets: int = 4096) -> DataFrame:
    """The rows by which ``copy`` differs from ``source``, as ``diff_tables`` gives them.

    ``part`` is computed from the columns of either table, for instance the key. Rows of buckets
    without a difference are read but neither shuffled nor compared.
    """
    differing = _bucket(part, buckets).isin(differing_buckets(source, copy, part, buckets))
    return diff_tables(source.where(differing), copy.where(differing), precheck=False)
