"""Exact nearest-rank percentiles per group without gathering a group in one task.

The nearest-rank p-th percentile of n values is the smallest value d such
that at least p*n values are at most d, i.e. the r-th smallest with
r = ceil(p*n). Holding all values of a big group in one task (as
``percentile_disc`` or a window per group would) does not scale, so:

1. one aggregation gives, per group, n and approximate percentiles (Greenwald-
   Khanna summaries merged map-side) at p - m and p + m, where m exceeds the
   summary's rank error; the exact answer lies between those two values;
2. equal values are counted, so ties are one row however many there are;
3. the counts below the lower bound are added up, and only the distinct values
   between the bounds, some 2*m of all, are ranked one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: list[str], value: str, percents: dict[str, int],
                      accuracy: int = 100_000) -> DataFrame:
    """Per group: nearest-rank percentiles of ``value`` over its non-null values.

    ``percents`` maps an output column name to a whole percentage (50 for the
    median). Groups with no non-null value get null percentiles.
    """
    vals = df.select(*groups, F.col(value).alias("_v"))
    eps = 3.0 / accuracy
    bounds = []
    for name, pct in percents.items():
        p = pct / 100.0
        bounds += [max(p - eps, 0.0), min(p + eps, 1.0)]
    stats = vals.groupBy(*groups).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_q"),
    )
    rows = []
    for i, (name, pct) in enumerate(percents.items()):
        rows.append(
            stats.select(
                *groups,
                F.lit(name).alias("_p"),
                # r = ceil(pct * n / 100) in integer arithmetic, at least 1
                F.greatest(F.lit(1), ((F.col("_n") * pct + 99) / 100).cast("bigint")).alias("_r"),
                F.col("_q")[2 * i].alias("_lo"),
                F.col("_q")[2 * i + 1].alias("_hi"),
                "_n",
            )
        )
    targets = rows[0]
    for r in rows[1:]:
        targets = targets.unionByName(r)
    targets = targets.where(F.col("_n") > 0)
    counts = vals.where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    near = counts.join(targets, groups).where(F.col("_v") <= F.col("_hi"))
    below = near.where(F.col("_v") < F.col("_lo")).groupBy(*groups, "_p").agg(F.sum("_c").alias("_below"))
    upto = F.sum("_c").over(Window.partitionBy(*groups, "_p").orderBy("_v"))
    ranked = near.where(F.col("_v") >= F.col("_lo")).withColumn("_upto", upto).join(below, [*groups, "_p"], "left")
    picked = ranked.where(F.coalesce("_below", F.lit(0)) + F.col("_upto") >= F.col("_r")).groupBy(*groups, "_p").agg(
        F.min("_v").alias("_x"))
    wide = picked.groupBy(*groups).pivot("_p", list(percents)).agg(F.first("_x"))
    keys = df.select(*groups).distinct()
    return keys.join(wide, groups, "left").select(*groups, *[F.col(n) for n in percents])
