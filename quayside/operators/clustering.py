"""Rows laid out so that a lookup by any of several columns reads few files.

Each column's values are cut into ranges of about equally many rows. The bits of the range numbers, taken in turn,
give a place on a curve that keeps rows together which are close in all the columns. Rows are
dealt to files along it, so every file holds a small part of each column's values, and Parquet's statistics let a
filter on any of them skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _curve(df: DataFrame, columns: list[str], bits: int) -> Column:
    """Each row's place on the curve; nulls come first."""
    shares = [k / 2**bits for k in range(1, 2**bits)]
    edges = df.agg(*[F.percentile_approx(c, shares, 100 * 2**bits).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for k, column in enumerate(columns):
        below = sorted(set(edges[column] or []))
        number = F.size(F.filter(F.array(*[F.lit(e) for e in below]), lambda e: e < F.col(column))) if below else F.lit(0)
        number = F.when(F.col(column).isNull(), 0).otherwise(number)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(columns) + k)
    return place


def clustered(df: DataFrame, columns: list[str], files: int = 128, bits: int = 6) -> DataFrame:
    """The same rows, dealt to about ``files`` partitions of like size along the curve over ``columns``.

    However many rows share one place, they are spread over as many files as their number asks for.
    """
    placed = df.withColumn("_place", _curve(df, columns, bits)).withColumn("_spread", F.xxhash64(F.monotonically_increasing_id()))
    return placed.repartitionByRange(files, "_place", "_spread").sortWithinPartitions(*columns).drop("_place", "_spread")


def read_shares(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, the share of a stored table's files that a lookup of one of its values reads, on average.

    Also ``row_count``, the table's rows, and ``blocks``, its files that hold rows. Only the bounds of each file go to the driver.
    """
    file = F.col("_metadata.file_path")
    ordered = {c: F.unix_date(c) if dict(table.dtypes)[c] == "date" else F.col(c) for c in columns}
    bounds = table.groupBy(file.alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *[f(ordered[c]).alias(f"{n}_{c}") for c in columns for n, f in (("least", F.min), ("most", F.max))]).toPandas()
    out = []
    for column in columns:
        least, most = (np.sort(bounds[f"{n}_{column}"].dropna().to_numpy()) for n in ("least", "most"))

        @F.pandas_udf("long")
        def files_read(values: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(least, values, side="right") - np.searchsorted(most, values, side="left"))

        values = table.select(ordered[column].alias("v")).where("v IS NOT NULL").distinct()
        out.append(values.agg(F.lit(column).alias("column_name"), F.lit(int(bounds["rows"].sum())).cast("long").alias("row_count"),
                              F.lit(len(bounds)).cast("long").alias("blocks"), (F.avg(files_read("v")) / len(bounds)).alias("read_share")))
    shares = out[0]
    for one in out[1:]:
        shares = shares.unionByName(one)
    return shares
