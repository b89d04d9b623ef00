"""Previews and rendering: the header plus the first rows of each table, as cells or text lines.

A preview takes the first rows by an ordering with ``orderBy(...).limit(n)``,
which Spark runs as a per-partition top-n (``TakeOrderedAndProject``): no
global sort and no shuffle of the table, whatever its size. Rendering every
row (``render_rows``) is a plain projection and scales with the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import cell_text, render_line


def preview_names(names: list[str]) -> list[str]:
    """Each distinct table name once, sorted."""
    return sorted(set(names))


def _first_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def _numbered(df: DataFrame, order: list) -> DataFrame:
    # the window runs over at most n rows that remain after the limit
    return df.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview_cells(spark: SparkSession, tables: Mapping[str, DataFrame], names: list[str],
                  key: str | None = "id", n: int = 10) -> DataFrame:
    """For each distinct name, in sorted order: row 0 holds the column names, rows 1..k the values.

    Rows are the first ``k = min(n, rows)`` by ``key`` ascending, ties broken
    by the values of all columns in order, nulls first; with ``key=None`` the
    order is by all columns. ``cells`` keeps null as null and renders integers
    in decimal.
    """
    parts = []
    for name in preview_names(names):
        df = tables[name]
        cols = [F.col(f"`{c}`") for c in df.columns]
        order = ([F.col(key).asc_nulls_first()] if key else []) + [c.asc_nulls_first() for c in cols]
        header = spark.createDataFrame([(name, 0, list(df.columns))], "table_name string, row_no int, cells array<string>")
        top = _first_rows(df, order, n).select(F.array(*[cell_text(c) for c in cols]).alias("cells"), *cols)
        body = _numbered(top, order).select(F.lit(name).alias("table_name"), "row_no", "cells")
        parts += [header, body]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_lines(spark: SparkSession, tables: Mapping[str, DataFrame], names: list[str],
                  key: str | None = "id", n: int = 10) -> DataFrame:
    """The printed form of a preview: line 0 the tab-joined header, lines 1..k rendered rows.

    Rows are ordered by ``key`` ascending, ties by the rendered line in binary order.
    """
    parts = []
    for name in preview_names(names):
        df = tables[name]
        cols = [F.col(f"`{c}`") for c in df.columns]
        header = spark.createDataFrame([(name, 0, "\t".join(df.columns))], "table_name string, line_no int, line string")
        rendered = df.select(*([F.col(key).alias("_k")] if key else []), render_line(cols).alias("line"))
        order = ([F.col("_k").asc_nulls_first()] if key else []) + [F.col("line").asc()]
        top = _first_rows(rendered, order, n)
        body = _numbered(top, order).select(
            F.lit(name).alias("table_name"), F.col("row_no").alias("line_no"), "line"
        )
        parts += [header, body]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def render_rows(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Every row as one tab-separated line (null as empty text), next to its id.

    The header line is ``header_line(df)``; it is not part of these rows.
    """
    return df.select(F.col(id_column), render_line([F.col(f"`{c}`") for c in df.columns]).alias("line"))


def header_line(df: DataFrame) -> str:
    return "\t".join(df.columns)
