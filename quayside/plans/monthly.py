"""Published tables stored by month, whose months can be replaced one at a time.

The table is partitioned by the month of its ``date`` text. A corrected month is
written to a folder of its own; then a single catalog statement points the month's
partition to it. Readers see the old month or the new one, and no other month's files are
touched. A reload that stops before that statement changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.columns import ColumnOrName, iso_day
from quayside.plans.run import Run

MONTH = "load_month"
NO_MONTH = "none"


def month_of(date: ColumnOrName) -> Column:
    """``yyyy-MM`` of a date text that is exactly a valid ``yyyy-MM-dd`` day, else 'none'."""
    text = F.col(date) if isinstance(date, str) else date
    return F.when(iso_day(text).isNotNull(), F.substring(text, 1, 7)).otherwise(NO_MONTH)


def publish_by_month(run: Run, name: str, rows: DataFrame, key: Iterable[str] = ()) -> None:
    """Store and publish a table by month; its column ``load_month`` lets readers skip months.

    Rows are brought together by month first, in parts of even size, so that a month is
    neither a file from every task nor the work of one.
    """
    by_month = rows.withColumn(MONTH, month_of("date")).hint("rebalance", MONTH)
    path = f"{run.folder}/tables/{name}/{uuid.uuid4().hex[:12]}"
    by_month.write.partitionBy(MONTH).option("path", path).format("parquet").saveAsTable(run.qualified(name))
    run.spark.sql(f"COMMENT ON TABLE {run.qualified(name)} IS '{run.label(name)}'")
    if key:
        run.set_key(name, key)


def reload_month(run: Run, name: str, month: str, delivery: DataFrame) -> int:
    """Put ``delivery`` in place of all rows of ``month`` (yyyy-MM) and return its row count.

    Raises ValueError, and changes nothing, if a row belongs to another month or to none.
    """
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"{month!r} is not a month like 2019-03")
    path = f"{run.folder}/tables/{name}/{month}-{uuid.uuid4().hex[:12]}"
    seen = Observation()
    strange = F.count(F.when(month_of("date") != month, 1))
    delivery.observe(seen, F.count(F.lit(1)).alias("rows"), strange.alias("strange")).write.mode("errorifexists").parquet(path)
    if seen.get["strange"]:
        raise ValueError(f"{seen.get['strange']} rows of the delivery are not of {month}")
    table, partition = f"ALTER TABLE {run.qualified(name)}", f"PARTITION ({MONTH} = '{month}')"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    run.spark.sql(f"{table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
    run.spark.sql(f"{table} {partition} SET LOCATION '{location}'")
    return seen.get["rows"]
