"""Generated tables: gap-free ids, the synthetic purchases table and the sample customers.

Generation is one narrow stage: ``spark.range`` produces ids on executors and
every column is a seeded hash of the id, so no shuffle, no Python worker and no
dependence on the number of partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import date_offset, format_date, seeded_int

# The sample source's customers table: three literal rows (id, name, city).
SAMPLE_CUSTOMERS = [
    (1, "Alice", "Berlin"),
    (2, "Bob", "Lisbon"),
    (3, "Carol", "Taipei"),
]
CUSTOMERS_SCHEMA = "id bigint, name string, city string"


def sequence_ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Ids ``1..n`` exactly once each, split over partitions without any global ordering."""
    if n < 0:
        raise ValueError("n must not be negative")
    return spark.range(1, n + 1, 1, partitions).select(F.col("id").cast("bigint").alias("id"))


def gen_purchases(
    spark: SparkSession,
    n: int = 10,
    seed: int = 42,
    customers: tuple[int, int] = (1, 10),
    inventory: tuple[int, int] = (1, 6),
    quantity: tuple[int, int] = (1, 5),
    start: dt.date = dt.date(2018, 10, 1),
    days: int = 14,
    partitions: int | None = None,
) -> DataFrame:
    """Synthetic purchases: ``id`` 1..n, uniform ids, quantity and a day as text.

    Each column is drawn independently from (seed, column name, id), so the
    same n and seed give the same rows on any number of machines, and another
    seed gives other rows. Defaults give the sample source's ten purchases: customer
    1..10, inventory 1..6, quantity 1..5 and a day in the 14 days from
    2018-10-01, written ``yyyy-MM-dd``.
    """
    ids = sequence_ids(spark, n, partitions)
    offset = seeded_int(seed, "date", "id", 0, days - 1)
    return ids.select(
        "id",
        seeded_int(seed, "customer_id", "id", *customers).alias("customer_id"),
        seeded_int(seed, "inventory_id", "id", *inventory).alias("inventory_id"),
        seeded_int(seed, "quantity", "id", *quantity).alias("quantity"),
        format_date(date_offset(F.lit(start), offset)).alias("date"),
    )


def inline_customers(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """A small literal dimension table; defaults to the sample source's three customers."""
    return spark.createDataFrame(SAMPLE_CUSTOMERS if rows is None else rows, CUSTOMERS_SCHEMA)


def sample_source(spark: SparkSession, n: int = 10, seed: int = 42) -> list:
    """The sample source: generated purchases and the literal customers, each keyed by ``id``.

    Returned as load resources, so ``Run.load(sample_source(spark))`` loads both.
    """
    from quayside.plans.run import Resource

    return [
        Resource("purchases", lambda: gen_purchases(spark, n, seed), ["id"]),
        Resource("customers", lambda: inline_customers(spark), ["id"]),
    ]
