"""Reports and checks on the purchases fact table and its customers dimension.

Skew: one customer may hold a large share of all purchases. Every report
here therefore aggregates purchases by customer (map-side partial
aggregation collapses the hot customer inside each task) before anything is
joined, and the only row-level join (``enrich``) relies on AQE's skew-join
split of the hot partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import day_text_failure, iso_day, normal_text, seeded_unit

PURCHASE_COLUMNS = ["id", "customer_id", "inventory_id", "quantity", "date"]


def with_day(purchases: DataFrame) -> DataFrame:
    """Add ``day``: the purchase date when its text is exactly a valid ``yyyy-MM-dd`` day."""
    return purchases.withColumn("day", iso_day("date"))


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Purchases and units per valid purchase day, every stored row counted."""
    return (
        with_day(purchases)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"))
    )


def customer_summary(purchases: DataFrame) -> DataFrame:
    """Per buyer: purchases, units, first and last valid purchase day (null when none is valid)."""
    return (
        with_day(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").alias("units"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def units_by_customer(purchases: DataFrame) -> DataFrame:
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("units"))
    )


def top_customers_by_units(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers with most units (ties by smaller id), ranked 1..n.

    ``orderBy().limit()`` is a per-partition top-n, so only n rows per task
    reach the final ranking.
    """
    order = [F.col("units").desc(), F.col("customer_id").asc()]
    top = units_by_customer(purchases).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "units"
    )


def inventory_by_month(purchases: DataFrame) -> DataFrame:
    """Purchases and units per inventory item and calendar month (``yyyy-MM``) of valid days."""
    return (
        with_day(purchases)
        .where(F.col("day").isNotNull())
        .groupBy("inventory_id", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"))
    )


def city_keys(customers: DataFrame) -> DataFrame:
    """Distinct (customer id, city key) pairs; the key is the city's normal form, nulls left out."""
    return (
        customers.where(F.col("city").isNotNull())
        .select(F.col("id"), normal_text("city").alias("city_key"))
        .distinct()
    )


def purchases_by_city(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases and units per unified city spelling.

    Each purchase counts once toward every distinct city key of the customer
    rows with its customer id; purchases with no key count toward null.
    Purchases are first reduced to one row per customer, so the join and the
    hot customer cost no more than the customers table.
    """
    per_customer = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units")
    )
    keyed = per_customer.join(city_keys(customers), per_customer["customer_id"] == F.col("id"), "left")
    return keyed.groupBy("city_key").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), F.sum("units").cast("bigint").alias("units")
    )


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """Raw city spellings grouped by normal form, with the customer rows behind each form."""
    return (
        customers.where(F.col("city").isNotNull())
        .groupBy(normal_text("city").alias("city_key"))
        .agg(F.array_sort(F.collect_set("city")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
    )


def enrich(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase with the name and city of each customer row of its id (left outer join)."""
    c = customers.select(F.col("id").alias("_cid"), "name", "city")
    joined = purchases.join(c, purchases["customer_id"] == c["_cid"], "left")
    return joined.select(*PURCHASE_COLUMNS, "name", "city")


def orphans(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase rows whose non-null customer id names no customer (anti join)."""
    known = customers.select(F.col("id").alias("_cid"))
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .join(known, F.col("customer_id") == F.col("_cid"), "left_anti")
        .select("id", "customer_id")
    )


def date_text_failures(purchases: DataFrame) -> DataFrame:
    """Purchase rows whose date is not a strict ISO day, with the kind of failure."""
    return (
        purchases.select("id", "date", day_text_failure("date").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def sample(df: DataFrame, fraction: float, seed: int, *row_identity: str) -> DataFrame:
    """Keep each row with probability ``fraction``, independently and repeatably.

    The draw is a seeded hash of columns that identify the stored row (for a
    Parquet table: its file name and row index), so the same input, seed and
    fraction give the same sample on any cluster, and repeated rows are drawn
    separately. Without identity columns Spark's Bernoulli sampler is used,
    which repeats only for the same partitioning.
    """
    if not row_identity:
        return df.sample(False, fraction, seed)
    kept = df.where(seeded_unit(seed, *row_identity) < F.lit(fraction))
    return kept.drop(*row_identity)


def validation_reasons(purchases: DataFrame) -> DataFrame:
    """Add ``reasons``: the declared rules a purchase breaks (empty when valid) and ``day``."""
    q = F.col("quantity")
    inv = F.col("inventory_id")
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("customer_id")),
        F.when(inv.isNull() | (inv < 1) | (inv > 6), F.lit("inventory_id")),
        F.when(q.isNull() | (q < 1) | (q > 5), F.lit("quantity")),
        F.when(iso_day("date").isNull(), F.lit("date")),
    ))
    return purchases.withColumn("reasons", reasons).withColumn("day", iso_day("date"))


def approx_buyers_per_day(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per valid purchase day.

    A HyperLogLog sketch of 2^lg_k buckets per day (about 0.8% relative
    error, exact-looking for small days), merged map-side, so memory per
    group stays fixed however many purchases a day has.
    """
    return (
        with_day(purchases)
        .where(F.col("day").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("buyers"))
    )


def heavy_buyers(purchases: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Buyers holding at least ``share`` of all purchases with a buyer, in bounded memory.

    Pass one finds candidates with Spark's frequent-items sketch (a
    Misra-Gries summary per partition, merged; it never misses an item above
    ``support``). Pass two counts only those few candidates exactly. Neither
    pass holds more than ``1/support`` counters, however many buyers exist.
    """
    buyers = purchases.where(F.col("customer_id").isNotNull()).select("customer_id")
    total = buyers.count()
    if total == 0:
        return buyers.select("customer_id", F.lit(0).cast("bigint").alias("purchases")).limit(0)
    candidates = buyers.freqItems(["customer_id"], support).first()[0] or []
    counts = (
        buyers.where(F.col("customer_id").isin(list(candidates)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    threshold = math.ceil(share * total - 1e-9)
    return counts.where(F.col("purchases") >= F.lit(threshold))
