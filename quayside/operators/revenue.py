"""Purchases valued at the item price that was known on their day.

A price depends on nothing but item and day. So purchases are first added up by item and day, and of the price
records each item's last one of a day is kept. Only these small totals are then put in order
of time, however many purchases an item has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.json import parse_object, variant_kind
from quayside.operators.purchases import with_day

_UTC_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def item_prices(records: DataFrame) -> DataFrame:
    """(inventory_id, updated, record_id, price) of inventory records with a whole id, a price and the UTC instant of the update."""
    fields = records.where(F.col("resource") == "inventory").select("record_id", parse_object("payload").alias("f"))

    def field(name: str, kinds: tuple[str, ...], as_type: str) -> Column:
        value = F.col("f")[name]
        return F.when(variant_kind(value).isin(*kinds), F.try_variant_get(value, "$", as_type))

    updated = field("updated", ("string",), "string")
    instant = F.when(updated.rlike(_UTC_INSTANT), F.rtrim(updated, F.lit("Z")).try_cast("timestamp_ntz"))
    return fields.select(field("id", ("integer",), "bigint").alias("inventory_id"), instant.alias("updated"), "record_id",
                         field("price", ("integer", "fraction"), "double").alias("price")).dropna()


def monthly_revenue(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Per item and month: purchases, those before the item's first known price, and the revenue of the others.

    The price of a day is the last one updated by its end, of equally late ones that of the larger record id. Rows
    without a valid day are left out; repeated rows count each.
    """
    days = with_day(purchases).where(F.col("day").isNotNull()).groupBy("inventory_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    last = prices.groupBy("inventory_id", F.to_date("updated").alias("day")).agg(
        F.max(F.struct("updated", "record_id", "price"))["price"].alias("price"))
    so_far = Window.partitionBy("inventory_id").orderBy("day", F.col("n").isNotNull())  # a day's price comes before its purchases
    priced = days.unionByName(last, allowMissingColumns=True).withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    return priced.where(F.col("n").isNotNull()).groupBy("inventory_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("n").alias("purchases"), F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
        F.sum(F.col("units") * F.col("price")).alias("revenue"))
