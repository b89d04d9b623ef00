"""The customer change feed: current state, state as of an instant, history, ties and merges.

A change is ``(change_id, customer_id, op, name, city, changed_at,
received_at)`` with ``op`` 'upsert' or 'delete'. Replays repeat a whole row, so
a change counts once per ``change_id``. Order is by ``changed_at`` then
``change_id``; arrival order never matters.

Skew: one customer may carry a large share of all changes. "Latest change per
customer" is therefore a ``max`` over a struct ordered by (changed_at,
change_id), which aggregates partially inside each task and is unaffected by
replays. The validity history needs each change's successor; it is computed
per (customer, hour) so a hot customer is spread over many tasks, and the
successor across an hour edge comes from a small per-hour summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import iso_day, ntz_literal

CHANGE_COLUMNS = ["change_id", "customer_id", "op", "name", "city", "changed_at", "received_at"]


def _order_struct(*extra: str):
    return F.struct(F.col("changed_at"), F.col("change_id"), *[F.col(c) for c in extra])


def latest_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Per customer, the winning change: latest ``changed_at``, ties by larger ``change_id``.

    With ``as_of``, only changes with ``changed_at`` at or before it count,
    whenever they arrived. Columns: customer_id, change_id, op, name, city, changed_at.
    """
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= ntz_literal(as_of))
    won = changes.groupBy("customer_id").agg(F.max(_order_struct("op", "name", "city")).alias("_w"))
    return won.select(
        "customer_id",
        F.col("_w.change_id").alias("change_id"),
        F.col("_w.op").alias("op"),
        F.col("_w.name").alias("name"),
        F.col("_w.city").alias("city"),
        F.col("_w.changed_at").alias("changed_at"),
    )


def customers_as_of(changes: DataFrame, as_of) -> DataFrame:
    """Customers present at ``as_of``: their last change by then is an upsert."""
    return latest_changes(changes, as_of).where(F.col("op") == "upsert").select(
        "customer_id", "name", "city", "change_id"
    )


def tie_conflicts(changes: DataFrame) -> DataFrame:
    """(customer, instant) pairs shared by two or more distinct changes, with their ids sorted."""
    return (
        changes.groupBy("customer_id", "changed_at")
        .agg(F.array_sort(F.collect_set("change_id")).alias("change_ids"))
        .where(F.size("change_ids") >= 2)
    )


def history_versions(changes: DataFrame) -> DataFrame:
    """Validity history: one version per upsert, valid until the customer's next change.

    ``valid_to`` is the ``changed_at`` of the next change (upsert or delete) of
    the same customer in (changed_at, change_id) order, or null for the last.
    Tied changes give a version whose ``valid_to`` equals its ``valid_from``.

    Plan: one shuffle hash-partitions the feed by (customer, hour of
    changed_at), so a hot customer is spread over as many tasks as it has
    active hours. Inside each (customer, hour), one sort serves two windows:
    ``lag`` drops replays (identical rows sort next to each other) and
    ``lead`` finds the successor. The successor of an hour's last change is
    the first change of the customer's next active hour; those come from a
    per-(customer, hour) minimum, aggregated map-side from the raw feed, and
    a window over hours, which holds one row per customer and active hour.
    """
    # hour bucket as zone-free text that sorts in time order
    hour = F.date_format("changed_at", "yyyy-MM-dd HH")
    in_hour = Window.partitionBy("customer_id", "_hour").orderBy("changed_at", "change_id")
    once = (
        changes.select("change_id", "customer_id", "op", "name", "city", "changed_at", hour.alias("_hour"))
        .repartition("customer_id", "_hour")
        .withColumn("_prev", F.lag("change_id").over(in_hour))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("change_id")))
    )
    with_next = once.withColumn("_next", F.lead("changed_at").over(in_hour)).where(F.col("op") == "upsert")
    firsts = changes.groupBy("customer_id", hour.alias("_hour")).agg(F.min("changed_at").alias("_first"))
    by_hour = Window.partitionBy("customer_id").orderBy("_hour")
    next_hour = firsts.select("customer_id", "_hour", F.lead("_first").over(by_hour).alias("_next_hour"))
    return with_next.join(next_hour, ["customer_id", "_hour"]).select(
        "customer_id",
        "change_id",
        "name",
        "city",
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_hour")).alias("valid_to"),
    )


def upsert(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the customers table by key.

    The winning change per customer decides: a delete removes the customer,
    an upsert sets name and city as given (nulls included) and inserts
    customers the table lacked. Untouched customers keep one whole base row
    (the smallest when their rows differ). ``last_change_id`` is the winning
    change, null when none touched the customer. Both sides hold one row per
    id before the join, so no key is skewed.
    """
    base = customers.groupBy("id").agg(F.min(F.struct("name", "city")).alias("_b"))
    won = latest_changes(changes).select(
        F.col("customer_id").alias("id"),
        F.col("change_id").alias("last_change_id"),
        "op",
        F.col("name").alias("_wname"),
        F.col("city").alias("_wcity"),
    )
    merged = base.join(won, "id", "full_outer").where(F.col("op").isNull() | (F.col("op") == "upsert"))
    return merged.select(
        "id",
        F.when(F.col("op").isNull(), F.col("_b.name")).otherwise(F.col("_wname")).alias("name"),
        F.when(F.col("op").isNull(), F.col("_b.city")).otherwise(F.col("_wcity")).alias("city"),
        "last_change_id",
    )


def arrival_delay(changes: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per calendar day of ``changed_at``: changes, changes arriving late, and the longest delay.

    Delay is ``received_at - changed_at`` in seconds; a change is late when it
    arrives more than ``late_after_s`` seconds after it happened. Each change
    counts once. This is the figure to size a stream's watermark by.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")).cast("double") / 1_000_000.0
    once = changes.dropDuplicates(["change_id"]).select(F.col("changed_at").cast("date").alias("day"), delay.alias("_d"))
    return once.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_d") > late_after_s, 1)).alias("late"),
        F.max("_d").alias("max_delay_s"),
    )


def with_past_values(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases with name and city of their customer as of the end of the purchase day, and the change that set them.

    All three are null if the last change by then is a delete, if there is none,
    or if the purchase has no valid day or no customer.

    Plan: both sides shrink to one row per (customer, day) before they meet, map-side first.
    A window then carries the last change forward over a customer's days, and the
    purchases are joined by customer and day. A hot customer's purchases are thus spread
    over its days, and no join compares ranges.
    """
    bought = purchases.withColumn("_day", iso_day("date"))
    change = F.struct("changed_at", "change_id", "op", "name", "city")
    wanted = bought.where(F.col("customer_id").isNotNull() & F.col("_day").isNotNull()).select("customer_id", "_day").distinct()
    changed = changes.groupBy("customer_id", F.col("changed_at").cast("date").alias("_day")).agg(F.max(change).alias("_w"))
    days = wanted.unionByName(changed, allowMissingColumns=True).groupBy("customer_id", "_day").agg(F.max("_w").alias("_w"))
    so_far = Window.partitionBy("customer_id").orderBy("_day")
    known = days.select("customer_id", "_day", F.last("_w", ignorenulls=True).over(so_far).alias("_w")).where(F.col("_w.op") == "upsert")
    return bought.join(known, ["customer_id", "_day"], "left").select(
        *purchases.columns, F.col("_w.name").alias("name"), F.col("_w.city").alias("city"), F.col("_w.change_id").alias("change_id"))
