"""Report and check jobs over a folder of input tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; jobs whose
purpose is a stored table (merged customers, de-duplicated purchases,
validity history) write it into a fresh run and return what reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import date_offset, format_date, iso_day, seeded_int
from quayside.operators import changes as C
from quayside.operators import checks as K
from quayside.operators import identity as I
from quayside.operators import preview as P
from quayside.operators import purchases as U
from quayside.operators import runlog as L
from quayside.operators import revenue as R
from quayside.operators.deliveries import delivery_delay
from quayside.plans.run import Run
from quayside.session import even_session
from quayside.sources.generate import gen_purchases as generate_purchases
from quayside.sources.generate import sequence_ids
from quayside.sources.tables import read_table, read_table_with_position


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- generation and scalar functions

def sequence_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ids 1..n with n the purchases row count, generated without any global ordering."""
    return sequence_ids(spark, _t(spark, folder, "purchases").count())


def gen_purchases(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A synthetic purchases table as large as the real one, repeatable for a seed."""
    return generate_purchases(spark, _t(spark, folder, "purchases").count(), seed)


def seeded_int_per_id(spark: SparkSession, folder: str, lo: int = 1, hi: int = 10, seed: int = 42,
                      name: str = "customer_id") -> DataFrame:
    """A repeatable uniform draw in lo..hi for each distinct purchase id."""
    ids = _t(spark, folder, "purchases").select("id").distinct()
    return ids.select("id", seeded_int(seed, name, "id", lo, hi).alias("value"))


def date_offset_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with a valid day, shifted by ``id mod 14`` days."""
    p = _t(spark, folder, "purchases").select("id", iso_day("date").alias("day")).where(F.col("day").isNotNull())
    k = F.pmod(F.col("id"), F.lit(14)).cast("int")
    return p.select("id", "day", k.alias("k"), date_offset("day", k).alias("shifted"))


def format_change_day(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar day of each change's ``changed_at`` as ``yyyy-MM-dd`` text."""
    return _t(spark, folder, "customer_updates").select("change_id", format_date("changed_at").alias("day"))


def render_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customers row as one tab-separated line next to its id."""
    return P.render_rows(_t(spark, folder, "customers").select("id", "name", "city"))


def preview_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Header and first ten rows by id of each distinct named table, names sorted."""
    names = names or ["purchases", "customers", "purchases"]
    tables = {n: _t(spark, folder, n) for n in set(names)}
    return P.preview_cells(spark, tables, names, key="id")


# ---------------------------------------------------------------- purchases

def daily_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    return U.daily_totals(_t(spark, folder, "purchases"))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return U.customer_summary(_t(spark, folder, "purchases"))


def top_customers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return U.top_customers_by_units(_t(spark, folder, "purchases"))


def inventory_units_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return U.inventory_by_month(_t(spark, folder, "purchases"))


def purchases_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return U.purchases_by_city(_t(spark, folder, "purchases"), _t(spark, folder, "customers"))


def purchases_enriched(spark: SparkSession, folder: str) -> DataFrame:
    even = even_session(spark)
    return U.enrich(_t(even, folder, "purchases"), _t(even, folder, "customers"))


def purchases_with_past_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with the customer's name and city on the purchase day, so later moves don't rewrite old sales."""
    return C.with_past_values(_t(spark, folder, "purchases"), _t(spark, folder, "customer_updates"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per item and month at the prices known on each purchase day, so later prices never change it."""
    return R.monthly_revenue(_t(spark, folder, "purchases"), R.item_prices(_t(spark, folder, "resource_records")))


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return U.orphans(_t(spark, folder, "purchases"), _t(spark, folder, "customers"))


def date_text_failures(spark: SparkSession, folder: str) -> DataFrame:
    return U.date_text_failures(_t(spark, folder, "purchases"))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.exact_duplicate_rows(_t(even_session(spark), folder, "purchases"))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_conflicts(_t(even_session(spark), folder, "purchases"), "id")


def dedupe_purchases_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per purchase id, written as a table of a fresh run and read back."""
    run = Run.start(spark)
    run.write("purchases", K.merge_by_key(_t(spark, folder, "purchases"), "id"), ["id"])
    run.publish(["purchases"])
    return run.table("purchases")


def profile_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return K.profile_table(_t(spark, folder, "purchases"))


def sample_purchases(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About one percent of purchases, the same rows for the same input, seed and fraction."""
    return U.sample(read_table_with_position(spark, folder, "purchases"), fraction, seed, "_file", "_row")


def approx_distinct_buyers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return U.approx_buyers_per_day(_t(spark, folder, "purchases"))


def approx_heavy_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return U.heavy_buyers(_t(spark, folder, "purchases"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = {"purchases": "id", "customers": "id", "customer_updates": "change_id", "resource_records": "record_id"}
    return K.approx_distinct_keys({n: (_t(spark, folder, n), k) for n, k in keys.items()})


# ---------------------------------------------------------------- customers and the change feed

def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return U.city_spelling_variants(_t(spark, folder, "customers"))


def customers_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2019, 4, 1)) -> DataFrame:
    return C.customers_as_of(_t(spark, folder, "customer_updates"), as_of)


def update_tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return C.tie_conflicts(_t(spark, folder, "customer_updates"))


def customer_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The validity history written as a table of a fresh run and read back."""
    run = Run.start(spark)
    run.write("customer_history", C.history_versions(_t(spark, folder, "customer_updates")), ["change_id"])
    run.publish(["customer_history"])
    return run.table("customer_history")


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers merged with the change feed, written as a table of a fresh run and read back."""
    run = Run.start(spark)
    merged = C.upsert(_t(spark, folder, "customers"), _t(spark, folder, "customer_updates"))
    run.write("customers", merged, ["id"])
    run.publish(["customers"])
    return run.table("customers")


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return I.identity_clusters(_t(spark, folder, "customers"), _t(spark, folder, "customer_updates"))


# ---------------------------------------------------------------- run log

def run_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_history(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def partial_publish_runs(spark: SparkSession, folder: str) -> DataFrame:
    return L.partial_publish_runs(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def manifest_upload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return L.manifest_mismatches(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def latest_dataset_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_dataset_per_table(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def storage_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return L.storage_per_day(_t(spark, folder, "dataset_uploads"))


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_duration_stats(_t(spark, folder, "runs"))


def stale_namespaces(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2019, 10, 1),
                     age_days: int = 90) -> DataFrame:
    return L.stale_namespaces(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"), as_of, age_days)


def approx_upload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.upload_size_quantiles(_t(spark, folder, "dataset_uploads"))


def publish_latency_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return L.publish_latency(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def runs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return L.runs_per_day(_t(spark, folder, "runs"))


def label_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_mismatches(_t(spark, folder, "runs"), _t(spark, folder, "dataset_uploads"))


def change_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    return C.arrival_delay(_t(spark, folder, "customer_updates"))


def record_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_delay(_t(spark, folder, "resource_records"), _t(spark, folder, "record_deliveries"))
