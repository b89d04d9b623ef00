"""Load, publish and verify jobs over a folder of input tables.

Each job starts a fresh run (its own namespace and folder under the shared
folder), does its loading and publishing through ``Run`` and returns what it
reads back, so results show what storage and the catalog really hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import iso_day
from quayside.operators.checks import compare_fingerprints, key_violations, split_by_key
from quayside.operators.clustering import clustered, read_shares
from quayside.operators.preview import preview_lines
from quayside.operators.purchases import PURCHASE_COLUMNS, validation_reasons
from quayside.plans.run import Resource, Run
from quayside.session import work_dir
from quayside.sources.python_resource import Generator, stage_dicts
from quayside.sources.tables import read_table

# Tables of the sample source and their declared primary keys.
DECLARED_KEYS = {"purchases": ["id"], "customers": ["id"], "customer_updates": ["change_id"],
                 "lineitem": ["l_orderkey", "l_linenumber"]}

# Default statement for querying a run: rows and units per inventory item, table passed as an identifier.
INVENTORY_TOTALS_SQL = (
    "SELECT inventory_id, count(*) AS purchases, sum(quantity) AS units "
    "FROM IDENTIFIER(:table) GROUP BY inventory_id"
)


def _resource(spark: SparkSession, folder: str, name: str) -> Resource:
    return Resource(name, lambda: read_table(spark, folder, name), DECLARED_KEYS.get(name))


def load_tables(spark: SparkSession, folder: str, names: list[str], publish: list[str] | None = None) -> Run:
    """Start a run, load the named input tables unchanged, then publish ``publish`` in order."""
    run = Run.start(spark)
    run.load(_resource(spark, folder, n) for n in names)
    if publish:
        run.publish(publish)
        run.emit_manifest(publish)
    return run


# ---------------------------------------------------------------- minimal slice

def publish_orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``orders`` into a fresh run, publish it, and preview it through the run: ten rows by key."""
    run = Run.start(spark)
    run.load([Resource("orders", lambda: read_table(spark, folder, "orders"), ["o_orderkey"])])
    run.publish(["orders"])
    run.emit_manifest(["orders"])
    return run.sql("SELECT * FROM IDENTIFIER(:t) ORDER BY o_orderkey LIMIT 10", {"t": "orders"})


# ---------------------------------------------------------------- run lifecycle

def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load purchases, customers and customer_updates, publish the first two, report each table."""
    run = load_tables(spark, folder, ["purchases", "customers", "customer_updates"], ["purchases", "customers"])
    return run.load_report()


def load_source(spark: SparkSession, folder: str) -> DataFrame:
    """Store each resource of the source as its own table and count it back from storage."""
    names = ["purchases", "customers", "customer_updates"]
    run = Run.start(spark)
    run.load(_resource(spark, folder, n) for n in names)
    parts = [run.read_table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table_back(spark: SparkSession, folder: str) -> DataFrame:
    """Load customer_updates into a run and read it back by name, without publishing it."""
    run = Run.start(spark)
    run.load([_resource(spark, folder, "customer_updates")])
    return run.read_table("customer_updates")


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write resource_records as Parquet to a new path and read it back.

    The write refuses a path that already holds data (``errorifexists``).
    """
    path = work_dir(spark, "write")
    read_table(spark, folder, "resource_records").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def register_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Store customers as Parquet, register the path in a run namespace with a label, read it by name."""
    run = Run.start(spark)
    path = work_dir(spark, "stored")
    read_table(spark, folder, "customers").write.mode("errorifexists").parquet(path)
    run.register("customers", path=path, label=run.label("customers"), key=["id"])
    return run.table("customers")


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load three tables, publish customers then purchases, list what the catalog shows as published."""
    run = load_tables(spark, folder, ["purchases", "customers", "customer_updates"], ["customers", "purchases"])
    parts = []
    for t in run.spark.catalog.listTables(run.namespace):
        parts.append(
            run.table(t.name).agg(
                F.lit(t.name).alias("table_name"),
                F.lit(run.publish_order(t.name)).cast("int").alias("publish_order"),
                F.lit(t.description).alias("label"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def query_run(spark: SparkSession, folder: str, sql: str = INVENTORY_TOTALS_SQL,
              args: dict | None = None) -> DataFrame:
    """Publish purchases in a fresh run and run SQL where table names resolve inside that run only."""
    run = load_tables(spark, folder, ["purchases"], ["purchases"])
    return run.sql(sql, args if args is not None else {"table": "purchases"})


def load_publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load purchases and customers unchanged, publish both, report what reads back."""
    names = ["purchases", "customers"]
    run = load_tables(spark, folder, names, names)
    parts = []
    for n in names:
        t = run.table(n)
        parts.append(
            t.agg(
                F.lit(n).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(t.columns)).cast("int").alias("column_count"),
                F.lit(run.is_published(n)).alias("published"),
            )
        )
    return parts[0].unionByName(parts[1])


def verify_published_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish purchases and customers, then prove each published table equals its source.

    Each side reduces to a row count and two order-free checksum sums; no
    row is shuffled or joined.
    """
    names = ["purchases", "customers"]
    run = load_tables(spark, folder, names, names)
    parts = []
    for n in names:
        cmp = compare_fingerprints(read_table(spark, folder, n), run.table(n))
        parts.append(cmp.select(
            F.lit(n).alias("table_name"), "source_rows", F.col("copy_rows").alias("published_rows"), "match"
        ))
    return parts[0].unionByName(parts[1])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Publish purchases and customers with their declared key recorded, then list key violations.

    The key is read back from the catalog's table properties; no row is dropped.
    """
    names = ["purchases", "customers"]
    run = load_tables(spark, folder, names, names)
    parts = [key_violations(run.table(n), n, run.key_of(n)) for n in names]
    return parts[0].unionByName(parts[1])


def run_preview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish purchases and customers, then print each manifest table's header and first rows."""
    run = load_tables(spark, folder, ["purchases", "customers"], ["purchases", "customers"])
    names = run.manifest()["tables"]
    return preview_lines(spark, {n: run.table(n) for n in names}, names, key="id")


def load_generators(spark: SparkSession, generators: dict[str, Generator], partitions: int, params: dict | None = None,
                    keys: dict[str, list[str]] = DECLARED_KEYS) -> Run:
    """Load a source of Python generators of dicts, a table for each by name, and publish them in order in a fresh run.

    Types are inferred. All generators have finished before the first table is
    published, so one that fails leaves nothing published.
    """
    run = Run.start(spark)
    run.load(Resource(name, stage_dicts(spark, gen, partitions, params), keys.get(name)) for name, gen in generators.items())
    run.publish(generators)
    run.emit_manifest(list(generators))
    return run


# ---------------------------------------------------------------- typed publish with quarantine

def validate_quarantine(run: Run, purchases: DataFrame) -> dict[str, int]:
    """Publish valid purchases typed (``date`` as a date) and quarantine the rest with reasons.

    Two writes of the same projection, run as concurrent jobs; counts come
    from observations on those writes. Returns the valid and quarantined row
    counts.
    """
    checked = validation_reasons(purchases)
    valid = checked.where(F.size("reasons") == 0).select(
        "id", "customer_id", "inventory_id", "quantity", F.col("day").alias("date")
    )
    bad = checked.where(F.size("reasons") > 0).select(*PURCHASE_COLUMNS, "reasons")
    loaded = run.load([Resource("purchases", valid, ["id"]), Resource("purchases_quarantine", bad)])
    run.publish(["purchases", "purchases_quarantine"])
    return {"valid": loaded["purchases"].rows, "quarantined": loaded["purchases_quarantine"].rows}


def validate_quarantine_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases, typed, as read back from the published table."""
    run = Run.start(spark)
    validate_quarantine(run, read_table(spark, folder, "purchases"))
    return run.table("purchases")


def publish_sound_keys(run: Run, name: str, rows: DataFrame, key: list[str]) -> dict[str, int]:
    """Publish the rows whose key is sound, once each, and all others as ``<name>_quarantine`` with a reason.

    Returns, and stores in the manifest, how many rows were published, were
    equal repeats of published ones, or went to quarantine.
    """
    sound, others = split_by_key(rows, key)
    tables = [name, f"{name}_quarantine"]
    loaded = run.load([Resource(tables[0], sound, key), Resource(tables[1], others)])
    published, quarantined = (loaded[t].rows for t in tables)
    counts = {"published": published, "repeated": rows.count() - published - quarantined, "quarantined": quarantined}
    run.publish(tables)
    run.emit_manifest(tables, rows=counts)
    return counts


def publish_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a sound key of order and line number, as read back from the published table."""
    run = Run.start(spark)
    publish_sound_keys(run, "lineitem", read_table(spark, folder, "lineitem"), DECLARED_KEYS["lineitem"])
    return run.table("lineitem")


# ---------------------------------------------------------------- incremental append

def incremental_load(run: Run, name: str, source: DataFrame, default_cursor: str) -> tuple[str, str]:
    """Append to a published table the rows whose day is after the stored cursor; advance the cursor.

    A row's day is its ``date`` text when that is exactly a valid ``yyyy-MM-dd``
    day; other rows are never loaded. The pushed-down text comparison ``date >
    cursor`` lets Parquet skip row groups of old days; ``iso_day`` then keeps
    exact days.

    Restart safety: each append writes to a folder of its own. One catalog
    statement then makes it part of the table and stores the new cursor. A
    load stopped anywhere before leaves the table and its cursor as they were,
    so the restart appends the same rows once.

    Returns (cursor before, cursor after).
    """
    path = f"{run.folder}/incremental/{name}"
    cursor, parts = run.appended_parts(name) or (default_cursor, [])
    day = iso_day("date")
    new_rows = source.where((F.col("date") > F.lit(cursor)) & (day > F.lit(cursor).cast("date")))
    part, obs = uuid.uuid4().hex[:12], Observation()
    new_rows.observe(obs, F.max(day).alias("last")).write.mode("errorifexists").parquet(f"{path}/{part}")
    last = obs.get.get("last")
    if last is None and parts:
        return cursor, cursor
    new_cursor = last.isoformat() if last is not None else cursor
    run.set_parts(name, path, [*parts, part], new_cursor, DECLARED_KEYS.get(name, []))
    return cursor, new_cursor


def incremental_purchases_load(spark: SparkSession, folder: str, cursor: str = "2019-06-30") -> DataFrame:
    """Publish the purchases up to the cursor day, then append the later ones; return the appended rows."""
    run, source, day = Run.start(spark), read_table(spark, folder, "purchases"), iso_day("date")
    incremental_load(run, "purchases", source.where(day <= F.lit(cursor).cast("date")), "0000-01-01")
    before, _ = incremental_load(run, "purchases", source, cursor)
    return run.table("purchases").where((F.col("date") > F.lit(before)) & (day > F.lit(before).cast("date")))


def publish_clustered_lines(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("l_partkey", "l_shipdate")) -> DataFrame:
    """Publish order lines laid out for lookups by part and by ship date, and report how much of the table one reads."""
    run = Run.start(spark)
    lines = clustered(read_table(spark, folder, "lineitem"), list(columns))
    stored = run.write("lineitem", lines, DECLARED_KEYS["lineitem"])
    run.publish(["lineitem"])
    run.emit_manifest(["lineitem"])
    return read_shares(spark.read.parquet(stored.path), list(columns))
