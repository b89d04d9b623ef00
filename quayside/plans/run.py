"""The run lifecycle: namespace, load (write Parquet), publish (register), query, report.

A run has a 32-hex-digit id (12 digits of epoch milliseconds, 20 random), a
database ``agent_<run_id>`` of its own and a folder under a root on shared
storage. Loading writes each table once, as Parquet, from the executors;
publishing registers the stored folder in the run's database with a label, so
data is never copied a second time. Tables not published stay loaded and can
be read back by name.

What the run knows is kept in the catalog itself: each loaded table's folder,
row count and declared key are database properties, and a published table's
label is its catalog description with its key among the table properties.
"""

from __future__ import annotations

import base64
import json
import re
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.session import runs_root, session_with

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_RUN_ID = re.compile(r"^[A-Za-z0-9_]+$")
_PARTS, _CURSOR = "quayside.parts", "quayside.cursor"
_LOADED = "quayside.loaded."
_MANIFEST = "quayside.manifest"
KEY_PROPERTY = "quayside.primary_key"
ORDER_PROPERTY = "quayside.publish_order"


def new_run_id() -> str:
    """32 lower-case hex digits: 12 of epoch milliseconds, then 20 random ones."""
    return f"{int(time.time() * 1000):012x}{uuid.uuid4().hex[:20]}"


def check_identifier(name: str, what: str = "name") -> str:
    """Return ``name`` if it is a plain SQL identifier, else raise ``ValueError``."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"{what} {name!r} is not a valid identifier (letters, digits, '_', not starting with a digit)")
    return name


@dataclass
class LoadedTable:
    name: str
    path: str
    rows: int
    key: list[str]


@dataclass
class Resource:
    """A named table to load: a DataFrame or a function returning one, with its declared key."""
    name: str
    data: DataFrame | Callable[[], DataFrame]
    key: list[str] | None = None

    def frame(self) -> DataFrame:
        return self.data() if callable(self.data) else self.data


class Run:
    """One load run. Create with ``Run.start`` (fresh) or ``Run.attach`` (resume)."""

    def __init__(self, spark: SparkSession, run_id: str, root: str):
        self.spark = spark
        if not isinstance(run_id, str) or not _RUN_ID.match(run_id):
            raise ValueError(f"run id {run_id!r} may hold only letters, digits and '_'")
        self.run_id = run_id
        self.namespace = f"agent_{run_id}"
        self.folder = f"{root.rstrip('/')}/{self.namespace}"

    # ------------------------------------------------------------ lifecycle

    @classmethod
    def start(cls, spark: SparkSession, root: str | None = None, run_id: str | None = None) -> Run:
        """Create a run with its own empty namespace; fails if that namespace exists."""
        run = cls(spark, run_id or new_run_id(), root or runs_root(spark))
        check_identifier(run.namespace, "namespace")
        location = f"{run.folder}/catalog".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE `{run.namespace}` LOCATION '{location}'")
        return run

    @classmethod
    def attach(cls, spark: SparkSession, namespace: str, root: str | None = None) -> Run:
        """Re-open the run of an existing namespace, e.g. to resume it after a stop."""
        check_identifier(namespace, "namespace")
        if not namespace.startswith("agent_"):
            raise ValueError(f"{namespace!r} is not a run namespace")
        if not spark.catalog.databaseExists(namespace):
            raise ValueError(f"namespace {namespace!r} does not exist")
        return cls(spark, namespace[len("agent_"):], root or runs_root(spark))

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{check_identifier(name, 'table name')}`"

    def label(self, name: str) -> str:
        return f"{self.namespace}_{name}"

    # ------------------------------------------------------------ properties

    def properties(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.namespace}`").collect()
        props = next((r[1] for r in rows if r[0] == "Properties"), "") or ""
        # shown as ((k,v), (k,v)); our values are base64 text, free of commas and parentheses
        pairs = re.findall(r"\((quayside\.[^,()]+),([A-Za-z0-9+/=]*)\)", props)
        return {k: base64.b64decode(v).decode("utf-8") for k, v in pairs}

    def set_property(self, key: str, value: str) -> None:
        encoded = base64.b64encode(value.encode("utf-8")).decode("ascii")
        self.spark.sql(f"ALTER DATABASE `{self.namespace}` SET DBPROPERTIES ('{key}' = '{encoded}')")

    def loaded(self) -> dict[str, LoadedTable]:
        """Tables loaded in this run, by name."""
        out = {}
        for k, v in self.properties().items():
            if k.startswith(_LOADED):
                d = json.loads(v)
                out[k[len(_LOADED):]] = LoadedTable(d["name"], d["path"], d["rows"], d["key"])
        return out

    def published(self) -> list[str]:
        """Names of the tables registered in the run's namespace."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace) if not t.isTemporary)

    def is_published(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    # ------------------------------------------------------------ load

    def _write_files(self, name: str, df: DataFrame) -> tuple[str, int]:
        check_identifier(name, "table name")
        path = f"{self.folder}/tables/{name}/{uuid.uuid4().hex[:12]}"
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return path, int(obs.get["rows"])

    def _record(self, name: str, path: str, rows: int, key: Iterable[str] | None) -> LoadedTable:
        table = LoadedTable(name, path, rows, list(key or []))
        self.set_property(_LOADED + name, json.dumps(table.__dict__))
        return table

    def write(self, name: str, df: DataFrame, key: Iterable[str] | None = None) -> LoadedTable:
        """Write a table of the run as Parquet, once, and record it as loaded.

        Each attempt writes to a folder of its own and the write refuses an
        existing folder, so output of an interrupted attempt is never mixed in.
        Rows are counted by an observation on the same write, without reading
        the data again.
        """
        path, rows = self._write_files(name, df)
        return self._record(name, path, rows, key)

    def load(self, resources: Iterable[Resource], parallel: int = 4) -> dict[str, LoadedTable]:
        """Evaluate every resource once and store each as its own table of the run.

        The writes are submitted as concurrent Spark jobs (up to ``parallel``
        at a time) so small tables do not wait for each other; the catalog is
        updated afterwards, one table at a time. The first failure fails the
        load, nothing is recorded or published, and ``publish`` can only
        follow a load that wrote everything.
        """
        items = [(r, r.frame()) for r in resources]
        if not items:
            return {}
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
            written = list(pool.map(lambda item: self._write_files(item[0].name, item[1]), items))
        return {r.name: self._record(r.name, path, rows, r.key) for (r, _), (path, rows) in zip(items, written)}

    def read_table(self, name: str) -> DataFrame:
        """A loaded table read back whole by its name in the run, published or not."""
        loaded = self.loaded()
        if name not in loaded:
            raise KeyError(f"no table {name!r} loaded in {self.namespace}")
        return self.spark.read.parquet(loaded[name].path)

    def stored_bytes(self, name: str) -> int:
        """Total size of a loaded table's Parquet files (file listing only, contents not read)."""
        path = self.loaded()[name].path
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        return int(files.agg(F.sum("length")).first()[0] or 0)

    # ------------------------------------------------------------ publish

    def register(self, name: str, path: str | None = None, label: str | None = None,
                 key: Iterable[str] | None = None) -> str:
        """Make stored Parquet queryable as ``<namespace>.<name>``, labelled, without copying it."""
        check_identifier(name, "table name")
        if path is None:
            loaded = self.loaded().get(name)
            if loaded is None:
                raise KeyError(f"no table {name!r} loaded in {self.namespace}")
            path, key = loaded.path, (key if key is not None else loaded.key)
        self.spark.catalog.createTable(
            f"{self.namespace}.{name}", path=path, source="parquet", description=label or self.label(name)
        )
        if key:
            self.set_key(name, key)
        return path

    def set_parts(self, name: str, folder: str, parts: list[str], cursor: str, key: Iterable[str] = (),
                  columns: list[str] | None = None) -> None:
        """Publish the Parquet folders ``parts`` of ``folder`` as one table together with its load cursor, in one step.

        With ``columns`` the table has these, and a part that lacks one has nulls there.
        """
        check_identifier(name, "table name")
        properties = {_PARTS: ",".join(parts), _CURSOR: cursor, KEY_PROPERTY: ",".join(check_identifier(k, "key column") for k in key)}
        stated = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        chosen = ", ".join("`" + c.replace("`", "``") + "`" for c in columns) if columns else "*"
        merged = " WITH (mergeSchema = true)" if columns else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT '{self.label(name)}' TBLPROPERTIES ({stated}) "
            f"AS SELECT {chosen} FROM parquet.`{folder}/{{{','.join(parts)}}}`{merged}")

    def appended_parts(self, name: str) -> tuple[str, list[str]] | None:
        """(cursor, folders) of a table published by ``set_parts``, or None."""
        properties = self.table_properties(name) if self.is_published(name) else {}
        return (properties[_CURSOR], properties[_PARTS].split(",")) if _PARTS in properties else None

    def set_key(self, name: str, key: Iterable[str]) -> None:
        """Record a table's declared primary key as a table property (it is not enforced)."""
        value = ",".join(check_identifier(k, "key column") for k in key)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{KEY_PROPERTY}' = '{value}')")

    def table_properties(self, name: str) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def key_of(self, name: str) -> list[str]:
        value = self.table_properties(name).get(KEY_PROPERTY, "")
        return value.split(",") if value else []

    def publish_order(self, name: str) -> int | None:
        value = self.table_properties(name).get(ORDER_PROPERTY)
        return int(value) if value else None

    def publish(self, names: Iterable[str]) -> list[str]:
        """Register the listed loaded tables in list order, each labelled ``agent_<run_id>_<table>``.

        Names already registered are skipped, so publishing is safe to repeat.
        Returns the names registered by this call.
        """
        names = list(dict.fromkeys(names))
        loaded = self.loaded()
        missing = [n for n in names if n not in loaded]
        if missing:
            raise KeyError(f"not loaded in {self.namespace}: {missing}")
        done = []
        for n in names:
            known = self.is_published(n)
            if known and self.publish_order(n) is not None:
                continue
            # a stop right after the registration leaves key and order to be set by the next call
            if not known:
                self.register(n)
                done.append(n)
            elif loaded[n].key:
                self.set_key(n, loaded[n].key)
            order = len(self.published())
            self.spark.sql(f"ALTER TABLE {self.qualified(n)} SET TBLPROPERTIES ('{ORDER_PROPERTY}' = '{order}')")
        return done

    def emit_manifest(self, tables: list[str], **extra) -> str:
        """Store and return the run's manifest, ``{"tables": [...]}`` as one JSON line."""
        text = json.dumps({"tables": list(tables), **extra})
        self.set_property(_MANIFEST, text)
        return text

    def manifest(self) -> dict | None:
        """The stored manifest, or None when the run has not finished publishing."""
        text = self.properties().get(_MANIFEST)
        return json.loads(text) if text else None

    def table(self, name: str) -> DataFrame:
        """A published table, read through its run-scoped name."""
        return self.spark.table(self.qualified(name))

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        """Run SQL where unqualified table names resolve to this run's tables only.

        The statement runs in a new session of the same application whose
        current database is the run's namespace, so the caller's current
        database never changes. It has the caller's SQL settings. Pass table names as ``IDENTIFIER(:name)``
        arguments instead of pasting them into the text.
        """
        session = session_with(self.spark)
        session.catalog.setCurrentDatabase(self.namespace)
        return session.sql(text, args=args or {})

    # ------------------------------------------------------------ report

    def load_report(self) -> DataFrame:
        """Rows and stored Parquet bytes per loaded table, and whether it is published."""
        loaded = self.loaded()
        published = set(self.published())
        rows = [(n, t.rows, self.stored_bytes(n), n in published) for n, t in sorted(loaded.items())]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, bytes bigint, published boolean")


def resume_publish(run: Run, resources: Iterable[Resource], tables: list[str]) -> dict[str, bool]:
    """Finish a stopped run: load and publish, in list order, the listed tables not yet registered.

    Tables already registered are left alone, and so are tables that were
    written whole. Others are written into fresh folders, so partial output of the stopped attempt is never
    read. The manifest is stored once every listed table is published; calling
    this again changes nothing. Returns, per listed table, whether this call
    published it.
    """
    by_name = {r.name: r for r in resources}
    already = {t: run.is_published(t) for t in tables}
    written = run.loaded()
    for t in tables:
        if not already[t] and t not in written:
            r = by_name[t]
            run.write(t, r.frame(), r.key)
    run.publish([t for t in tables if not already[t]])
    if run.manifest() is None:
        run.emit_manifest(tables)
    return {t: not already[t] for t in tables}
