"""JSON-lines files loaded as they land in a folder: each file once, into tables that widen.

Files lie in ``<landing>/<table>/<delivery>/``, one JSON object a line. ``load_landed`` takes all
files that have landed since it last ran and may run as often as wanted. A stream over the folder remembers which files
were taken. Each of its steps, called a load here,

1. stores the lines with the name of their file and whether they hold one whole JSON object;
2. finds the types of the new lines and widens those of each table to fit (``quayside.functions.json_types``);
3. adds a part with the new rows to each table. New columns need nothing else, as older parts have
   nulls there. If a column's type changed, a part with all rows so far takes the place of the older parts;
4. enters all of this in the ledger, in one file. Only from here on does the load count.

Then each table is published as a view of its parts, and all lines that hold no JSON object as
``quarantine``. After a stop at any point the next call goes on: a load missing in the ledger is done again
in new folders, and one that it has is not repeated.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.json import is_json_object
from quayside.functions.json_types import json_types, settled, typed_rows, wider
from quayside.plans.run import Run, check_identifier
from quayside.session import session_settings

QUARANTINE = "quarantine"
_LINES = "part string, table_name string, valid boolean, file string, line string"
_LEDGER = "load long, table_name string, part string, replaces boolean, type string"


def _home(run: Run) -> str:
    return f"{run.folder}/landed"


def _ledger(run: Run) -> list[Row]:
    """What each load added, in order; a row for each load and table."""
    try:
        return run.spark.read.schema(_LEDGER).parquet(f"{_home(run)}/ledger").orderBy("load").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _columns(found: T.StructType) -> dict[str, T.DataType]:
    return {f.name: settled(f.dataType) for f in found.fields}


def _take(run: Run, batch: DataFrame, load: int) -> None:
    """Load one step's files, unless the ledger has that step already."""
    spark, home, earlier = run.spark, _home(run), defaultdict(list)
    for entry in _ledger(run):
        if entry["load"] == load:
            return
        earlier[entry["table_name"]].append(entry)
    part = f"{load}-{uuid.uuid4().hex[:12]}"
    batch.withColumn("valid", is_json_object("line")).write.partitionBy("table_name", "valid").parquet(f"{home}/lines/part={part}")

    def lines(parts: list[str]) -> DataFrame:
        return spark.read.schema(_LINES).option("basePath", f"{home}/lines").parquet(*[f"{home}/lines/part={p}" for p in parts])

    new = lines([part])
    new.where("NOT valid").select("table_name", "file", "line").write.parquet(f"{home}/tables/{QUARANTINE}/{part}")
    entries = [(load, QUARANTINE, part, False, None)]
    for table, found in json_types(new.where("valid"), "line", "table_name").items():
        if check_identifier(table, "table name") == QUARANTINE:
            raise ValueError(f"a landed table can't be named {QUARANTINE}")
        known, parts = earlier[table], [part]
        if known:
            before = T.StructType.fromJson(json.loads(known[-1]["type"]))
            found = wider(before, found)
            replaces = not _columns(before).items() <= _columns(found).items()
            if replaces:
                parts = [e["part"] for e in known] + parts
        rows = lines(parts).where(F.col("valid") & (F.col("table_name") == table))
        typed_rows(rows, "line", found).write.parquet(f"{home}/tables/{table}/{part}")
        entries.append((load, table, part, bool(known) and replaces, found.json()))
    spark.createDataFrame(entries, _LEDGER).coalesce(1).write.mode("append").parquet(f"{home}/ledger")


def _publish(run: Run) -> list[str]:
    """Show every table with all parts that the ledger has."""
    tables = defaultdict(list)
    for entry in _ledger(run):
        if entry["replaces"]:
            tables[entry["table_name"]].clear()
        tables[entry["table_name"]].append(entry)
    for table, entries in tables.items():
        kind, cursor = entries[-1]["type"], str(entries[-1]["load"])
        known = run.appended_parts(table)
        if known is None or known[0] != cursor:
            columns = sorted(T.StructType.fromJson(json.loads(kind)).names) if kind else ["table_name", "file", "line"]
            run.set_parts(table, f"{_home(run)}/tables/{table}", [e["part"] for e in entries], cursor, columns=columns)
    return sorted(tables)


def load_landed(run: Run, landing: str, files_per_load: int = 10_000) -> list[str]:
    """Load all files that landed under ``landing`` since the last call and publish the run's tables; returns their names."""
    spark: SparkSession = run.spark
    path = F.split("_metadata.file_path", "/")
    # files are looked up in one task a core; by default each would get a task of its own
    with session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}):
        files = spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_load).text(f"{landing.rstrip('/')}/*/*/*")
        lines = files.select(F.element_at(path, -3).alias("table_name"), F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
        query = (
            lines.writeStream.foreachBatch(lambda batch, load: _take(run, batch, load))
            .option("checkpointLocation", f"{_home(run)}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return _publish(run)


def column_report(run: Run, tables: list[str]) -> DataFrame:
    """Per column of the published tables: its type, the table's rows, and in how many the column is filled."""
    reports = []
    for name in tables:
        table = run.table(name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(f"`{c}`")) for c in table.columns]).alias("filled"))
        types = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in table.schema.fields])
        column = counts.select("rows", F.explode(F.arrays_zip(types.alias("types"), "filled")).alias("c"))
        reports.append(column.select(F.lit(name).alias("table_name"), F.col("c.types.name").alias("column_name"),
                                     F.col("c.types.type").alias("spark_type"), F.col("rows").alias("table_rows"), F.col("c.filled").alias("filled")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
