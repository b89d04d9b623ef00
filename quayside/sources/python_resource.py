"""User-written Python generators as tables, run once per partition on executors.

A resource generator is a function ``gen(partition, partitions, **params)``
that yields records (dicts or tuples) or batches of them (lists). It becomes
a Spark Python data source whose ``partitions()`` are ``0..p-1`` and whose
``read()`` calls the generator for one partition. The generator is pickled
by value with the data source, so executors need no copy of the user's module.

A generator may be expensive or not repeatable, and Spark may run it again for
a retried task or a second read. ``stage_resource`` therefore writes its
output once to Parquet and hands out a DataFrame over the stored files.
``stage_dicts`` does the same for plain dicts without a declared schema: it stores
them as JSON lines and takes the types from all of them.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from quayside.functions.json_types import json_types, typed_rows
from quayside.session import work_dir

Generator = Callable[..., Iterable[Any]]


def _records(out: Iterable[Any], names: list[str]) -> Iterator[tuple]:
    for item in out:
        batch = item if isinstance(item, list) else [item]
        for rec in batch:
            if isinstance(rec, dict):
                yield tuple(rec.get(n) for n in names)
            else:
                yield tuple(rec)


class _GeneratorReader(DataSourceReader):
    def __init__(self, gen: Generator, partitions: int, params: dict, names: list[str]):
        self.gen = gen
        self.count = partitions
        self.params = params
        self.names = names

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(self.count)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from _records(self.gen(partition.value, self.count, **self.params), self.names)


def _json_value(value: Any) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


class _JsonReader(_GeneratorReader):
    """Each batch of dicts as one Arrow batch of JSON texts."""

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        text = json.JSONEncoder(default=_json_value, allow_nan=False).encode
        for item in self.gen(partition.value, self.count, **self.params):
            lines = [text(r) for r in (item if isinstance(item, list) else [item])]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=self.names)


def ship_by_value(*objects: Any) -> None:
    """Pickle the modules defining ``objects`` by value, so executors need not import them."""
    for obj in objects:
        module = sys.modules.get(getattr(obj, "__module__", "") or "")
        if module is not None and module.__name__ not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def generator_source(gen: Generator, schema: StructType | str, partitions: int, params: dict | None = None,
                     reader_type: type[_GeneratorReader] = _GeneratorReader):
    """A ``DataSource`` class that runs ``gen`` once for each of ``partitions`` partitions."""
    params = dict(params or {})
    ship_by_value(gen, _GeneratorReader)

    class GeneratorSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "quayside_generator"

        def schema(self):
            return schema

        # Spark passes the resolved schema by keyword, so the name must be ``schema``.
        def reader(self, schema: StructType) -> DataSourceReader:
            return reader_type(gen, partitions, params, [f.name for f in schema.fields])

    return GeneratorSource


def read_resource(
    spark: SparkSession,
    gen: Generator,
    schema: StructType | str,
    partitions: int,
    params: dict | None = None,
    reader_type: type[_GeneratorReader] = _GeneratorReader,
) -> DataFrame:
    """A lazy DataFrame over the generator; every action runs the generator again."""
    source = generator_source(gen, schema, partitions, params, reader_type)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).schema(schema).load()


def stage_resource(
    spark: SparkSession,
    gen: Generator,
    schema: StructType | str,
    partitions: int,
    params: dict | None = None,
    path: str | None = None,
) -> DataFrame:
    """Run the generator once per partition, store its records as Parquet and read them back.

    The write's commit protocol keeps exactly one successful attempt of each
    partition, so a retried task never adds its records twice, and later reads
    come from the stored files instead of calling the generator again.
    """
    target = path or work_dir(spark, "resource")
    read_resource(spark, gen, schema, partitions, params).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target) if not isinstance(schema, str) else spark.read.parquet(target)


def stage_dicts(spark: SparkSession, gen: Generator, partitions: int, params: dict | None = None, path: str | None = None) -> DataFrame:
    """Run a generator of dicts once per partition, store its records as JSON lines and read them as a typed table.

    Types come from all records, however few hold a field; a field that a record lacks is
    null. Columns are sorted by name. Dates and times become ISO text, other objects
    their text. NaN and infinity have no JSON form and fail the write.
    """
    target = path or work_dir(spark, "generated")
    read_resource(spark, gen, "value string", partitions, params, _JsonReader).write.mode("errorifexists").text(target)
    lines = spark.read.text(target).withColumn("source", F.lit("generator"))
    return typed_rows(lines, "value", json_types(lines, "value", "source").get("generator", StructType()))
