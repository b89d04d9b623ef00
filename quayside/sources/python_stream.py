"""User-written Python generators as streams.

The generator is a function ``gen(after, **params)``. It yields batches, lists of dicts, that are numbered from 1,
and leaves out the first ``after`` of them. Called again with the same number it must yield the
same batches, possibly followed by new ones. Numbers of batches are the stream's offsets.

To learn how far the generator has got, the stream steps through its next batches and
drops them. Each batch is then produced by a task of its own, so that no rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.python_resource import ship_by_value

BATCH = "_batch"
Batches = Callable[..., Iterable[list[dict[str, Any]]]]


class _BatchReader(DataSourceStreamReader):
    """Offsets only ever name batches with rows, so a table that knows its last batch knows the offset."""

    def __init__(self, gen: Batches, params: dict, schema: StructType, taken: int, per_step: int):
        self.gen, self.params, self.schema, self.per_step = gen, params, schema, per_step
        self.first = self.taken = taken

    def initialOffset(self) -> dict:
        return {"taken": self.first}  # Spark may ask for the latest offset before it asks for this one

    def latestOffset(self) -> dict:
        found = 0
        for number, batch in enumerate(self.gen(self.taken, **self.params), self.taken + 1):
            if batch:
                self.taken, found = number, found + 1
            if found == self.per_step:
                break
        return {"taken": self.taken}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.taken = max(self.taken, end["taken"])  # a step repeated after a restart may be ahead
        return [InputPartition(number) for number in range(start["taken"], end["taken"])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        batch = next(iter(self.gen(partition.value, **self.params)))
        if batch:
            rows = [{**row, BATCH: partition.value + 1} for row in batch]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(self.schema))


def generator_stream(spark: SparkSession, gen: Batches, schema: StructType, params: dict | None = None, taken: int = 0,
                     batches_per_step: int = 8) -> DataFrame:
    """A stream of the generator's rows after batch ``taken``, each with the number of its batch as ``_batch``."""
    if BATCH in schema.names:
        raise ValueError(f"a streamed generator can't have a column {BATCH}")
    numbered, params = StructType([*schema.fields]).add(BATCH, "long"), dict(params or {})
    ship_by_value(gen, _BatchReader)

    class GeneratorStream(DataSource):
        @classmethod
        def name(cls) -> str:
            return "quayside_generator_stream"

        def schema(self) -> StructType:
            return numbered

        # Spark passes the resolved schema by keyword, so the name must be ``schema``.
        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _BatchReader(gen, params, schema, taken, batches_per_step)

    spark.dataSource.register(GeneratorStream)
    return spark.readStream.format(GeneratorStream.name()).load()
