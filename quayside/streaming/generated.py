"""Python generators that continue into a published table, each batch taken once.

A step of the stream stores its rows as a part of the table. One catalog statement then shows the part to
readers and notes the last batch taken. A step that is repeated after a stop finds
that number and adds only later batches, so neither the moment of a stop nor a lost checkpoint repeats or
loses rows. Parts of equal rank are joined once there are ``FOLD`` of them; a row is thus
rewritten a few times at most, however long the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.plans.run import Run
from quayside.sources.python_stream import BATCH, Batches, generator_stream

FOLD = 32


def _folded(run: Run, folder: str, parts: list[str]) -> list[str]:
    """The parts with each ``FOLD`` last ones of equal rank made one of the next rank."""
    while len(last := parts[-FOLD:]) == FOLD and len(ranks := {p.split("-")[0] for p in last}) == 1:
        joined = f"{int(ranks.pop()) + 1}-{uuid.uuid4().hex[:12]}"
        run.spark.read.parquet(*[f"{folder}/{p}" for p in last]).write.parquet(f"{folder}/{joined}")
        parts = [*parts[:-FOLD], joined]
    return parts


def stream_generator(run: Run, name: str, gen: Batches, schema: StructType, params: dict | None = None, batches_per_step: int = 8,
                     every: str = "0 seconds") -> StreamingQuery:
    """Start or go on appending the generator's batches to the published table ``name``.

    The table exists, if only empty, when this returns. ``every`` is the least time between two looks for new batches.
    """
    folder = f"{run.folder}/tables/{name}"
    if run.appended_parts(name) is None:
        first = f"0-{uuid.uuid4().hex[:12]}"
        run.spark.createDataFrame([], schema).write.parquet(f"{folder}/{first}")
        run.set_parts(name, folder, [first], "0")
    taken = int(run.appended_parts(name)[0])

    def append(batch: DataFrame, _: int) -> None:
        cursor, parts = run.appended_parts(name)
        part, seen = f"0-{uuid.uuid4().hex[:12]}", Observation()
        new = batch.where(F.col(BATCH) > int(cursor)).observe(seen, F.max(BATCH).alias("last"))
        new.drop(BATCH).write.parquet(f"{folder}/{part}")
        if seen.get["last"] is not None:
            run.set_parts(name, folder, _folded(run, folder, [*parts, part]), str(seen.get["last"]))

    stream = generator_stream(run.spark, gen, schema, params, taken, batches_per_step)
    return (stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{run.folder}/streams/{name}")
            .trigger(processingTime=every).start())
