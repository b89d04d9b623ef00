"""Published tables whose drifted blocks can be replaced by those of their source.

A block holds the rows whose integer key lies in the same span of ``block_size`` values; rows
without a key form a block of their own. The table is stored in layers: the first has all rows, and each repair adds
one with the blocks it replaces. A small table names the layer that each replaced block is
now read from. All other rows stay in the files they are in.

Readers use a view over the layers. A repair stores everything it needs and then exchanges
the view, in one catalog statement, so that they see the old table or the repaired one. A repair that stops earlier
leaves files that no reader looks at, and the next one starts afresh.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.locate import diff_by_bucket
from quayside.plans.run import KEY_PROPERTY, Run, check_identifier

_LAYER = "_layer"
_STATE = "quayside.layers"


def _block(key: str, size: int, table: str = "") -> str:
    """SQL for the number of a row's block, rounded down for negative keys too."""
    column = f"{table}`{key}`"
    return f"(({column} - pmod({column}, {size}L)) div {size}L)"


def _folder(run: Run, name: str) -> str:
    return f"{run.folder}/tables/{check_identifier(name, 'table name')}"


def _store(run: Run, name: str, rows: DataFrame) -> str:
    layer = uuid.uuid4().hex[:12]
    rows.withColumn(_LAYER, F.lit(layer)).write.parquet(f"{_folder(run, name)}/{layer}")
    return layer


def _show(run: Run, name: str, columns: list[str], state: dict) -> None:
    """Let readers see the layers of ``state``, each block from the layer it belongs to."""
    folder, quoted = _folder(run, name), ", ".join("t.`" + c.replace("`", "``") + "`" for c in columns)
    text = f"SELECT {quoted} FROM parquet.`{folder}/{{{','.join(state['layers'])}}}` AS t"
    if state["owners"]:
        text += (f" LEFT JOIN parquet.`{folder}/{state['owners']}` AS o ON {_block(state['key'], state['size'], 't.')} <=> o.block"
                 f" WHERE t.{_LAYER} = coalesce(o.{_LAYER}, '{state['layers'][0]}')")
    run.spark.sql(f"CREATE OR REPLACE VIEW {run.qualified(name)} COMMENT '{run.label(name)}' "
                  f"TBLPROPERTIES ('{_STATE}' = '{json.dumps(state)}', '{KEY_PROPERTY}' = '{state['key']}') AS {text}")


def publish_repairable(run: Run, name: str, rows: DataFrame, key: str = "id", block_size: int = 1000) -> None:
    """Store and publish a table that ``repair`` can mend block by block."""
    check_identifier(key, "key column")
    if _LAYER in rows.columns:
        raise ValueError(f"a repairable table can't have a column {_LAYER}")
    _show(run, name, rows.columns, {"key": key, "size": block_size, "layers": [_store(run, name, rows)], "owners": None})


def repair(run: Run, name: str, source: DataFrame) -> DataFrame:
    """Give the published table the source's rows wherever the two differ.

    Returns a row for each block that differed: ``block``, the ``missing_rows`` that only the source had and the
    ``extra_rows`` that only the table had, repeats counted, and ``rows_after``, the block's rows as
    read after the repair. Nothing is written to a table without a difference.
    """
    spark, folder = run.spark, _folder(run, name)
    state = json.loads(run.table_properties(name)[_STATE])
    table, block = run.table(name), _block(state["key"], state["size"])
    source = source.select(*[F.col(f"`{c}`") for c in table.columns])

    def count(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("occurrences"))), F.lit(0)).alias(
            "missing_rows" if side == "source_only" else "extra_rows")

    found = f"{folder}/differing-{uuid.uuid4().hex[:12]}"
    changes = diff_by_bucket(source, table, F.expr(block))
    changes.groupBy(F.expr(block).alias("block")).agg(count("source_only"), count("copy_only")).write.parquet(found)
    differing = spark.read.parquet(found)
    same_block = F.expr(f"{_block(state['key'], state['size'], 's.')} <=> b.block")
    if not differing.isEmpty():
        layer = _store(run, name, source.alias("s").join(differing.alias("b"), same_block, "left_semi"))
        owners = differing.select("block", F.lit(layer).alias(_LAYER))
        if state["owners"]:
            before = spark.read.parquet(f"{folder}/{state['owners']}").alias("s")
            owners = owners.unionByName(before.join(differing.alias("b"), F.expr("s.block <=> b.block"), "left_anti"))
        owners.write.parquet(f"{folder}/{layer}-owners")
        _show(run, name, table.columns, state | {"layers": [*state["layers"], layer], "owners": f"{layer}-owners"})
    mended = run.table(name).alias("s").join(differing.alias("b"), same_block, "left_semi")
    after = mended.groupBy(F.expr(block).alias("block")).agg(F.count(F.lit(1)).alias("n"))
    return differing.alias("b").join(after.alias("a"), F.expr("a.block <=> b.block"), "left").select(
        "b.block", "missing_rows", "extra_rows", F.coalesce("n", F.lit(0)).alias("rows_after"))
