"""Reading the input tables of a folder, one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_table_with_position(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table plus ``_file`` and ``_row``: its file name and row index in that file.

    Together they identify each stored row, repeats included, independently of
    how the files are split into partitions.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(
        "*",
        df["_metadata.file_name"].alias("_file"),
        df["_metadata.row_index"].alias("_row"),
    )


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int = 1000,
                 deliveries: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of its files, at most ``files_per_batch`` in a micro-batch.

    The table may be one file or a directory of part files. With ``deliveries`` it is instead read from the folders
    right below ``folder``, each of which holds the rows of one delivery under the table's name. Files that appear later become new micro-batches; files already processed are remembered in
    the query's checkpoint.
    """
    # a stream takes single files only through a pattern, here one that fits nothing but the name
    pattern = f"{'*/' if deliveries else ''}{name}.parque[t]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder.rstrip('/')}/{pattern}")
