"""From raw documents to packed training sequences, in stages.

Each stage gets what the one before it kept, and its result is written as Parquet
to the shared folder before the next one starts, so a lost executor costs a stage's
tasks at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import language_id, packing, simhash, substring_dedup
from quayside.session import work_dir
from quayside.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is more doubtful than not.

    If no document has a language to learn from, none is in doubt: all with letters stay.
    """
    model = language_id.learn(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = model.predict("text")
    judged = docs.select(F.struct(*docs.columns).alias("row"), language.alias("language"))
    return judged.where((F.col("language.lang_pred") != "und") & (F.col("language.score") >= 0.5)).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of repeated rows.

    Documents without an id can't be told apart: they stay, unless all of them are near copies of others.
    """
    groups = simhash.near_groups(docs, shingle=3, max_distance=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the words of 20-word windows that earlier documents have; documents left without a word go."""
    kept = substring_dedup.remove_repeated_windows(docs, size=20).where("n_words = 0 OR n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select([changed[c].alias(c) if c in changed else F.col(f"row.{c}") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return packing.pack(docs, capacity=1024, end_id=2)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
