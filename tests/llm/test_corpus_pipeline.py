"""The stages in a row: what each one must keep and drop."""

from pyspark.sql import functions as F

import corpus_pipeline
from quayside.sources.tables import read_table


def test_stages_keep_clean_documents(spark, small):
    docs = read_table(spark, small, "documents")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == columns
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids) and docs.count() == len(left)
        ids = left
    packed = corpus_pipeline.pack_sequences(spark, docs, small)
    assert {r[0] for r in packed.select("doc_id").collect()} == ids


def test_odd_tables_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_without_any_language_label(spark, small):
    docs = read_table(spark, small, "documents").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, small)
    assert kept.count() == docs.where(F.regexp_like("text", F.lit(r"\p{L}"))).count() > 0


def test_empty_table(spark, small):
    docs = read_table(spark, small, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
