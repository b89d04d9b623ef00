"""The operators as jobs over a folder of tables: functions of (spark, folder) with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import (
    byte_bpe,
    language_id,
    license_scan,
    packing,
    simhash,
    source_divergence,
    spot_signatures,
    substring_dedup,
    token_store,
    vector_forest,
    warc,
)
from quayside.sources.tables import read_table


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as parts of 20-word windows seen earlier, to measure boilerplate."""
    return substring_dedup.removal_digests(read_table(spark, folder, "documents"), size=20)


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, so that one of each can be kept."""
    return simhash.near_groups(read_table(spark, folder, "documents"), shingle=3, max_distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    return language_id.identify(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), capacity=1024, end_id=2)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings each vector belongs to, and how many it is linked with."""
    return vector_forest.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and of what they decode to, to compare with another tokenizer run."""
    return byte_bpe.encode_and_decode(read_table(spark, folder, "documents"))


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents and report where each document lies, as read back from the store."""
    return token_store.stored_digests(read_table(spark, folder, "documents"))


def successor_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to the next one and to a half replaced version of itself."""
    return spot_signatures.with_successors(read_table(spark, folder, "documents"))


def found_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, to decide which may be trained on."""
    return license_scan.license_notices(read_table(spark, folder, "documents"))


def derived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text WARC records of all pages, each linked to its response."""
    return warc.derived_records(warc.response_records(read_table(spark, folder, "pages"), date="2019-10-01T00:00:00Z"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which, to find odd ones before mixing them."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"), min_docs=30, top=50)
