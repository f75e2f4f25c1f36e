"""Prepare a text corpus for training: filter, deduplicate, mix and encode documents.

Each stage takes ``(spark, docs, root)`` and works on everything its
predecessor kept.  :func:`run` writes each stage's result to the shared
checkpoint folder and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import exact_dedup, language, mixing, pieces, simhash
from tickwise.sinks.tables import materialize, with_written_position


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return language.keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target, in training order."""
    return mixing.mixed_corpus(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; ``position`` keeps their training order, and a document that the mix repeats appears as often."""
    return pieces.encode_documents(with_written_position(docs.select("doc_id", "text")), keep="position")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_fingerprints),
    ("source mixing", weighted_sources),
    ("encoding", piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; the result is in training order."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "_"))
    return docs.orderBy("position")
