"""Runnable corpus jobs: each applies one operator to a whole table below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (exact_dedup, html_text, language, licenses, mixing, personal_data, pieces, secret_scan, simhash,
                          vector_groups, vector_search)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.document_languages(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and the one that is kept."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"))


def training_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    return mixing.mixture(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return pieces.encode_documents(_table(spark, root, "documents"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every 20th embedding."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.main_texts(_table(spark, root, "pages"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vector_groups.near_duplicate_vectors(_table(spark, root, "embeddings"))
