"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet``)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def trade_messages(spark, root):
    return read_table(spark, root, "trade_messages")


def minute_candles(spark, root):
    return read_table(spark, root, "minute_candles")


def exchange_frames(spark, root):
    return read_table(spark, root, "exchange_frames")


def market_responses(spark, root):
    return read_table(spark, root, "market_responses")


def forum_posts(spark, root):
    return read_table(spark, root, "forum_posts")


def asset_catalog(spark, root):
    return read_table(spark, root, "asset_catalog")
