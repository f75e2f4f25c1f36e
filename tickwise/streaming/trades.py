"""Streaming trade sources and candle aggregates.

Trades are decoded with the same expressions as the batch jobs and carry a
watermark on ``event_ts`` (trade time), which bounds aggregation and
deduplication state and decides when a window is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.decode import decode_trades
from tickwise.operators.candles import candles_from_trades
from tickwise.sources.topic import read_topic_stream

WATERMARK_DELAY = "10 seconds"


def decoded_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None,
                   starting="earliest") -> DataFrame:
    """Decoded trade messages (valid and invalid) as a stream, from ``starting`` on."""
    messages = read_topic_stream(spark, source, starting, max_files_per_trigger)
    return decode_trades(messages, keep=["topic", "partition", "offset", "timestamp"])


def trade_stream(spark: SparkSession, source, delay: str = WATERMARK_DELAY,
                 max_files_per_trigger: int | None = None, starting="earliest") -> DataFrame:
    """Valid trades as a stream, watermarked on trade time."""
    d = decoded_stream(spark, source, max_files_per_trigger, starting)
    return d.where("valid").withWatermark("event_ts", delay)


def candle_stream(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Stateful candles; in update mode each micro-batch re-emits every
    candle it changed, in full."""
    return candles_from_trades(trades, width)
