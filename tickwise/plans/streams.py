"""Streaming jobs run to completion over the stored trade topic.

Each job reads ``trade_messages`` as a stream (all rows available at start,
trigger ``availableNow``), writes its sinks under a fresh run folder with
checkpoints, and returns what the sinks hold afterwards.  Deployed against
a live topic the same functions run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import CANDLE_COLUMNS, CANDLE_GRAIN, TRADE_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src
from tickwise.sources.tables import table_path
from tickwise.streaming import jobs as J

CANDLE_SORT = ["symbol", "window_start"]


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _stored_candle_table(spark: SparkSession, root: str, path: str) -> str:
    """A copy of the stored candle table for this run, partitioned by hour."""
    return TB.create_table(src.minute_candles(spark, root).select(*CANDLE_COLUMNS), path, "window_start", CANDLE_SORT,
                           CANDLE_GRAIN)


def trade_enricher_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole trade topic into 1-minute candles: quarantine invalid
    trades, upsert candles into the stored table, publish revisions and keep
    the latest snapshot; returns the candle table afterwards."""
    return trade_enricher_start_position(spark, root, "earliest")


def trade_enricher_start_position(spark: SparkSession, root: str, starting="latest") -> DataFrame:
    """The trade enricher as a new consumer that starts at 'latest' (default),
    'earliest' or a partition -> offset map; returns the candle table afterwards.

    Minutes with a trade among the messages read hold the candle of those
    trades alone; all other stored candles stay as they are."""
    out = run_dir(spark, "trade_enricher")
    table = _stored_candle_table(spark, root, f"{out}/minute_candles")
    with J.state_partitions(spark, _parallelism(spark)):
        queries = J.run_trade_enricher(
            spark, table_path(root, "trade_messages"), table, f"{out}/checkpoints",
            topic_target=f"{out}/enriched_trades", snapshot_path=f"{out}/latest_candles",
            quarantine_path=f"{out}/rejected_trades", trigger="availableNow", starting=starting)
    _await(queries)
    return TB.read_table(spark, table).select(*CANDLE_COLUMNS)


def stream_five_minute_candles(spark: SparkSession, root: str) -> DataFrame:
    """Final 5-minute candles, each emitted once its window closed under the watermark."""
    out = run_dir(spark, "five_minute_stream")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_final_candles(spark, table_path(root, "trade_messages"), f"{out}/candles", f"{out}/checkpoint")
    _await(q)
    return spark.read.schema(src.minute_candles(spark, root).select(*CANDLE_COLUMNS).schema).parquet(
        f"{out}/candles").select(*CANDLE_COLUMNS)


def stream_trade_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each valid (symbol, trade_id) once, deduplicated in the stream."""
    out = run_dir(spark, "trade_dedup_stream")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_trade_dedup(spark, table_path(root, "trade_messages"), f"{out}/trades", f"{out}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{out}/trades").select(*TRADE_COLUMNS)


def stream_candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every candle revision emitted by the update-mode aggregate, with its batch id."""
    out = run_dir(spark, "candle_revisions")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_candle_revisions(spark, table_path(root, "trade_messages"), f"{out}/revisions",
                                   f"{out}/checkpoint")
    _await(q)
    return spark.read.parquet(f"{out}/revisions").select("batch", *CANDLE_COLUMNS)


def candle_change_feed(spark: SparkSession, root: str, topic: str = "enriched_trades") -> DataFrame:
    """Candle revisions published as keyed JSON messages to the change topic."""
    out = run_dir(spark, "candle_change_feed")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_candle_revisions(spark, table_path(root, "trade_messages"), f"{out}/{topic}",
                                   f"{out}/checkpoint", topic=topic)
    _await(q)
    return spark.read.parquet(f"{out}/{topic}").select("key", "value", "topic", "batch")


def api_live_feed(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Live candle revisions of one symbol; returns the last revision per minute."""
    out = run_dir(spark, "live_feed")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_candle_revisions(spark, table_path(root, "trade_messages"), f"{out}/feed",
                                   f"{out}/checkpoint", symbol=symbol)
    _await(q)
    if not TB.table_exists(spark, f"{out}/feed"):
        return spark.createDataFrame([], src.minute_candles(spark, root).select(*CANDLE_COLUMNS).schema)
    return J.last_revisions(spark.read.parquet(f"{out}/feed"))


def stream_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Streaming candles upserted into the stored table, with the anomalies of
    all candles that they affect kept up to date; returns the anomalies table."""
    out = run_dir(spark, "stream_anomalies")
    table = _stored_candle_table(spark, root, f"{out}/minute_candles")
    with J.state_partitions(spark, _parallelism(spark)):
        q = J.run_stream_anomalies(spark, table_path(root, "trade_messages"), table, f"{out}/anomalies",
                                   f"{out}/checkpoint")
    _await(q)
    if not TB.table_exists(spark, f"{out}/anomalies"):
        return spark.createDataFrame([], "detected_at timestamp, symbol string, anomaly_score double, "
                                         "close_price double, volume double")
    return TB.read_table(spark, f"{out}/anomalies").select(
        "detected_at", "symbol", "anomaly_score", "close_price", "volume")
