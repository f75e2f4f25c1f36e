"""Jobs over several feeds at once: profiles, context of anomalies, feed quality, building all stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import ts_from_ms
from tickwise.operators import candles as C
from tickwise.operators import frames as FR
from tickwise.operators import indicators as I
from tickwise.operators import market as M
from tickwise.operators import overview as O
from tickwise.operators import posts as P
from tickwise.schemas import TRADE_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src


def _post_records(spark: SparkSession, root: str, catalog: DataFrame | None = None) -> DataFrame:
    """Records of all tracked posts, one per post row and tagged symbol of ``catalog`` (default: the stored one)."""
    return P.post_records(P.tagged_posts(src.forum_posts(spark, root), src.asset_catalog(spark, root) if catalog is None else catalog), 0)


def asset_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price, forum mentions and market value of every asset and hour."""
    snapshots = M.snapshots(src.market_responses(spark, root), src.asset_catalog(spark, root))
    return O.hourly_profile(src.minute_candles(spark, root), _post_records(spark, root), snapshots)


def anomaly_post_context(spark: SparkSession, root: str, lookback_minutes: int = 60) -> DataFrame:
    """Volume anomalies with the forum posts about their symbol from the time before."""
    anomalies = TB.materialize(I.volume_anomalies(src.minute_candles(spark, root)), "anomalies")
    # Posts are searched for the symbols that have anomalies; others could not belong to one.
    catalog = src.asset_catalog(spark, root).join(anomalies.select("symbol").distinct(), "symbol", "left_semi")
    return O.posts_before_anomalies(anomalies, _post_records(spark, root, catalog), lookback_minutes)


def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows and unusable rows per feed and day."""
    return O.feed_quality(src.trade_messages(spark, root), src.exchange_frames(spark, root), src.market_responses(spark, root),
                          src.minute_candles(spark, root))


def build_all_stores(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write every stored table from the raw feeds below ``root`` and return an inventory of them.

    Tables of an earlier run in ``folder`` are replaced, so a second run doubles
    nothing; what the feeds hold but no table can take goes to quarantines.
    """
    frames = TB.materialize(FR.classify_frames(src.exchange_frames(spark, root)), "classified_frames")
    responses, catalog = src.market_responses(spark, root), src.asset_catalog(spark, root)
    rejects = TB.materialize(M.response_rejects(responses).withColumn("polled_ts", ts_from_ms("polled_at")), "rejected_responses")
    TB.write_quarantine(FR.rejects_of(frames), f"{folder}/rejected_frames", "received_at")
    TB.write_quarantine(rejects, f"{folder}/rejected_responses", "polled_ts")
    trades = FR.trades_of(frames, F.unix_millis(F.current_timestamp())).withColumn("event_ts", ts_from_ms("trade_time"))
    candles = TB.materialize(C.candles_from_trades(trades), "candles")
    # A table's rows are read twice to lay them out, so what is costly to compute is stored first.
    snapshots = TB.materialize(M.snapshots(responses, catalog), "snapshots")
    tagged = TB.materialize(P.tagged_posts(src.forum_posts(spark, root), catalog).drop("selftext"), "tagged_posts")
    built = {
        "raw_trades": (trades.select(*TRADE_COLUMNS, "event_ts"), "event_ts"),
        "trade_indicators": (candles, "window_start"),
        "ohlcv_5min": (C.rollup_candles(candles, "5min"), "bucket"),
        "anomalies": (I.volume_anomalies(candles), "detected_at"),
        "market_metadata": (snapshots.withColumn("polled_ts", ts_from_ms("polled_at")), "polled_ts"),
        "sentiment_analysis": (P.post_records(tagged, 0).withColumn("created_at", F.timestamp_seconds("created_utc")), "created_at"),
    }
    inventory = []
    for name, (rows, time_col) in built.items():
        TB.rebuild_table(rows, f"{folder}/{name}", time_col, ["symbol", time_col])
        stored = TB.read_table(spark, f"{folder}/{name}")
        inventory.append(stored.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"))
                         .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, inventory)


def store_build_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build all stored tables from the raw feeds, as a first start or a recovery does; returns their inventory."""
    return build_all_stores(spark, root, folder or run_dir(spark, "stores"))
