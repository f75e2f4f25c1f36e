"""Corrections of stored history that carry over to every table built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_trades, reject_reason, repaired_trades, valid_trades
from tickwise.functions.timecols import as_utc, utc_date
from tickwise.operators import candles as C
from tickwise.operators import indicators as I
from tickwise.plans.candles import CANDLE_SORT, default_range
from tickwise.schemas import ANOMALY_COLUMNS, CANDLE_COLUMNS, CANDLE_GRAIN, CANDLE_KEY, TRADE_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src

MINUTE = dt.timedelta(minutes=1)
BUCKET = dt.timedelta(minutes=5)
LOOKBACK = dt.timedelta(minutes=30)
MICROSECOND = dt.timedelta(microseconds=1)
ROLLUP_SORT = ["symbol", "bucket"]
ANOMALY_SORT = ["symbol", "detected_at"]


def refresh_derived(spark: SparkSession, candle_path: str, rollup_path: str, anomaly_path: str, start, end) -> None:
    """Bring the 5-minute rollup and the volume anomalies in line with candles changed in [start, end).

    A candle counts towards its own bucket, its own score and the scores of the
    next 30 minutes.  Only these buckets and anomalies are replaced or removed,
    from a read of the candles that they depend on.
    """
    start, end = as_utc(start), as_utc(end)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first, last = start - (start - epoch) % BUCKET, end + (epoch - end) % BUCKET
    buckets = TB.read_range(spark, candle_path, "window_start", first, last - MICROSECOND, CANDLE_GRAIN)
    TB.replace_range(spark, rollup_path, C.rollup_candles(buckets, "5min"), "bucket", first, last, ROLLUP_SORT)
    scored = TB.read_range(spark, candle_path, "window_start", start - LOOKBACK, end + LOOKBACK, CANDLE_GRAIN)
    TB.replace_range(spark, anomaly_path, I.volume_anomalies(scored).select(*ANOMALY_COLUMNS), "detected_at", start + MINUTE,
                     end + LOOKBACK + MINUTE, ANOMALY_SORT)


def reprocess_history(spark: SparkSession, messages: DataFrame, candle_path: str, rollup_path: str, anomaly_path: str,
                      start, end) -> None:
    """Recompute the stored candles of [start, end) from trade messages, then all that depends on them.

    Each step replaces what it wrote, so a run that was cut short is repeated as a whole.
    """
    start, end = as_utc(start), as_utc(end)
    if start >= end:
        return
    computed = C.candles_from_trades(valid_trades(messages, keep=[]).where(F.col("event_ts").between(F.lit(start - MINUTE), F.lit(end + MINUTE))))
    TB.replace_range(spark, candle_path, computed, "window_start", start, end, CANDLE_SORT, CANDLE_GRAIN)
    refresh_derived(spark, candle_path, rollup_path, anomaly_path, start, end)


def build_stores(spark: SparkSession, candles: DataFrame, folder: str) -> tuple[str, str, str]:
    """Write the candle table, its 5-minute rollup and its anomalies below ``folder``; returns their paths."""
    table = TB.create_table(candles.select(*CANDLE_COLUMNS), f"{folder}/minute_candles", "window_start", CANDLE_SORT, CANDLE_GRAIN)
    stored = TB.read_table(spark, table)
    rollup = TB.create_table(C.rollup_candles(stored, "5min"), f"{folder}/ohlcv_5min", "bucket", ROLLUP_SORT)
    return table, rollup, TB.create_table(I.volume_anomalies(stored), f"{folder}/anomalies", "detected_at", ANOMALY_SORT)


def history_reprocess_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Reprocess [start, end) of the trade topic: correct the stored candles,
    the 5-minute rollup and the anomalies; returns the anomalies afterwards.

    The range defaults to the hour around the end of the stored history."""
    candles = src.minute_candles(spark, root)
    if start is None or end is None:
        start, end = default_range(candles)
    paths = build_stores(spark, candles, run_dir(spark, "history_reprocess"))
    reprocess_history(spark, src.trade_messages(spark, root), *paths, start, end)
    return TB.read_table(spark, paths[2]).select(*ANOMALY_COLUMNS)


def replay_quarantine(spark: SparkSession, messages: DataFrame, quarantine_path: str, candle_path: str) -> None:
    """Repair quarantined trade messages from what they hold themselves, and
    correct the stored candles that lacked these trades.

    ``quarantine_path`` holds the rejects with their ``timestamp``.  Repaired
    messages leave it once their candles are stored; the others stay with their reason.
    """
    identity = ["topic", "partition", "offset"]
    held = TB.read_table(spark, quarantine_path)
    wanted = messages.join(held.select(*identity), identity, "left_semi")
    repaired = TB.materialize(repaired_trades(wanted), "repaired_trades")
    keys = repaired.select(F.window("event_ts", "1 minute")["start"].alias("_minute"), "symbol").distinct()
    every = valid_trades(messages, keep=[]).select(*TRADE_COLUMNS, "event_ts").unionByName(repaired.select(*TRADE_COLUMNS, "event_ts"))
    minute = F.window("event_ts", "1 minute")["start"]
    affected = every.withColumn("_minute", minute).join(keys, ["_minute", "symbol"], "left_semi").drop("_minute")
    TB.upsert(spark, candle_path, C.candles_from_trades(affected), CANDLE_KEY, "window_start", CANDLE_SORT, CANDLE_GRAIN)
    days = [r[0] for r in held.join(repaired.select(*identity), identity, "left_semi").select(utc_date("timestamp")).distinct().collect()]
    for day in days:
        lo = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        rest = TB.read_range(spark, quarantine_path, "timestamp", lo, lo + dt.timedelta(days=1) - MICROSECOND)
        TB.replace_range(spark, quarantine_path, rest.drop(TB.PARTITION).join(repaired.select(*identity), identity, "left_anti"), "timestamp",
                         lo, lo + dt.timedelta(days=1))


def quarantine_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the topic's invalid trades, repair those that can be, and
    return the candle table with their minutes corrected."""
    messages, out = src.trade_messages(spark, root), run_dir(spark, "quarantine_replay")
    rejects = decode_trades(messages, keep=["topic", "partition", "offset", "timestamp"]).where(~F.col("valid")).select(
        "topic", "partition", "offset", "timestamp", reject_reason().alias("reason"))
    quarantine = TB.create_table(rejects, f"{out}/rejected_trades", "timestamp")
    table = TB.create_table(src.minute_candles(spark, root).select(*CANDLE_COLUMNS), f"{out}/minute_candles", "window_start", CANDLE_SORT, CANDLE_GRAIN)
    replay_quarantine(spark, messages, quarantine, table)
    return TB.read_table(spark, table).select(*CANDLE_COLUMNS)
