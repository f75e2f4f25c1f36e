"""Candle jobs: building, rolling up, snapshotting and maintaining 1-minute candles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.decode import encode_json, valid_trades
from tickwise.functions.timecols import as_utc, ts_lit
from tickwise.operators import candles as C
from tickwise.operators import quality as Q
from tickwise.operators import snapshot as S
from tickwise.plans import defaults as D
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_GRAIN, ROLLUP_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src
from tickwise.streaming import jobs as J

# Stored tables are ordered by symbol, then time, inside each date partition.
CANDLE_SORT = ["symbol", "window_start"]


def minute_candles_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """1-minute OHLCV + VWAP per symbol from every valid trade message."""
    return C.candles_from_trades(valid_trades(src.trade_messages(spark, root)))


def candle_rollup_5m(spark: SparkSession, root: str) -> DataFrame:
    """All stored 1-minute candles rolled up into 5-minute candles."""
    return C.rollup_candles(src.minute_candles(spark, root), "5min")


def multi_interval_candles(spark: SparkSession, root: str) -> DataFrame:
    """15-minute, 1-hour, 4-hour and 1-day candles from the stored 1-minute candles."""
    return C.multi_interval_candles(src.minute_candles(spark, root))


def latest_candle_snapshot(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Newest candle per symbol, typed and as a text map, stamped ``now``
    (default: the table's latest window_end)."""
    candles = src.minute_candles(spark, root)
    stamp = D.latest_candle_end(candles) if now is None else ts_lit(now)
    return S.snapshot_rows(S.latest_per_symbol(candles), stamp)


def indicator_snapshot_expiry(spark: SparkSession, root: str, now=None, ttl_seconds: int = 120) -> DataFrame:
    """Store the latest candle of every symbol up to ``now`` (default: the latest
    candle end), stamped with its end, and expire entries older than
    ``ttl_seconds``; returns the store afterwards."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end_value(candles) if now is None else as_utc(now)
    path = f"{run_dir(spark, 'indicator_snapshot')}/latest_candles"
    J.update_snapshot(spark, path, candles.where(F.col("window_end") <= F.lit(now)), F.col("window_end"))
    J.expire_snapshot(spark, path, now, ttl_seconds)
    return J.read_snapshot(spark, path).select(*CANDLE_COLUMNS, "updated_at")


def taker_flow_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per symbol and minute, split by who started the trade."""
    return C.taker_flow(valid_trades(src.trade_messages(spark, root), keep=[]))


def default_range(candles: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """One hour centred on the end of the stored history, where stored
    candles and recomputed ones overlap."""
    end = D.latest_candle_start_value(candles)
    return end - dt.timedelta(minutes=30), end + dt.timedelta(minutes=30)


def candle_backfill_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Recompute candles from trade messages over [start, end) and replace
    exactly that range of the stored candle table (a copy of minute_candles
    made for this run); returns the table afterwards."""
    stored = src.minute_candles(spark, root)
    if start is None or end is None:
        start, end = default_range(stored)
    start, end = as_utc(start), as_utc(end)
    path = f"{run_dir(spark, 'candle_backfill')}/minute_candles"
    TB.create_table(stored.select(*CANDLE_COLUMNS), path, "window_start", CANDLE_SORT, CANDLE_GRAIN)
    computed = C.candles_from_trades(valid_trades(src.trade_messages(spark, root)))
    TB.replace_range(spark, path, computed, "window_start", start, end, CANDLE_SORT, CANDLE_GRAIN)
    return TB.read_table(spark, path).select(*CANDLE_COLUMNS)


def candle_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing minutes in each symbol's stored candle series."""
    return Q.candle_gaps(src.minute_candles(spark, root))


def candle_reconciliation(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Keys in [start, end) where stored and recomputed candles disagree."""
    stored = src.minute_candles(spark, root)
    if start is None or end is None:
        start, end = default_range(stored)
    lo, hi = ts_lit(start), ts_lit(end)
    rng = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    computed = C.candles_from_trades(valid_trades(src.trade_messages(spark, root))).where(rng)
    return Q.reconcile_candles(stored.where(rng), computed)


def candle_retention(spark: SparkSession, root: str, now=None, keep_days: float = 30) -> DataFrame:
    """Apply the retention policy (default 30 days) to a copy of the stored
    candle table; returns the table afterwards."""
    stored = src.minute_candles(spark, root)
    now = D.latest_candle_end_value(stored) if now is None else as_utc(now)
    path = f"{run_dir(spark, 'candle_retention')}/minute_candles"
    TB.create_table(stored.select(*CANDLE_COLUMNS), path, "window_start", CANDLE_SORT, CANDLE_GRAIN)
    TB.apply_retention(spark, path, "window_start", now, dt.timedelta(days=keep_days), CANDLE_SORT, CANDLE_GRAIN)
    return TB.read_table(spark, path).select(*CANDLE_COLUMNS)


def check_candle_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Stored candle rows breaking NOT NULL or the (window_start, symbol) key."""
    return Q.candle_constraint_violations(src.minute_candles(spark, root))


def encode_candle_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored candles as keyed JSON messages for the candle change topic."""
    return encode_json(src.minute_candles(spark, root), CANDLE_COLUMNS, key="symbol")


def refresh_range(now: dt.datetime, start_offset=dt.timedelta(hours=1), end_offset=dt.timedelta(minutes=1),
                  width_seconds: int = 300) -> tuple[dt.datetime, dt.datetime]:
    """Buckets lying wholly inside [now - start_offset, now - end_offset)."""
    lo, hi = now - start_offset, now - end_offset
    w = width_seconds * 1_000_000
    lo_us = int(lo.timestamp() * 1_000_000)
    hi_us = int(hi.timestamp() * 1_000_000)
    first = -(-lo_us // w) * w
    last_end = (hi_us // w) * w
    return _from_us(first), _from_us(max(first, last_end))


def _from_us(us: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(us / 1_000_000, tz=dt.timezone.utc)


def refresh_rollup(spark: SparkSession, rollup_path: str, candles: DataFrame, now,
                   start_offset=dt.timedelta(hours=1), end_offset=dt.timedelta(minutes=1)) -> None:
    """Recompute the 5-minute buckets wholly inside the policy range and
    replace just those buckets in the rollup table."""
    lo, hi = refresh_range(as_utc(now), start_offset, end_offset)
    if lo >= hi:
        return
    c = candles.where((F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi)))
    TB.replace_range(spark, rollup_path, C.rollup_candles(c, "5min"), "bucket", lo, hi, ["symbol", "bucket"])


def rollup_refresh_job(spark: SparkSession, root: str, now=None) -> DataFrame:
    """One refresh of an initially empty 5-minute rollup at ``now`` (default:
    the latest candle end); returns the rollup table afterwards."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end_value(candles) if now is None else as_utc(now)
    path = f"{run_dir(spark, 'rollup_refresh')}/ohlcv_5min"
    refresh_rollup(spark, path, candles, now)
    if not TB.table_exists(spark, path):
        return spark.createDataFrame([], C.rollup_candles(candles, "5min").schema)
    return TB.read_table(spark, path).select(*ROLLUP_COLUMNS)

