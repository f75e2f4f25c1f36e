"""Read queries behind the dashboard panels and the HTTP API.

Filters on symbol and time are applied before any aggregation so they
reach the Parquet scan; rollups over a range only read the candles whose
bucket can fall inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timecols import parse_interval, ts_lit
from tickwise.operators.candles import rollup_candles
from tickwise.operators.indicators import volume_anomalies


def rollup_range(candles: DataFrame, symbol, start, end, interval: str = "5min") -> DataFrame:
    """Rolled-up candles of one symbol with start <= bucket < end.

    A bucket b >= start only holds candles with window_start >= b >= start,
    and a bucket b < end only candles before end + width, so just that
    slice of candles is read (pushed to the scan) before aggregating.
    """
    secs = parse_interval(interval)
    s, e = ts_lit(start), ts_lit(end)
    c = candles.where((F.col("symbol") == symbol) & (F.col("window_start") >= s)
                      & (F.col("window_start") < e + F.expr(f"INTERVAL {secs} SECONDS")))
    r = rollup_candles(c, interval)
    return r.where((F.col("bucket") >= s) & (F.col("bucket") < e))


def candles_panel(candles: DataFrame, symbol: str, start, end) -> DataFrame:
    """5-minute OHLCV of one symbol in [start, end), ascending."""
    r = rollup_range(candles, symbol, start, end, "5min")
    return r.select(F.col("bucket").alias("time"), "open", "high", "low", "close", "volume").orderBy("time")


def volume_panel(candles: DataFrame, symbol: str, start, end) -> DataFrame:
    """5-minute traded volume of one symbol in [start, end), ascending."""
    r = rollup_range(candles, symbol, start, end, "5min")
    return r.select(F.col("bucket").alias("time"), "volume").orderBy("time")


def vwap_panel(candles: DataFrame, symbol: str, start, end) -> DataFrame:
    """1-minute VWAP of one symbol in [start, end) as stored, ascending."""
    c = candles.where((F.col("symbol") == symbol) & (F.col("window_start") >= ts_lit(start))
                      & (F.col("window_start") < ts_lit(end)))
    return c.select(F.col("window_start").alias("time"), "vwap").orderBy("time")


def round_shortest(x: Column, scale: int) -> Column:
    """Round half away from zero on the shortest decimal text of a double
    (1.005 -> 1.01), as DECIMAL(38, scale); NULL stays NULL."""
    exact = x.cast("string").cast("decimal(38,18)")
    return F.round(exact, scale).cast(f"decimal(38,{scale})")


def recent_anomalies_panel(anomalies: DataFrame, start, limit: int = 50) -> DataFrame:
    """The ``limit`` newest anomalies since ``start`` (ties by symbol), rounded."""
    a = anomalies.where(F.col("detected_at") >= ts_lit(start))
    top = a.orderBy(F.desc("detected_at"), F.asc("symbol")).limit(limit)
    return top.select(F.col("detected_at").alias("time"), "symbol",
                      round_shortest(F.col("anomaly_score"), 2).alias("score"),
                      round_shortest(F.col("close_price"), 2).alias("price"),
                      round_shortest(F.col("volume"), 4).alias("volume"))


def ohlcv_history(candles: DataFrame, symbol: str, interval: str, hours: float, now) -> DataFrame:
    """Candles of one symbol at ``interval`` for window_start in [now - hours, now), ascending."""
    wanted = (symbol or "").upper()
    n = ts_lit(now)
    lo = n - F.expr(f"INTERVAL {int(round(hours * 3600))} SECONDS")
    c = candles.where((F.col("symbol") == wanted) & (F.col("window_start") >= lo) & (F.col("window_start") < n))
    return rollup_candles(c, interval).orderBy("bucket")


def anomaly_search(candles: DataFrame, symbol: str, now, hours: float = 24, min_score: float = 3.5,
                   lookback_minutes: int = 30) -> DataFrame:
    """One symbol's anomalies with now - hours <= detected_at <= now and score
    >= min_score, newest first.  Only candles that can be flagged in the
    range, plus their trailing baseline, are read."""
    wanted = (symbol or "").upper()
    n = ts_lit(now)
    lo = n - F.expr(f"INTERVAL {int(round(hours * 3600))} SECONDS")
    # detected_at = window_end >= lo needs window_start >= lo - 1 minute; its
    # baseline reaches back one lookback further.
    read_from = lo - F.expr(f"INTERVAL {(lookback_minutes + 1) * 60} SECONDS")
    c = candles.where((F.col("symbol") == wanted) & (F.col("window_start") >= read_from)
                      & (F.col("window_start") <= n))
    a = volume_anomalies(c, lookback_minutes=lookback_minutes)
    return a.where((F.col("detected_at") >= lo) & (F.col("detected_at") <= n)
                   & (F.col("anomaly_score") >= min_score)).orderBy(F.desc("detected_at"))
