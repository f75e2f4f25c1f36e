"""Serving jobs: dashboard panels, API lookups and market/trade comparisons."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.decode import valid_trades
from tickwise.functions.timecols import ts_lit
from tickwise.operators import indicators as I
from tickwise.operators import market as M
from tickwise.operators import serving as SV
from tickwise.operators import snapshot as S
from tickwise.plans import defaults as D
from tickwise.sources import tables as src

# Dashboard defaults: one symbol over the last six hours of the table.
PANEL_SYMBOL = "BTCUSDT"
PANEL_HOURS = 6


def _panel_range(candles: DataFrame, start, end):
    if end is None:
        end = D.latest_candle_end(candles)
    else:
        end = ts_lit(end)
    if start is None:
        start = end - F.expr(f"INTERVAL {PANEL_HOURS} HOURS")
    return start, end


def dash_candles_5m(spark: SparkSession, root: str, symbol: str = PANEL_SYMBOL, start=None, end=None) -> DataFrame:
    """5-minute OHLCV candles of one symbol over [start, end), ascending."""
    candles = src.minute_candles(spark, root)
    s, e = _panel_range(candles, start, end)
    return SV.candles_panel(candles, symbol, s, e)


def dash_volume_5m(spark: SparkSession, root: str, symbol: str = PANEL_SYMBOL, start=None, end=None) -> DataFrame:
    """5-minute volume of one symbol over [start, end), ascending."""
    candles = src.minute_candles(spark, root)
    s, e = _panel_range(candles, start, end)
    return SV.volume_panel(candles, symbol, s, e)


def dash_vwap_1m(spark: SparkSession, root: str, symbol: str = PANEL_SYMBOL, start=None, end=None) -> DataFrame:
    """Stored 1-minute VWAP of one symbol over [start, end), ascending."""
    candles = src.minute_candles(spark, root)
    s, e = _panel_range(candles, start, end)
    return SV.vwap_panel(candles, symbol, s, e)


def dash_latest_market(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Newest market-cap rank and 24-hour change per symbol, with its band."""
    snaps = M.snapshots(src.market_responses(spark, root), src.asset_catalog(spark, root))
    return M.latest_market(snaps, symbol)


def dash_recent_anomalies(spark: SparkSession, root: str, start=None, limit: int = 50) -> DataFrame:
    """The ``limit`` newest anomalies since ``start`` (default: all), rounded."""
    candles = src.minute_candles(spark, root)
    start = candles.select(F.min("window_start")).scalar() if start is None else ts_lit(start)
    return SV.recent_anomalies_panel(I.volume_anomalies(candles), start, limit)


def api_ohlcv_history(spark: SparkSession, root: str, symbol: str = "btcusdt", interval: str = "15min",
                      hours: float = 24, now=None) -> DataFrame:
    """Candles of one symbol at ``interval`` for the ``hours`` before ``now``
    (default: the latest candle end)."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end(candles) if now is None else now
    return SV.ohlcv_history(candles, symbol, interval, hours, now)


def api_anomaly_search(spark: SparkSession, root: str, symbol: str = "btcusdt", hours: float = 24,
                       min_score: float = 3.5, now=None) -> DataFrame:
    """One symbol's anomalies in the last ``hours`` at or above ``min_score``, newest first."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end(candles) if now is None else now
    return SV.anomaly_search(candles, symbol, now, hours, min_score)


def indicator_api_get(spark: SparkSession, root: str, symbol: str = "btcusdt", now=None,
                      ttl_seconds: int = 120) -> DataFrame:
    """Latest indicators of one served symbol; raises ValueError for an
    unsupported symbol, returns no row when the entry is missing or expired."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end(candles) if now is None else ts_lit(now)
    snap = S.indicator_snapshot(candles, now, ttl_seconds)
    return S.indicator_lookup(snap, src.asset_catalog(spark, root), symbol, now, ttl_seconds)


def indicator_api_list(spark: SparkSession, root: str, now=None, ttl_seconds: int = 120) -> DataFrame:
    """Served symbols with an unexpired latest-indicator entry."""
    candles = src.minute_candles(spark, root)
    now = D.latest_candle_end(candles) if now is None else ts_lit(now)
    snap = S.indicator_snapshot(candles, now, ttl_seconds)
    return S.active_symbols(snap, src.asset_catalog(spark, root), now, ttl_seconds)


def snapshot_trade_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Each market snapshot's price against the last trade of its symbol at poll time."""
    snaps = M.snapshots(src.market_responses(spark, root), src.asset_catalog(spark, root))
    trades = valid_trades(src.trade_messages(spark, root), keep=[])
    return M.price_divergence(snaps, trades)


def market_dominance_series(spark: SparkSession, root: str) -> DataFrame:
    """Minute by minute, the share of the total market value that each asset holds."""
    catalog = src.asset_catalog(spark, root)
    return M.market_dominance(src.minute_candles(spark, root), M.snapshots(src.market_responses(spark, root), catalog), catalog)
