"""OHLCV + VWAP candles from trades, and rollups of stored candles.

All aggregates are hash aggregates with map-side partial results: open and
close use ``min_by``/``max_by`` over packed (trade_time, trade_id) keys -- a
LONG key for ids that fit, an exact DECIMAL key for the rest -- so a symbol
holding a large share of trades is combined before the shuffle.  The
same functions serve batch DataFrames and streaming ones (the window is
``F.window`` over the event-time column, which a watermark can close).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import pick, window_order_keys
from tickwise.functions.timecols import floor_ts, parse_interval
from tickwise.schemas import ROLLUP_COLUMNS


def candles_from_trades(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per symbol and tumbling UTC window ``[start, start + width)`` of ``event_ts``.

    open/close = price of the first/last trade by (trade_time, trade_id);
    high/low = max/min price; volume = summed quantity; trade_count = rows
    (a repeated message counts again); vwap = sum(price*qty)/volume, NULL
    when volume is 0.  ``trades`` needs symbol, trade_id, price, quantity,
    trade_time and event_ts (decoded, valid trades).
    """
    width_ms = width_millis(width)
    fast, slow = window_order_keys("trade_time", "trade_id", width_ms)
    agg = trades.groupBy(F.window("event_ts", width).alias("w"), "symbol").agg(
        F.min_by("price", fast).alias("_open_f"), F.min(fast).alias("_open_fk"),
        F.min_by("price", slow).alias("_open_s"), F.min(slow).alias("_open_sk"),
        F.max_by("price", fast).alias("_close_f"), F.max(fast).alias("_close_fk"),
        F.max_by("price", slow).alias("_close_s"), F.max(slow).alias("_close_sk"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.col("price") * F.col("quantity")).alias("_notional"),
    )
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "symbol",
        pick(F.col("_open_f"), F.col("_open_fk"), F.col("_open_s"), F.col("_open_sk"), start_ms, width_ms)
        .alias("open_price"),
        "high_price", "low_price",
        pick(F.col("_close_f"), F.col("_close_fk"), F.col("_close_s"), F.col("_close_sk"), start_ms, width_ms,
             latest=True).alias("close_price"),
        "volume", "trade_count",
        F.try_divide(F.col("_notional"), F.col("volume")).alias("vwap"),
    )


def taker_flow(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Volume of buyer-started and seller-started trades per symbol and window, and the buyers' share.

    The seller starts a trade whose buyer was the maker.  The three volumes add
    up to the candle's; the share is NULL without trades of a known side.
    """
    side = F.col("buyer_market_maker")
    part = lambda which: F.coalesce(F.sum(F.when(which, F.col("quantity"))), F.lit(0.0))
    flow = trades.groupBy(F.window("event_ts", width).alias("w"), "symbol").agg(
        part(~side).alias("buy_volume"), part(side).alias("sell_volume"), part(side.isNull()).alias("unknown_volume"))
    share = F.try_divide(F.col("buy_volume"), F.col("buy_volume") + F.col("sell_volume"))
    return flow.select(F.col("w.start").alias("window_start"), "symbol", "buy_volume", "sell_volume", "unknown_volume", share.alias("buy_share"))


_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def width_millis(width: str) -> int:
    """'1 minute', '5 minutes', '30 seconds', ... in milliseconds."""
    amount, unit = width.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_MS:
        raise ValueError(f"unsupported window width {width!r}")
    return int(amount) * _UNIT_MS[unit]


def _vwap_parts():
    both = F.col("vwap").isNotNull() & F.col("volume").isNotNull()
    return (F.when(both, F.col("vwap") * F.col("volume")), F.when(both, F.col("volume")))


def candle_states(candles: DataFrame, width_seconds: int) -> DataFrame:
    """Mergeable per-(bucket, symbol) state of 1-minute candles.

    The state carries the earliest/latest candle time with its open/close,
    extremes, sums and the two VWAP sums, so coarser buckets can be merged
    from finer states without going back to the 1-minute rows.
    """
    num, den = _vwap_parts()
    return candles.groupBy(floor_ts("window_start", width_seconds).alias("bucket"), "symbol").agg(
        F.min("window_start").alias("first_ts"),
        F.min_by("open_price", "window_start").alias("open"),
        F.max("window_start").alias("last_ts"),
        F.max_by("close_price", "window_start").alias("close"),
        F.max("high_price").alias("high"),
        F.min("low_price").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trades"),
        F.sum("vwap").alias("vwap_sum"),
        F.count("vwap").alias("vwap_n"),
        F.sum(num).alias("vw_num"),
        F.sum(den).alias("vw_den"),
    )


def _finish(states: DataFrame, *lead) -> DataFrame:
    return states.select(
        *lead, "bucket", "symbol", "open", "high", "low", "close", "volume", "trades",
        F.try_divide(F.col("vwap_sum"), F.col("vwap_n").cast("double")).alias("avg_vwap"),
        F.try_divide(F.col("vw_num"), F.col("vw_den")).alias("vwap"),
    )


def merge_states(states: DataFrame, group: list) -> DataFrame:
    """Merge candle states grouped by ``group`` (which must include bucket, symbol)."""
    return states.groupBy(*group).agg(
        F.min("first_ts").alias("first_ts"),
        F.min_by("open", "first_ts").alias("open"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("close", "last_ts").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.sum("vwap_sum").alias("vwap_sum"),
        F.sum("vwap_n").alias("vwap_n"),
        F.sum("vw_num").alias("vw_num"),
        F.sum("vw_den").alias("vw_den"),
    )


def rollup_candles(candles: DataFrame, interval: str = "5min") -> DataFrame:
    """Roll 1-minute candles into epoch-aligned UTC buckets of ``interval``.

    open = open of the earliest candle, close = close of the latest (NULL if
    that value is NULL), max high, min low, summed volume and trade_count
    (as trades), avg_vwap = plain mean of non-null vwap, vwap = volume-weighted
    over candles with both vwap and volume, NULL when that volume sums to 0.
    """
    return _finish(candle_states(candles, parse_interval(interval))).select(*ROLLUP_COLUMNS)


# Intervals materialized together, finest first; each divides the next.
MULTI_INTERVALS = ["15min", "1h", "4h", "1d"]


def multi_interval_candles(candles: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """Candles at several intervals in one job.

    The 1-minute candles are reduced once to states at the finest interval;
    every coarser interval is merged from those states (a fraction of the
    input), with one more shuffle for all intervals together.
    """
    intervals = intervals or MULTI_INTERVALS
    secs = [parse_interval(i) for i in intervals]
    finest = min(secs)
    if any(s % finest for s in secs):
        raise ValueError("every interval must be a multiple of the finest one")
    states = candle_states(candles, finest)
    targets = F.array(*[
        F.struct(F.lit(name).alias("interval"), floor_ts("bucket", s).alias("b"))
        for name, s in zip(intervals, secs)
    ])
    exploded = states.withColumn("_t", F.explode(targets)).withColumn("interval", F.col("_t.interval")) \
        .withColumn("bucket", F.col("_t.b")).drop("_t")
    merged = merge_states(exploded, ["interval", "bucket", "symbol"])
    return _finish(merged, "interval")
