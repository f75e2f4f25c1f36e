"""Data-quality checks over stored candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import CANDLE_KEY

MINUTE_US = 60_000_000
DAY_MINUTES = 1440


def candle_constraint_violations(candles: DataFrame) -> DataFrame:
    """Rows breaking NOT NULL on window_start/window_end/symbol ('null_column')
    or sharing a (window_start, symbol) key ('duplicate_key'), counted per key."""
    null_cols = F.col("window_start").isNull() | F.col("window_end").isNull() | F.col("symbol").isNull()
    per_key = candles.groupBy("window_start", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(null_cols, 1)).alias("null_rows"))
    nulls = per_key.where(F.col("null_rows") > 0).select(
        "window_start", "symbol", F.lit("null_column").alias("reason"), F.col("null_rows").alias("rows"))
    dups = per_key.where(F.col("window_start").isNotNull() & F.col("symbol").isNotNull()
                         & (F.col("rows") >= 2)).select(
        "window_start", "symbol", F.lit("duplicate_key").alias("reason"), "rows")
    return nulls.unionByName(dups)


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Runs of missing minutes between each symbol's first and last candle.

    gap_start = first missing minute, gap_end = next minute with a row,
    missing_minutes = their difference.  Gaps inside a UTC day come from a
    window over (symbol, day); gaps across days from a small per-(symbol,
    day) table of first/last minutes, so no symbol is scanned by one task.
    """
    minutes = candles.where(F.col("window_start").isNotNull() & F.col("symbol").isNotNull()).select(
        "symbol", F.floor(F.unix_micros("window_start") / F.lit(MINUTE_US)).cast("long").alias("m")).distinct()
    minutes = minutes.withColumn("day", F.floor(F.col("m") / DAY_MINUTES).cast("long"))
    w = Window.partitionBy("symbol", "day").orderBy("m")
    whole_day = Window.partitionBy("symbol", "day")
    # one shuffle by (symbol, day) serves both kinds of gap
    scanned = minutes.select("symbol", "day", "m", F.lead("m").over(w).alias("nxt"),
                             F.min("m").over(whole_day).alias("first"), F.max("m").over(whole_day).alias("last"))
    inside = scanned.where(F.col("nxt") - F.col("m") > 1) \
        .select("symbol", (F.col("m") + 1).alias("gs"), F.col("nxt").alias("ge"))
    days = scanned.where(F.col("m") == F.col("first")).select("symbol", "day", "first", "last")
    dw = Window.partitionBy("symbol").orderBy("day")
    across = days.withColumn("nxt", F.lead("first").over(dw)).where(F.col("nxt") - F.col("last") > 1) \
        .select("symbol", (F.col("last") + 1).alias("gs"), F.col("nxt").alias("ge"))
    gaps = inside.unionByName(across)
    return gaps.select("symbol", _minute_ts("gs").alias("gap_start"), _minute_ts("ge").alias("gap_end"),
                       (F.col("ge") - F.col("gs")).alias("missing_minutes"))


def _minute_ts(c: str):
    return F.timestamp_micros(F.col(c) * F.lit(MINUTE_US))


def _differs(a, b, relative: float = 1e-9):
    """NULL against non-NULL differs; doubles differ beyond a relative tolerance."""
    both = a.isNotNull() & b.isNotNull()
    one = a.isNull() != b.isNull()
    far = F.abs(a - b) > F.lit(relative) * F.greatest(F.abs(a), F.abs(b))
    return one | (both & far)


def reconcile_candles(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys that disagree between stored and recomputed candles:
    'missing_stored', 'missing_computed' or 'different'."""
    s = stored.select(*CANDLE_KEY, *[F.col(c).alias(f"s_{c}") for c in
                                     ["open_price", "high_price", "low_price", "close_price", "volume",
                                      "trade_count", "vwap"]], F.lit(True).alias("_s"))
    c = computed.select(*CANDLE_KEY, *[F.col(x).alias(f"c_{x}") for x in
                                       ["open_price", "high_price", "low_price", "close_price", "volume",
                                        "trade_count", "vwap"]], F.lit(True).alias("_c"))
    j = s.join(c, CANDLE_KEY, "full")
    diff = F.lit(False)
    for name in ["open_price", "high_price", "low_price", "close_price", "volume", "vwap"]:
        diff = diff | _differs(F.col(f"s_{name}"), F.col(f"c_{name}"))
    tc_s, tc_c = F.col("s_trade_count"), F.col("c_trade_count")
    diff = diff | (tc_s.isNull() != tc_c.isNull()) | F.coalesce(tc_s != tc_c, F.lit(False))
    status = (F.when(F.col("_s").isNull(), F.lit("missing_stored"))
              .when(F.col("_c").isNull(), F.lit("missing_computed"))
              .when(diff, F.lit("different")))
    return j.select(*CANDLE_KEY, status.alias("status")).where(F.col("status").isNotNull()).distinct()
