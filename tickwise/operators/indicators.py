"""Volume z-score anomalies and Wilder RSI over stored 1-minute candles.

Both are per-symbol sequence computations.  Neither sends a whole symbol's
history to one task: rows are partitioned by (symbol, UTC day).  The volume
baseline copies the last ``lookback`` of each day into the next day's
partition as context; RSI treats Wilder smoothing as a linear recurrence,
evaluates it inside each day block with cumulative sums, and chains the
blocks through a small per-(symbol, day) summary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sinks.tables import materialize

DAY_US = 86_400_000_000


def _day(ts_col: str = "window_start"):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(DAY_US)).cast("long")


def volume_baseline(candles: DataFrame, lookback_minutes: int = 30, min_count: int = 10) -> DataFrame:
    """Every candle with non-null volume and its trailing baseline.

    baseline = same symbol, non-null volume, window_start in
    [own start - lookback, own start) (the candle itself and any copy at the
    same start excluded; missing minutes are not filled).  z is set when the
    baseline has at least ``min_count`` candles and a positive sample
    standard deviation.
    """
    lookback_us = lookback_minutes * 60_000_000
    if lookback_us > DAY_US:
        raise ValueError("lookback longer than a day is not supported")
    base = candles.where(F.col("volume").isNotNull()).select(
        "symbol", "window_start", "window_end", "close_price", "volume",
        F.unix_micros("window_start").alias("_us"), _day().alias("_own_day"))
    # each candle belongs to its own day; the last `lookback` of a day is also
    # context for the next day -- emitted from the same scan
    in_tail = F.col("_us") >= (F.col("_own_day") + 1) * F.lit(DAY_US) - F.lit(lookback_us)
    days = F.when(in_tail, F.array(F.col("_own_day"), F.col("_own_day") + 1)).otherwise(F.array(F.col("_own_day")))
    rows = base.withColumn("_day", F.explode(days)).withColumn("_own", F.col("_day") == F.col("_own_day"))
    w = Window.partitionBy("symbol", "_day").orderBy("_us").rangeBetween(-lookback_us, -1)
    framed = rows.select(
        "*",
        F.count("volume").over(w).alias("baseline_count"),
        F.avg("volume").over(w).alias("baseline_mean"),
        F.stddev_samp("volume").over(w).alias("baseline_sd"),
    ).where("_own")
    z = F.when((F.col("baseline_count") >= min_count) & (F.col("baseline_sd") > 0),
               (F.col("volume") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return framed.select("window_start", "window_end", "symbol", "close_price", "volume",
                         "baseline_count", "baseline_mean", "baseline_sd", z.alias("z"))


def volume_zscores(candles: DataFrame, lookback_minutes: int = 30, min_count: int = 10) -> DataFrame:
    """window_start, symbol, volume, baseline_count/mean/sd and z for every candle."""
    return volume_baseline(candles, lookback_minutes, min_count).select(
        "window_start", "symbol", "volume", "baseline_count", "baseline_mean", "baseline_sd", "z")


def volume_anomalies(candles: DataFrame, threshold: float = 3.0, lookback_minutes: int = 30,
                     min_count: int = 10) -> DataFrame:
    """Candles whose volume is more than ``threshold`` sample deviations above
    the trailing mean: detected_at = window_end, anomaly_score = z."""
    b = volume_baseline(candles, lookback_minutes, min_count)
    return b.where(F.col("z") > threshold).select(
        F.col("window_end").alias("detected_at"), "symbol",
        F.col("z").alias("anomaly_score"), "close_price", "volume")


def volume_alerts(anomalies: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One alert per lasting spike: anomalies of a symbol at most ``gap_minutes`` after the one before.

    ``symbol, opened_at, last_seen_at, anomalies, peak_score``.  Anomalies are few
    (well under 1% of the candles), so a symbol's are ordered together.
    """
    in_time = Window.partitionBy("symbol").orderBy("detected_at")
    at = F.unix_micros("detected_at")
    opens = F.coalesce(at - F.lag(at).over(in_time) > gap_minutes * 60_000_000, F.lit(True))
    marked = anomalies.select("symbol", "detected_at", "anomaly_score", opens.alias("_opens"))
    run = F.max(F.when(F.col("_opens"), F.col("detected_at"))).over(in_time)
    return marked.withColumn("opened_at", run).groupBy("symbol", "opened_at").agg(
        F.max("detected_at").alias("last_seen_at"), F.count(F.lit(1)).alias("anomalies"), F.max("anomaly_score").alias("peak_score"))


# -- RSI ---------------------------------------------------------------------

RSI_STATE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("changes", T.LongType()),
    T.StructField("avg_gain", T.DoubleType()),
    T.StructField("avg_loss", T.DoubleType()),
    T.StructField("last_close", T.DoubleType()),
    T.StructField("last_window_start", T.TimestampType()),
])

def _chain_blocks(ends: DataFrame, ln_a) -> DataFrame:
    """Per symbol, walk its day blocks in day order and give the smoothed
    averages entering each block: c_next = a^k * c + p_end.

    This is the only sequential step; it runs on one small summary row per
    (symbol, day) -- bounded by the days of history, not by candles -- with
    a JVM-side ``aggregate`` over the symbol's sorted block list.
    """
    per_symbol = ends.groupBy("symbol").agg(
        F.first("base_g").alias("base_g"), F.first("base_l").alias("base_l"),
        F.array_sort(F.collect_list(F.struct("_day", "_k", "_pend_g", "_pend_l"))).alias("blocks"))
    init = F.struct(F.col("base_g").alias("g"), F.col("base_l").alias("l"),
                    F.array().cast("array<struct<_day:bigint,c_g:double,c_l:double>>").alias("out"))

    def step(acc, x):
        f = F.exp(ln_a * x["_k"])
        entry = F.struct(x["_day"].alias("_day"), acc["g"].alias("c_g"), acc["l"].alias("c_l"))
        return F.struct((f * acc["g"] + x["_pend_g"]).alias("g"), (f * acc["l"] + x["_pend_l"]).alias("l"),
                        F.concat(acc["out"], F.array(entry)).alias("out"))

    chained = per_symbol.select("symbol", F.explode(F.aggregate("blocks", init, step)["out"]).alias("c"))
    return chained.select("symbol", F.col("c._day").alias("_day"), F.col("c.c_g").alias("c_g"),
                          F.col("c.c_l").alias("c_l"))


def rsi_scan(candles: DataFrame, state: DataFrame | None = None, period: int = 14):
    """Wilder RSI of each symbol's closes, continuing from carried ``state``.

    Returns (rows, new_state).  rows: symbol, window_start, close_price, rsi
    for every candle with a non-null close.  Change x = close - previous
    close; the first ``period`` changes seed the average gain/loss with
    their mean, later ones update avg = ((period-1)*avg + value)/period.
    rsi = 100*gain/(gain+loss), 50 when both are 0, NULL for the first
    ``period`` candles.  ``state`` (RSI_STATE_SCHEMA) holds, per symbol, the
    number of changes seen, the averages (running means during warm-up) and
    the last close, so a later run continues exactly.
    """
    spark = candles.sparkSession
    if state is None:
        state = spark.createDataFrame([], RSI_STATE_SCHEMA)
    a = (period - 1) / period
    b = 1.0 / period
    ln_a = F.lit(math.log(a))

    # Blocks are days, or shorter where a^-k of a day of minutes would leave the range of a double.
    block_us = min(DAY_US, int(600 / -math.log(a)) * 60_000_000)
    rows = candles.where(F.col("close_price").isNotNull()).select(
        "symbol", "window_start", "close_price",
        F.floor(F.unix_micros("window_start") / F.lit(block_us)).cast("long").alias("_day"))
    st = state.select("symbol", F.col("changes").alias("n0"), F.col("avg_gain").alias("g0"),
                      F.col("avg_loss").alias("l0"), F.col("last_close").alias("close0"))

    # Day blocks: global change index of each block's first row.
    blocks = rows.groupBy("symbol", "_day").agg(
        F.count(F.lit(1)).alias("_nb"), F.max_by("close_price", "window_start").alias("_last"))
    bw = Window.partitionBy("symbol").orderBy("_day")
    blocks = blocks.join(st, "symbol", "left").select(
        "symbol", "_day", "n0", "g0", "l0",
        (F.when(F.col("close0").isNotNull(), F.col("n0") + 1).otherwise(F.lit(0))
         + F.coalesce(F.sum("_nb").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("_r0"),
        F.coalesce(F.lag("_last").over(bw), F.col("close0")).alias("_prev_last"))

    # Change index, gain and loss of every row, computed inside its day block.
    iw = Window.partitionBy("symbol", "_day").orderBy("window_start")
    rows = rows.join(blocks, ["symbol", "_day"]).select(
        "symbol", "_day", "window_start", "close_price", "n0", "g0", "l0", "_r0",
        (F.col("_r0") + F.row_number().over(iw) - 1).alias("r"),
        F.coalesce(F.lag("close_price").over(iw), F.col("_prev_last")).alias("_prev"))
    x = F.col("close_price") - F.col("_prev")
    rows = rows.withColumn("g", F.greatest(x, F.lit(0.0))).withColumn("l", F.greatest(-x, F.lit(0.0)))
    # Every later step reads these indexed rows; materialize them once in the
    # checkpoint folder instead of recomputing the windows for each reader.
    rows = materialize(rows, "rsi_rows")

    # Warm-up: running means of the first `period` changes (the seed is the last).
    n0 = F.coalesce(F.col("n0"), F.lit(0))
    warm = rows.where((F.col("r") >= 1) & (F.col("r") <= period))
    ww = Window.partitionBy("symbol").orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    warm = warm.select(
        "symbol", "window_start", "close_price", "r",
        ((n0 * F.coalesce(F.col("g0"), F.lit(0.0)) + F.sum("g").over(ww)) / F.col("r")).alias("wg"),
        ((n0 * F.coalesce(F.col("l0"), F.lit(0.0)) + F.sum("l").over(ww)) / F.col("r")).alias("wl"))
    seeds = warm.where(F.col("r") == period).select("symbol", F.col("wg").alias("seed_g"),
                                                     F.col("wl").alias("seed_l"))

    # Recursion base per symbol: the seed, or the carried averages past warm-up.
    base = (st.join(seeds, "symbol", "full")
            .select("symbol",
                    F.when(F.coalesce(F.col("n0"), F.lit(0)) >= period, F.col("n0")).otherwise(F.lit(period)).alias("base_r"),
                    F.when(F.coalesce(F.col("n0"), F.lit(0)) >= period, F.col("g0")).otherwise(F.col("seed_g")).alias("base_g"),
                    F.when(F.coalesce(F.col("n0"), F.lit(0)) >= period, F.col("l0")).otherwise(F.col("seed_l")).alias("base_l"))
            .where(F.col("base_g").isNotNull()))

    # Inside a block, step k of the recursion: avg_k = a^k * (carry + sum_j b*x_j*a^-j).
    rec = rows.join(base, "symbol").where(F.col("r") > F.col("base_r"))
    k = F.col("r") - F.greatest(F.col("_r0"), F.col("base_r") + 1) + 1
    rec = rec.withColumn("_k", k)
    inv = F.exp(-ln_a * F.col("_k"))
    rec = rec.withColumn("_tg", F.lit(b) * F.col("g") * inv).withColumn("_tl", F.lit(b) * F.col("l") * inv)
    cw = Window.partitionBy("symbol", "_day").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    rec = rec.withColumn("_cg", F.sum("_tg").over(cw)).withColumn("_cl", F.sum("_tl").over(cw))

    ends = rec.groupBy("symbol", "_day").agg(
        F.max("_k").alias("_k"), F.sum("_tg").alias("_sg"), F.sum("_tl").alias("_sl"))
    ends = ends.join(base.select("symbol", "base_g", "base_l"), "symbol").select(
        "symbol", "_day", "_k", "base_g", "base_l",
        (F.exp(ln_a * F.col("_k")) * F.col("_sg")).alias("_pend_g"),
        (F.exp(ln_a * F.col("_k")) * F.col("_sl")).alias("_pend_l"))
    carries = _chain_blocks(ends, ln_a)

    decay = F.exp(ln_a * F.col("_k"))
    rec = rec.join(carries, ["symbol", "_day"]).select(
        "symbol", "window_start", "close_price", "r",
        (decay * (F.col("c_g") + F.col("_cg"))).alias("ag"),
        (decay * (F.col("c_l") + F.col("_cl"))).alias("al"))

    # every row is in exactly one of: no change yet (r = 0), warm-up
    # (1 <= r <= period) or recursion (r > base); a union needs no join
    early = rows.where(F.col("r") == 0).select(
        "symbol", "window_start", "close_price", "r", F.lit(None).cast("double").alias("ag"),
        F.lit(None).cast("double").alias("al"))
    out = early.unionByName(warm.select("symbol", "window_start", "close_price", "r", F.col("wg").alias("ag"),
                                        F.col("wl").alias("al"))).unionByName(rec)
    total = F.col("ag") + F.col("al")
    rsi = (F.when(F.col("r") < period, F.lit(None).cast("double"))
           .when(total == 0, F.lit(50.0))
           .otherwise(F.lit(100.0) * F.col("ag") / total))
    result = out.select("symbol", "window_start", "close_price", rsi.alias("rsi"),
                        "r", "ag", "al")

    fresh = result.groupBy("symbol").agg(
        F.max("r").alias("changes"), F.max_by("ag", "r").alias("avg_gain"), F.max_by("al", "r").alias("avg_loss"),
        F.max_by("close_price", "r").alias("last_close"), F.max_by("window_start", "r").alias("last_window_start"))
    kept = state.join(fresh.select("symbol"), "symbol", "left_anti")
    new_state = fresh.unionByName(kept)
    return result.select("symbol", "window_start", "close_price", "rsi"), new_state


def rsi_trades(series: DataFrame, buy_below: float = 30, sell_above: float = 70) -> DataFrame:
    """What buying below and selling above the given RSI would have earned, one row per purchase.

    A symbol holds one position at most: of several buy signals in a row the
    first one counts, and so of sell signals.  Only candles with a signal are
    ordered by symbol.  An open position has no sale and no return.
    """
    buys = F.when(F.col("rsi") < buy_below, True).when(F.col("rsi") > sell_above, False)
    signals = series.select("symbol", "window_start", "close_price", buys.alias("_buy")).where(F.col("_buy").isNotNull())
    in_time = Window.partitionBy("symbol").orderBy("window_start")
    turns = signals.withColumn("_before", F.lag("_buy").over(in_time)).where(~F.col("_buy").eqNullSafe(F.col("_before")))
    sale = F.lead(F.struct("window_start", "close_price")).over(in_time)
    return turns.withColumn("_sale", sale).where("_buy").select(
        "symbol", F.col("window_start").alias("bought_at"), F.col("close_price").alias("buy_price"), F.col("_sale.window_start").alias("sold_at"),
        F.col("_sale.close_price").alias("sell_price"),
        ((F.try_divide(F.col("_sale.close_price"), F.col("close_price")) - 1) * 100).alias("return_pct"))


def rsi(candles: DataFrame, period: int = 14) -> DataFrame:
    """Wilder RSI of every candle with a non-null close (full recomputation)."""
    rows, _ = rsi_scan(candles, None, period)
    return rows
