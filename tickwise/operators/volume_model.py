"""A learned volume-anomaly model, retrained from stored candles.

The model describes the usual 1-minute volume of each symbol by UTC hour of
day on a log scale, with robust statistics (median and median absolute
deviation, from mergeable quantile sketches), and learns per symbol the
robust z-score above which a candle counts as anomalous: a high quantile of
the training z-scores.  Hours with too few candles fall back to the
symbol's all-day statistics.  Training is three grouped aggregations; no
symbol's candles are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scale factor making the median absolute deviation estimate a standard
# deviation for normally distributed data.
MAD_TO_SD = 1.4826


def _log_volume() -> Column:
    return F.log1p(F.col("volume"))


def _hour_of_day() -> Column:
    return (F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000)) % 24).cast("int")


def _robust_stats(df: DataFrame, group: list[str], accuracy: int) -> DataFrame:
    med = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("x", 0.5, accuracy).alias("median"))
    dev = df.join(med, group).select(*group, F.abs(F.col("x") - F.col("median")).alias("d"))
    mad = dev.groupBy(*group).agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    return med.join(mad, group)


def train_volume_model(candles: DataFrame, min_count: int = 30, quantile: float = 0.995,
                       floor_threshold: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Fit the model: one row per (symbol, hour_of_day) with count, median and
    MAD of log(1 + volume), the scale used, and the symbol's learned threshold."""
    base = candles.where(F.col("volume").isNotNull() & (F.col("volume") >= 0)).select(
        "symbol", "window_start", _hour_of_day().alias("hour_of_day"), _log_volume().alias("x"))
    hourly = _robust_stats(base, ["symbol", "hour_of_day"], accuracy)
    daily = _robust_stats(base, ["symbol"], accuracy).select(
        "symbol", F.col("n").alias("n_all"), F.col("median").alias("median_all"), F.col("mad").alias("mad_all"))
    use_hour = F.col("n") >= min_count
    stats = hourly.join(daily, "symbol").select(
        "symbol", "hour_of_day", "n",
        F.when(use_hour, F.col("median")).otherwise(F.col("median_all")).alias("median"),
        F.when(use_hour, F.col("mad")).otherwise(F.col("mad_all")).alias("mad"))
    scale = F.greatest(F.col("mad") * MAD_TO_SD, F.lit(1e-9))
    z = base.join(stats, ["symbol", "hour_of_day"]).select(
        "symbol", ((F.col("x") - F.col("median")) / scale).alias("z"))
    thresholds = z.groupBy("symbol").agg(F.percentile_approx("z", quantile, accuracy).alias("q"))
    return stats.join(thresholds, "symbol").select(
        "symbol", "hour_of_day", F.col("n").alias("training_candles"), F.col("median").alias("log_volume_median"),
        F.col("mad").alias("log_volume_mad"), scale.alias("scale"),
        F.greatest(F.col("q"), F.lit(floor_threshold)).alias("threshold"))


def score_volumes(candles: DataFrame, model: DataFrame) -> DataFrame:
    """Robust z-score of each candle's volume under the model, and whether it
    exceeds the symbol's learned threshold."""
    c = candles.where(F.col("volume").isNotNull() & (F.col("volume") >= 0)).withColumn(
        "hour_of_day", _hour_of_day())
    m = model.select("symbol", "hour_of_day", "log_volume_median", "scale", "threshold")
    scored = c.join(m, ["symbol", "hour_of_day"]).withColumn(
        "score", (_log_volume() - F.col("log_volume_median")) / F.col("scale"))
    return scored.select("window_start", "window_end", "symbol", "close_price", "volume", "score", "threshold",
                         (F.col("score") > F.col("threshold")).alias("anomalous"))
