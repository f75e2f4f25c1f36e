"""Views that join several feeds: hourly asset profiles, posts around anomalies, feed quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_trades
from tickwise.functions.timecols import floor_ts, hour_of_ms, ts_from_ms, utc_date
from tickwise.operators.candles import rollup_candles
from tickwise.operators.frames import classify_frames
from tickwise.operators.market import unusable_response


def hourly_profile(candles: DataFrame, records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Price, mentions and market value of each asset and UTC hour that any of the three feeds knows.

    ``records`` has one row per post and mentioned symbol, ``snapshots`` one per
    coin and poll.  Each feed is reduced to hours first, so only these small
    tables meet.
    """
    keys = ["symbol", "hour"]
    change = (F.try_divide(F.col("close"), F.col("open")) - 1) * 100
    prices = rollup_candles(candles, "1h").select("symbol", F.col("bucket").alias("hour"), "open", "close", "volume", change.alias("return_pct"))
    posts = (records.select("symbol", floor_ts(F.timestamp_seconds("created_utc"), 3600).alias("hour"), "post_id").distinct()
             .groupBy(*keys).agg(F.count("post_id").alias("mentions")))
    newest = F.max(F.struct("polled_at", "market_cap"))["market_cap"]
    caps = snapshots.groupBy("symbol", hour_of_ms("polled_at").alias("hour")).agg(newest.alias("market_cap"))
    parts = prices.unionByName(posts, allowMissingColumns=True).unionByName(caps, allowMissingColumns=True)
    values = ["open", "close", "volume", "return_pct", "mentions", "market_cap"]
    return parts.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values]).fillna(0, ["mentions"])


def posts_before_anomalies(anomalies: DataFrame, records: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Each anomaly with the posts about its symbol from the ``lookback_minutes`` before it.

    Posts and anomalies meet in time slots as long as the lookback, two for each
    anomaly, so a busy symbol is spread over its slots.  An anomaly without posts
    has one row with NULLs.
    """
    width = lookback_minutes * 60
    posts = records.groupBy("symbol", "post_id").agg(F.min(F.timestamp_seconds("created_utc")).alias("created_at"),
                                                     F.max("score").alias("post_score"), F.min(F.struct("title", "url")).alias("t"))
    posts = posts.select(floor_ts("created_at", width).alias("_slot"), "symbol", "post_id", "created_at", "post_score", "t.title", "t.url")
    since = F.timestamp_micros(F.unix_micros("detected_at") - width * 1_000_000)
    key = ["detected_at", "symbol", "anomaly_score"]
    near = (anomalies.select(*key, since.alias("_since"), F.explode(F.array(floor_ts(since, width), floor_ts("detected_at", width))).alias("_slot"))
            .join(posts, ["symbol", "_slot"]).where((F.col("created_at") >= F.col("_since")) & (F.col("created_at") < F.col("detected_at"))))
    found = near.select(*key, "post_id", "created_at", "post_score", "title", "url")
    return anomalies.select(*key).join(found.drop("anomaly_score"), ["detected_at", "symbol"], "left")


def _bad_candle() -> Column:
    """Negative volume, or prices outside the candle's range; comparisons with NULL don't count."""
    faults = ["volume < 0", "low_price > high_price", "open_price < low_price", "open_price > high_price", "close_price < low_price",
              "close_price > high_price"]
    return F.coalesce(F.expr(" OR ".join(faults)), F.lit(False))


def feed_quality(messages: DataFrame, frames: DataFrame, responses: DataFrame, candles: DataFrame) -> DataFrame:
    """Rows and unusable rows of each feed per UTC date of arrival (candles: of their minute).

    Each row is judged where it is read and counts once, whatever is wrong with it.
    """
    feeds = {
        "trade_messages": decode_trades(messages, keep=["timestamp"]).select(utc_date("timestamp").alias("date"), (~F.col("valid")).alias("bad")),
        "exchange_frames": classify_frames(frames).select(utc_date("received_at").alias("date"), F.col("reason").isNotNull().alias("bad")),
        "market_responses": responses.select(utc_date(ts_from_ms("polled_at")).alias("date"), unusable_response().alias("bad")),
        "minute_candles": candles.select(utc_date("window_start").alias("date"), _bad_candle().alias("bad")),
    }
    counts = [rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.count_if("bad").alias("bad_rows")).select(F.lit(feed).alias("feed"), "*")
              for feed, rows in feeds.items()]
    return reduce(DataFrame.unionByName, counts).withColumn("bad_share", F.col("bad_rows") / F.col("rows"))
