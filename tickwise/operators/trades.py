"""Operators over decoded trade messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import MINUTE_MS, hour_of_ms, next_ms, ts_from_ms, utc_date
from tickwise.schemas import LEDGER_COLUMNS, TRADE_COLUMNS
from tickwise.sinks.tables import materialize


def ledger_rows(trades: DataFrame, now=None) -> DataFrame:
    """Stored-trade shape of valid trades (the ledger has no key; trade_id is not kept).

    time = trade_time as a millisecond timestamp, notional_value = price * quantity,
    ingested_at = ingestion_time as a timestamp, or ``now`` when that is NULL.
    """
    now_col = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    return trades.select(
        ts_from_ms("trade_time").alias("time"),
        "symbol", "price", "quantity",
        (F.col("price") * F.col("quantity")).alias("notional_value"),
        "buyer_market_maker",
        F.coalesce(ts_from_ms("ingestion_time"), now_col.cast("timestamp")).alias("ingested_at"),
    ).withColumn("date", utc_date("time")).select(*LEDGER_COLUMNS, "date")



def duplicate_deliveries(trades: DataFrame) -> DataFrame:
    """Trades delivered in two or more messages, with copy count and arrival span.

    ``conflicting`` is exact without comparing whole rows: the copies agree on
    a field iff it is NULL in all of them, or in none and min == max.
    """
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen")]
    others = [c for c in TRADE_COLUMNS if c not in ("symbol", "trade_id")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = trades.groupBy("symbol", "trade_id").agg(*aggs).where(F.col("copies") >= 2)
    differs = F.lit(False)
    for c in others:
        some_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))
        differs = differs | some_null | (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
    return grouped.select("symbol", "trade_id", "copies", "first_seen", "last_seen",
                          F.coalesce(differs, F.lit(False)).alias("conflicting"))


def first_arrivals(trades: DataFrame) -> DataFrame:
    """One copy per (symbol, trade_id): the first by (timestamp, partition, offset).

    A grouped ``min_by`` combines copies map-side, so a hot key never lands in
    one task as raw rows.
    """
    row = F.struct("topic", "partition", "offset", *TRADE_COLUMNS)
    order = F.struct("timestamp", "partition", "offset")
    return (trades.groupBy("symbol", "trade_id")
            .agg(F.min_by(row, order).alias("r"))
            .select("r.*"))


def late_trades(trades: DataFrame, delay_ms: int = 10_000, blocks: int | None = None) -> DataFrame:
    """Trades whose 1-minute window had closed under the watermark when they arrived.

    The watermark at a trade is the greatest trade_time of valid trades
    strictly earlier in arrival order (timestamp, partition, offset) minus
    ``delay_ms``.  The running maximum is a two-level scan over ``blocks``
    contiguous ranges of the arrival order, balanced by row count (range
    partitioning samples the keys, and ties in time are split by offset, so
    a burst of arrivals is spread too): a small table of per-range maxima
    gives each range the maximum before it, and a window inside each range
    gives the maximum before each row.  The decoded trades are materialized
    once, since both levels read them.
    """
    spark = trades.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = trades.select("topic", "partition", "offset", "symbol", "trade_id", "trade_time", "timestamp")
    t = materialize(t.repartitionByRange(n, "timestamp", "partition", "offset")
                    .withColumn("block", F.spark_partition_id()), "late_trades")
    block_max = t.groupBy("block").agg(F.max("trade_time").alias("bmax"))
    prior = block_max.select(
        "block",
        F.max("bmax").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    within = Window.partitionBy("block").orderBy("timestamp", "partition", "offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = t.withColumn("inside", F.max("trade_time").over(within)).join(prior, "block")
    watermark = F.try_subtract(F.greatest("before", "inside"), F.lit(delay_ms))
    window_end = next_ms("trade_time", MINUTE_MS)
    return (scanned.withColumn("watermark", watermark)
            .where(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
            .select("topic", "partition", "offset", "symbol", "trade_id", "trade_time", "watermark"))


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    For percent p the answer is the smallest v with at least ceil(p*n/100)
    values <= v.  Values are first counted per (group, value) with map-side
    combining, so the ordered scan runs over distinct values only, however
    many rows a group holds.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group)
    hist = hist.withColumn("_n", F.sum("_c").over(w)).withColumn(
        "_cum", F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [F.first("_n").alias("n"), F.max(value).alias(f"{value}_max")]
    for name, p in percents.items():
        need = F.floor((F.col("_n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return hist.groupBy(*group).agg(*aggs)


def ingestion_lag(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of trade_time: count, exact p50/p99 and max of
    ingestion_time - trade_time (ms)."""
    lag = trades.where(F.col("ingestion_time").isNotNull()).select(
        "symbol", hour_of_ms("trade_time").alias("hour"),
        F.try_subtract("ingestion_time", "trade_time").alias("lag")).where(F.col("lag").isNotNull())
    stats = nearest_rank_percentiles(lag, ["symbol", "hour"], "lag", {"lag_p50_ms": 50, "lag_p99_ms": 99})
    return stats.select("symbol", "hour", F.col("n").alias("trades"), "lag_p50_ms", "lag_p99_ms",
                        F.col("lag_max").alias("lag_max_ms"))


def top_by_notional(trades: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC hour, the ``n`` symbols with the greatest notional (ties by symbol)."""
    per = trades.groupBy(hour_of_ms("trade_time").alias("hour"), "symbol").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("notional"),
        F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("hour").orderBy(F.desc("notional"), F.asc("symbol"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("hour", F.col("rank").cast("int").alias("rank"), "symbol", "notional", "trades"))


def quantity_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q50/q90/q99 of trade quantity per symbol (mergeable sketch,
    rank error about 1/accuracy), with the exact trade count."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "symbol", "trades", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"))


def distinct_trades_per_hour(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact message count and a HyperLogLog estimate of distinct
    (symbol, trade_id), never above the message count."""
    agg = trades.groupBy(hour_of_ms("trade_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(F.struct("symbol", "trade_id"), rsd).alias("_est"))
    return agg.select("hour", "messages", F.least("_est", "messages").alias("distinct_trades"))
