"""Trade-message jobs: decoding, validation, deduplication, ledger and stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_trades, reject_reason, valid_trades
from tickwise.functions.timecols import as_utc, floor_ts, next_ms, ts_lit
from tickwise.operators import trades as T
from tickwise.plans import defaults as D
from tickwise.schemas import LEDGER_COLUMNS, TRADE_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src
from tickwise.sources.topic import from_offsets


def ledger_sort() -> list:
    """The ledger is ordered by symbol, then newest first, inside each date."""
    return ["symbol", F.desc("time")]


def decode_trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every trade message decoded into the eight typed fields, event_ts and validity."""
    d = decode_trades(src.trade_messages(spark, root))
    return d.select("topic", "partition", "offset", *TRADE_COLUMNS, "event_ts", "valid")


def check_trade_constraints(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Messages breaking the stored trade's NOT NULL rules with their first
    reason, written to a quarantine table (partitioned by arrival date)."""
    d = decode_trades(src.trade_messages(spark, root), keep=["topic", "partition", "offset", "timestamp"])
    rejects = d.where(~F.col("valid")).select("topic", "partition", "offset", "timestamp",
                                               reject_reason().alias("reason"))
    path = quarantine or f"{run_dir(spark, 'trade_quarantine')}/rejected_trades"
    TB.write_quarantine(rejects, path, "timestamp")
    return spark.read.parquet(path).select("topic", "partition", "offset", "reason")


def deduplicated_trades(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each valid (symbol, trade_id): the first to arrive."""
    t = valid_trades(src.trade_messages(spark, root), keep=["topic", "partition", "offset", "timestamp"])
    return T.first_arrivals(t)


def duplicate_trade_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Trades delivered more than once, with copies, arrival span and conflicts."""
    t = valid_trades(src.trade_messages(spark, root), keep=["timestamp"])
    return T.duplicate_deliveries(t)


def late_trade_report(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """Trades arriving after the watermark had closed their 1-minute window."""
    t = valid_trades(src.trade_messages(spark, root), keep=["topic", "partition", "offset", "timestamp"])
    return T.late_trades(t, delay_ms)


def ingestion_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50/p99/max ingestion lag per symbol and UTC hour."""
    return T.ingestion_lag(valid_trades(src.trade_messages(spark, root), keep=[]))


def top_symbols_by_notional(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten most traded symbols by notional value in each UTC hour."""
    return T.top_by_notional(valid_trades(src.trade_messages(spark, root), keep=[]), n)


def trade_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 trade quantity per symbol."""
    return T.quantity_quantiles(valid_trades(src.trade_messages(spark, root), keep=[]))


def distinct_trades_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Messages and estimated distinct trades per UTC hour."""
    return T.distinct_trades_per_hour(valid_trades(src.trade_messages(spark, root), keep=[]))


def build_ledger(spark: SparkSession, root: str, path: str, now=None) -> str:
    """Write every valid trade message into a ledger table at ``path``,
    partitioned by UTC date of time and sorted by symbol, time descending."""
    messages = src.trade_messages(spark, root)
    stamp = D.latest_arrival(messages) if now is None else ts_lit(now)
    # Laying rows out in ranges reads them twice, so the messages are decoded once before.
    rows = TB.materialize(T.ledger_rows(valid_trades(messages, keep=[]), stamp), "ledger_rows")
    return TB.create_table(rows, path, "time", ledger_sort())


def trade_ledger_write(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Write the trade ledger; returns the written table."""
    path = build_ledger(spark, root, f"{run_dir(spark, 'trade_ledger')}/raw_trades", now)
    return TB.read_table(spark, path).select(*LEDGER_COLUMNS)


def trade_ledger_retention(spark: SparkSession, root: str, now=None, keep_days: float = 7) -> DataFrame:
    """Write the ledger, then apply the retention policy (default 7 days)."""
    messages = src.trade_messages(spark, root)
    now = D.latest_arrival_value(messages) if now is None else as_utc(now)
    path = build_ledger(spark, root, f"{run_dir(spark, 'trade_ledger')}/raw_trades", now)
    TB.apply_retention(spark, path, "time", now, dt.timedelta(days=keep_days), ledger_sort())
    return TB.read_table(spark, path).select(*LEDGER_COLUMNS)


def scan_ledger(spark: SparkSession, path: str, symbol: str, start, end) -> DataFrame:
    """One symbol's ledger rows with start <= time < end, newest first.

    The date predicate prunes partitions; symbol and time reach the Parquet
    reader as pushed filters over files sorted by symbol and time.
    """
    lo, hi = as_utc(start), as_utc(end)
    days = []
    d = lo.date()
    while d <= (hi - dt.timedelta(microseconds=1)).date():
        days.append(d)
        d += dt.timedelta(days=1)
    t = TB.read_table(spark, path).where(F.col(TB.PARTITION).isin(days) & (F.col("symbol") == symbol)
                                       & (F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
    return t.select(*LEDGER_COLUMNS).orderBy(F.desc("time"))


def ledger_symbol_range_scan(spark: SparkSession, root: str, symbol: str = "BTCUSDT", start=None,
                             end=None) -> DataFrame:
    """Write the ledger, then look up one symbol's trades in [start, end)
    (default: the last hour of arrivals)."""
    messages = src.trade_messages(spark, root)
    if start is None or end is None:
        end = D.latest_arrival_value(messages)
        start = end - dt.timedelta(hours=1)
    path = build_ledger(spark, root, f"{run_dir(spark, 'trade_ledger')}/raw_trades")
    return scan_ledger(spark, path, symbol, start, end)


def topic_replay_from_offsets(spark: SparkSession, root: str, starting="earliest") -> DataFrame:
    """Messages of the trade topic from ``starting`` offsets ('earliest',
    'latest' or a partition -> offset map)."""
    return from_offsets(src.trade_messages(spark, root), starting)


def stream_late_drop_count(spark: SparkSession, root: str, width_seconds: int = 30) -> DataFrame:
    """batch_start, trades, watermark, dropped: trades the candle stream drops per micro-batch.

    A micro-batch holds the messages of one interval of broker time.  Its
    watermark is the greatest trade time of all earlier batches less 10 s; a
    trade is dropped if its minute ended by then.  Trades are counted per batch
    and minute, so only that small table is ordered in time.
    """
    trades = valid_trades(src.trade_messages(spark, root), keep=["timestamp"])
    minutes = trades.groupBy(floor_ts("timestamp", width_seconds).alias("batch_start"),
                             next_ms("trade_time", 60_000).alias("minute_end")).agg(
        F.count(F.lit(1)).alias("n"), F.max("trade_time").alias("newest"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    batches = minutes.groupBy("batch_start").agg(F.max("newest").alias("newest")).select(
        "batch_start", F.try_subtract(F.max("newest").over(earlier), F.lit(10_000)).alias("watermark"))
    late = F.when(F.col("minute_end") <= F.col("watermark"), F.col("n")).otherwise(0)
    return minutes.join(batches, "batch_start").groupBy("batch_start").agg(
        F.sum("n").alias("trades"), F.first("watermark").alias("watermark"), F.sum(late).alias("dropped"))
