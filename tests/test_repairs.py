"""Inputs at the edges of ordinary ones: no rejects, odd numbers, extreme times, repeated runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_trades
from tickwise.operators.frames import messages_of
from tickwise.operators.indicators import rsi
from tickwise.plans import trades
from tickwise.schemas import TRADE_COLUMNS
from tickwise.sinks import tables as TB
from tickwise.sinks.topic import publish

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MS = int(START.timestamp() * 1000)


def topic(spark, path, rows):
    """Made-up messages: (broker second, trade second or value to merge into the JSON)."""
    data = []
    for i, (second, change) in enumerate(rows):
        value = {"symbol": "BTCUSDT", "trade_id": i, "price": 1.0, "quantity": 1.0, "trade_time": MS}
        value |= change if isinstance(change, dict) else {"trade_time": MS + change * 1000}
        data.append((b"BTCUSDT", json.dumps(value).encode(), "raw_trades", 0, i, START + dt.timedelta(seconds=second), 0))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(data, schema)
    df.write.parquet(f"{path}/trade_messages.parquet")
    return df


def test_late_drops_per_micro_batch(spark, tmp_path):
    topic(spark, tmp_path, [(0, 30), (1, 75), (31, 2), (32, 140), (60, 50), (61, 119), (62, 121)])
    got = trades.stream_late_drop_count(spark, str(tmp_path)).orderBy("batch_start").collect()
    assert [(r.trades, r.watermark, r.dropped) for r in got] == [(2, None, 0), (2, MS + 65_000, 1), (3, MS + 130_000, 2)]


def test_quoted_special_numbers_are_not_prices(spark, tmp_path):
    df = topic(spark, tmp_path, [(0, {"price": "NaN"}), (0, {"price": "Infinity"}), (0, {})])
    assert [r.price for r in decode_trades(df).orderBy("offset").collect()] == [None, None, 1.0]


def test_extreme_trade_times_do_not_stop_jobs(spark, tmp_path):
    topic(spark, tmp_path, [(0, {"trade_time": MS * 1_000_000}), (0, 1)])
    assert trades.trade_ledger_write(spark, str(tmp_path)).count() >= 1
    assert trades.top_symbols_by_notional(spark, str(tmp_path)).count() >= 1


def test_clean_topic_has_no_rejects(spark, tmp_path):
    topic(spark, tmp_path, [(0, 1), (1, 2)])
    assert trades.check_trade_constraints(spark, str(tmp_path)).count() == 0


def test_quarantine_and_topic_keep_earlier_runs(spark, tmp_path):
    rows = lambda *names: spark.createDataFrame([(n, START) for n in names], "reason string, at timestamp")
    for batch in (("a",), ("b", "c"), ("a",)):
        TB.write_quarantine(rows(*batch), f"{tmp_path}/rejects", "at")
        publish(rows(*batch).select(F.lit("k").alias("key"), F.col("reason").alias("value")), f"{tmp_path}/topic", "t")
    assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/rejects").collect()) == ["a", "b", "c"]
    assert sorted(r.value for r in spark.read.parquet(f"{tmp_path}/topic").collect()) == ["a", "b", "c"]


def test_table_without_rows_can_be_read_and_filled(spark, tmp_path):
    rows = spark.createDataFrame([("a", START)], "symbol string, at timestamp")
    TB.create_table(rows.limit(0), f"{tmp_path}/t", "at", grain="hour")
    assert TB.read_table(spark, f"{tmp_path}/t").count() == 0
    TB.upsert(spark, f"{tmp_path}/t", rows, ["symbol"], "at", grain="hour")
    assert TB.read_table(spark, f"{tmp_path}/t").select("symbol", "at").count() == 1
    TB.apply_retention(spark, f"{tmp_path}/t", "at", START + dt.timedelta(days=9), dt.timedelta(days=1), grain="hour")
    assert TB.read_table(spark, f"{tmp_path}/t").count() == 0


def test_files_of_a_partition_do_not_grow_with_tasks(spark, tmp_path):
    rows = spark.range(0, 4_000, numPartitions=40).select(
        F.concat(F.lit("S"), F.col("id") % 20).alias("symbol"), (F.lit(START) + F.make_dt_interval(F.lit(0), F.col("id").cast("int") % 48)).alias("at"))
    TB.create_table(rows, f"{tmp_path}/t", "at", ["symbol"])
    TB.upsert(spark, f"{tmp_path}/u", rows, ["symbol", "at"], "at", ["symbol"])
    for name in "tu":
        files = spark.read.parquet(f"{tmp_path}/{name}").select(TB.PARTITION, F.input_file_name().alias("file")).distinct()
        assert files.groupBy(TB.PARTITION).count().agg(F.max("count")).first()[0] <= 4


def test_messages_keep_null_fields(spark):
    row = spark.createDataFrame([("S", None, 1.0, 1.0, None, 5, None, 6)],
                                "symbol string, trade_id bigint, price double, quantity double, buyer_market_maker boolean, "
                                "trade_time bigint, event_time bigint, ingestion_time bigint")
    assert set(json.loads(messages_of(row).first()["value"])) == set(TRADE_COLUMNS)


def test_rsi_with_a_short_period_over_a_full_day(spark):
    closes = [100 + (i * 7919 % 13) for i in range(1440)]
    rows = [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i), "A", float(c)) for i, c in enumerate(closes)]
    got = {r["window_start"]: r["rsi"] for r in rsi(spark.createDataFrame(rows, "window_start timestamp, symbol string, close_price double"), 2).collect()}
    gain = loss = 0.0
    want = []
    for i, (a, b) in enumerate(zip(closes, closes[1:]), 1):
        up, down = max(b - a, 0), max(a - b, 0)
        gain, loss = (gain + up / 2, loss + down / 2) if i <= 2 else ((gain + up) / 2, (loss + down) / 2)
        want.append(None if i < 2 else 100 * gain / (gain + loss))
    assert [got[t] for t in sorted(got)] == [None, None, *[pytest.approx(w, rel=1e-9) for w in want[1:]]]
