"""Corrections that carry over, stored tables read by later processes, start positions, alerts and expiry."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickwise.operators import indicators as I
from tickwise.operators.candles import rollup_candles, taker_flow
from tickwise.plans import candles, history, indicators, overview, trades
from tickwise.schemas import ALERT_COLUMNS, ANOMALY_COLUMNS, CANDLE_COLUMNS, CANDLE_SCHEMA, MESSAGE_SCHEMA, ROLLUP_COLUMNS
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src
from tickwise.streaming import jobs as J

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)
at = lambda minutes, seconds=0: T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def candle(minute, volume=1.0, symbol="BTCUSDT"):
    return (at(minute), at(minute + 1), symbol, 1.0, 1.0, 1.0, 1.0, volume, 1, 1.0)


def messages(spark, values, key=b"BTCUSDT"):
    """Made-up trade messages; each value is merged into a plain trade."""
    plain = {"symbol": "BTCUSDT", "price": 1.0, "quantity": 1.0, "trade_time": MS}
    rows = [(key, json.dumps(plain | {"trade_id": i} | v).encode(), "raw_trades", 0, i, at(0, i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def later_process(monkeypatch):
    """Forget which tables this process made, as a later one would."""
    return lambda: monkeypatch.setattr(TB, "_created_here", set())


@pytest.mark.parametrize("grain", ["day", "hour"])
def test_retention_holds_for_tables_of_earlier_processes(spark, tmp_path, later_process, grain):
    rows = spark.createDataFrame([(at(60 * 24 * d + 60 * h), "S") for d in range(4) for h in (0, 5)], "at timestamp, symbol string")
    path = TB.create_table(rows, f"{tmp_path}/t", "at", grain=grain)
    later_process()
    left = TB.apply_retention(spark, path, "at", at(60 * 24 * 3 + 120), dt.timedelta(days=1), grain=grain)
    assert left and [r.at.day for r in TB.read_table(spark, path).orderBy("at").collect()] == [4, 5, 5]
    TB.upsert(spark, path, spark.createDataFrame([(at(60), "late")], "at timestamp, symbol string"), ["at", "symbol"], "at", grain=grain)
    assert [r.symbol for r in TB.read_table(spark, path).orderBy("at").collect()] == ["late", "S", "S", "S"]
    TB.apply_retention(spark, path, "at", at(60 * 24 * 99), dt.timedelta(days=1), grain=grain)
    assert TB.read_table(spark, path).count() == 0


def test_corrected_anomaly_goes_in_a_later_process(spark, tmp_path, later_process):
    steady = [candle(m, 9.0 + 2 * (m % 2)) for m in range(12)]
    path = f"{tmp_path}/anomalies"
    indicators.write_anomalies(spark, spark.createDataFrame([*steady, candle(12, 50.0)], CANDLE_SCHEMA), path)
    assert TB.read_table(spark, path).count() == 1
    later_process()
    indicators.write_anomalies(spark, spark.createDataFrame([*steady, candle(12, 10.0)], CANDLE_SCHEMA), path)
    assert TB.read_table(spark, path).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reprocessed_history_equals_a_full_rebuild(spark, tmp_path, later_process, data):
    root = data_root(data)
    stored = src.minute_candles(spark, root)
    start, end = candles.default_range(stored)
    paths = history.build_stores(spark, stored, str(tmp_path))
    later_process()
    seen = []
    for _ in range(2):  # the second run changes nothing
        history.reprocess_history(spark, src.trade_messages(spark, root), *paths, start, end)
        table, rollup, anomalies = (TB.read_table(spark, p) for p in paths)
        seen.append((rows_of(table.select(*CANDLE_COLUMNS)), rows_of(rollup.select(*ROLLUP_COLUMNS)), rows_of(anomalies.select(*ANOMALY_COLUMNS))))
    rounded = lambda rows: [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    assert rounded(seen[0][1]) == rounded(rows_of(rollup_candles(table, "5min")))
    assert rounded(seen[0][2]) == rounded(rows_of(I.volume_anomalies(table).select(*ANOMALY_COLUMNS)))
    assert [list(map(rounded, s)) for s in seen][0] == [list(map(rounded, s)) for s in seen][1]
    assert seen[0][0] != rows_of(stored.select(*CANDLE_COLUMNS))


def test_quarantined_trades_are_repaired_from_their_message(spark, tmp_path):
    """Made-up faults: text numbers, a missing symbol, and what cannot be repaired."""
    topic = messages(spark, [{}, {"price": "61.5"}, {"symbol": None}, {"price": "zz"}, {"price": None}, {"trade_time": None}, {"quantity": "1."}])
    topic.write.parquet(f"{tmp_path}/trade_messages.parquet")
    spark.createDataFrame([candle(0, 9.0), candle(1, 9.0)], CANDLE_SCHEMA).write.parquet(f"{tmp_path}/minute_candles.parquet")
    got = history.quarantine_replay_job(spark, str(tmp_path)).orderBy("window_start").collect()
    assert [(r.volume, r.high_price, r.trade_count) for r in got] == [(3.0, 61.5, 3), (9.0, 1.0, 1)]
    rejects = topic.join(spark.createDataFrame([(i,) for i in range(1, 7)], "offset long"), "offset").select(
        "topic", "partition", "offset", "timestamp", F.lit("x").alias("reason"))
    TB.create_table(rejects, f"{tmp_path}/rejects", "timestamp")
    table = TB.create_table(spark.createDataFrame([candle(0, 9.0)], CANDLE_SCHEMA), f"{tmp_path}/candles", "window_start", grain="hour")
    for _ in range(2):
        history.replay_quarantine(spark, topic, f"{tmp_path}/rejects", table)
        assert sorted(r.offset for r in TB.read_table(spark, f"{tmp_path}/rejects").collect()) == [3, 4, 5, 6]
        assert [r.volume for r in TB.read_table(spark, table).collect()] == [3.0]


@pytest.mark.parametrize("starting,want", [("latest", [5.0]), ("earliest", [1.0, 2.0, 5.0]), ({0: 1}, [2.0, 5.0])])
def test_start_position_is_fixed_at_the_first_start(spark, tmp_path, starting, want):
    send = lambda i, price: messages(spark, [{"trade_id": i, "price": price, "trade_time": MS + i * 60_000}]).withColumn("offset", F.lit(i).cast("long")) \
        .coalesce(1).write.parquet(f"{tmp_path}/in/part-{i}")
    send(0, 1.0), send(1, 2.0)
    table = f"{tmp_path}/candles"
    for run, start in enumerate((starting, "latest", "earliest")):  # restarts ignore the parameter
        for q in J.run_trade_enricher(spark, f"{tmp_path}/in/part-*", table, f"{tmp_path}/state", trigger="availableNow", starting=start):
            q.awaitTermination()
        if run == 0:
            send(2, 5.0)
    assert sorted(r.open_price for r in TB.read_table(spark, table).collect()) == want


def test_alerts_join_anomalies_within_half_an_hour(spark, tmp_path):
    found = lambda minutes: spark.createDataFrame([(at(m), "S", 3.0 + m, 1.0, 1.0) for m in minutes] + [(at(5), "T", 4.0, 1.0, 1.0)],
                                                  "detected_at timestamp, symbol string, anomaly_score double, close_price double, volume double")
    path, minutes = f"{tmp_path}/alerts", [0, 20, 50, 81]
    read = lambda: sorted((r.symbol, r.opened_at.hour * 60 + r.opened_at.minute, r.last_seen_at.hour * 60 + r.last_seen_at.minute, r.anomalies, r.peak_score)
                          for r in TB.read_table(spark, path).select(*ALERT_COLUMNS).collect())
    indicators.refresh_alerts(spark, found(minutes), path, at(0))
    assert read() == [("S", 0, 50, 3, 53.0), ("S", 81, 81, 1, 84.0), ("T", 5, 5, 1, 4.0)]
    for _ in range(2):  # newer candles extend the open alert
        indicators.refresh_alerts(spark, found([*minutes, 100, 140]), path, at(90))
        assert read() == [("S", 0, 50, 3, 53.0), ("S", 81, 100, 2, 103.0), ("S", 140, 140, 1, 143.0), ("T", 5, 5, 1, 4.0)]


def test_snapshot_entries_expire_and_come_back(spark, tmp_path):
    path = f"{tmp_path}/snap"
    write = lambda minute, now: J.update_snapshot(spark, path, spark.createDataFrame([candle(minute)], CANDLE_SCHEMA), F.lit(now))
    write(0, at(1))
    for second, left in ((119, 1), (120, 0), (120, 0)):
        assert J.expire_snapshot(spark, path, at(1, second)) == []
        assert J.read_snapshot(spark, path).count() == left
        assert len(J._versions(spark, path)) == 1
    write(5, at(6))
    assert [r.window_start for r in J.read_snapshot(spark, path).collect()] == [at(5).replace(tzinfo=None)]


def test_taker_flow_adds_up(spark):
    rows = [("S", 3.0, False, T0), ("S", 1.0, True, T0), ("S", 2.0, None, T0), ("T", 2.0, None, T0)]
    got = taker_flow(spark.createDataFrame(rows, "symbol string, quantity double, buyer_market_maker boolean, event_ts timestamp")).orderBy("symbol")
    assert [tuple(r)[2:] for r in got.collect()] == [(3.0, 1.0, 2.0, 0.75), (0.0, 0.0, 2.0, None)]


def test_backtest_buys_and_sells_once_per_turn(spark):
    series = spark.createDataFrame([(at(m), "S", float(m + 1), float(r)) for m, r in enumerate([40, 29, 25, 60, 71, 75, 28])],
                                   "window_start timestamp, symbol string, close_price double, rsi double")
    got = I.rsi_trades(series).orderBy("bought_at").collect()
    assert [(r.buy_price, r.sell_price, r.return_pct) for r in got] == [(2.0, 5.0, 150.0), (7.0, None, None)]


@pytest.mark.parametrize("extreme", [-2**63, 2**63 - 1])
def test_extreme_trade_times_stop_no_trade_job(spark, tmp_path, extreme):
    messages(spark, [{}, {"trade_time": extreme}, {"trade_time": MS + 1}]).write.parquet(f"{tmp_path}/trade_messages.parquet")
    for job in (trades.decode_trade_messages, trades.late_trade_report, trades.ingestion_lag_stats, trades.top_symbols_by_notional, trades.deduplicated_trades,
                trades.distinct_trades_per_hour_approx, trades.trade_ledger_write, trades.stream_late_drop_count, candles.minute_candles_from_trades,
                candles.taker_flow_minutes):
        job(spark, str(tmp_path)).collect()


def test_store_build_repeats_without_doubling(spark, tmp_path):
    runs = [rows_of(overview.build_all_stores(spark, data_root("odd"), str(tmp_path))) for _ in range(2)]
    assert runs[0] == runs[1] and {r[0] for r in runs[0]} >= {"raw_trades", "trade_indicators", "ohlcv_5min", "market_metadata", "sentiment_analysis"}


def test_context_searches_posts_for_symbols_with_anomalies_only(spark, monkeypatch):
    searched, tagged = [], overview.P.tagged_posts
    monkeypatch.setattr(overview.P, "tagged_posts", lambda posts, catalog: searched.append(catalog) or tagged(posts, catalog))
    found = {r["symbol"] for r in overview.anomaly_post_context(spark, data_root("odd")).collect()}
    assert found and {r["symbol"] for r in searched[0].collect()} <= found


def test_stores_are_laid_out_from_stored_rows(spark, monkeypatch, tmp_path):
    root, read, rebuild = data_root("odd"), {}, overview.TB.rebuild_table
    monkeypatch.setattr(overview.TB, "rebuild_table", lambda rows, path, *rest: read.update({path.split("/")[-1]: rows.inputFiles()}) or rebuild(rows, path, *rest))
    overview.build_all_stores(spark, root, str(tmp_path))
    assert len(read) == 6 and not [f for files in read.values() for f in files if root in f]
