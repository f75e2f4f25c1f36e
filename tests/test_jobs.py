"""Jobs without reference SQL: round trips, tolerances, held-out accuracy,
table maintenance and plan shape."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root, duck
from tickwise.operators import volume_model as VM
from tickwise.plans import candles, indicators, ingest, trades
from tickwise.plans.trades_sql import DECODED_TRADES_CTE
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, TRADE_SCHEMA
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _naive(t: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive UTC (the session zone)."""
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_encoded_candles_decode_back(spark):
    root = data_root("odd")
    enc = candles.encode_candle_messages(spark, root)
    decoded = enc.select(F.col("key").cast("string").alias("k"),
                         F.from_json(F.col("value").cast("string"), CANDLE_SCHEMA).alias("c")).select("k", "c.*")
    assert decoded.where(~F.col("k").eqNullSafe(F.col("symbol"))).count() == 0
    assert sorted(decoded.drop("k").collect()) == sorted(src.minute_candles(spark, root).select(*CANDLE_COLUMNS).collect())


def test_frame_messages_decode_back(spark):
    out = ingest.exchange_frame_ingest(spark, data_root("sf0.01"), now_ms=123)
    back = out.select("symbol", "trade_id", "price", "quantity", "buyer_market_maker", "trade_time", "event_time",
                      "ingestion_time", F.from_json(F.col("value").cast("string"), TRADE_SCHEMA).alias("v"))
    diffs = back.where(~F.col("v").eqNullSafe(F.struct("symbol", "trade_id", "price", "quantity",
                                                       "buyer_market_maker", "trade_time", "event_time",
                                                       "ingestion_time")))
    assert diffs.count() == 0 and out.where(F.col("ingestion_time") != 123).count() == 0


def test_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = trades.trade_size_quantiles_approx(spark, root).collect()
    q = duck(root).execute("WITH " + DECODED_TRADES_CTE + " SELECT symbol, list(quantity) q FROM valid GROUP BY 1").fetchall()
    values = {s: sorted(v) for s, v in q}
    for r in got:
        vs = values[r.symbol]
        n = len(vs)
        assert r.trades == n
        for p, v in [(0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            assert v in vs
            assert sum(x <= v for x in vs) >= math.ceil((p - 0.01) * n)
            assert sum(x >= v for x in vs) >= math.ceil((1 - p - 0.01) * n)


def test_distinct_estimate_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {r.hour: r for r in trades.distinct_trades_per_hour_approx(spark, root).collect()}
    exact = duck(root).execute("WITH " + DECODED_TRADES_CTE + """
        SELECT epoch_ms(trade_time - trade_time % 3600000) h, count(*) m, count(DISTINCT (symbol, trade_id)) d
        FROM valid GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for h, m, d in exact:
        r = got[h]
        assert r.messages == m and r.distinct_trades <= m and abs(r.distinct_trades - d) <= 0.05 * d


def test_retention_drops_whole_partitions_and_trims_boundary(spark):
    path = tempfile.mkdtemp(prefix="ret-") + "/t"
    rows = [(T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h, minutes=1), "BTCUSDT", 1.0, 1.0, 1.0, 1.0,
             1.0, 1, 1.0) for h in range(0, 96, 6)]
    TB.create_table(spark.createDataFrame(rows, CANDLE_SCHEMA), path, "window_start")
    now = T0 + dt.timedelta(days=4)
    left = TB.apply_retention(spark, path, "window_start", now, dt.timedelta(days=2, hours=14))
    assert left == []
    cutoff = now - dt.timedelta(days=2, hours=14)
    got = sorted(r.window_start for r in TB.read_table(spark, path).collect())
    assert got == sorted(_naive(r[0]) for r in rows if r[0] >= cutoff)
    assert TB.list_partitions(spark, path) == [T0 + dt.timedelta(days=d) for d in (1, 2, 3)]


def test_replace_range_is_idempotent_and_local(spark):
    path = tempfile.mkdtemp(prefix="rng-") + "/t"
    base = [(T0 + dt.timedelta(days=d, minutes=m), T0 + dt.timedelta(days=d, minutes=m + 1), "X", 1.0, 1.0, 1.0,
             1.0, 1.0, 1, 1.0) for d in range(3) for m in range(0, 60, 10)]
    TB.create_table(spark.createDataFrame(base, CANDLE_SCHEMA), path, "window_start")
    new = [(T0 + dt.timedelta(days=1, minutes=25), T0 + dt.timedelta(days=1, minutes=26), "X", 2.0, 2.0, 2.0,
            2.0, 2.0, 2, 2.0)]
    lo, hi = T0 + dt.timedelta(days=1, minutes=15), T0 + dt.timedelta(days=1, minutes=45)
    for _ in range(2):
        TB.replace_range(spark, path, spark.createDataFrame(new, CANDLE_SCHEMA), "window_start", lo, hi)
    got = sorted((r.window_start, r.volume) for r in TB.read_table(spark, path).collect())
    want = sorted([(_naive(r[0]), r[7]) for r in base if not (lo <= r[0] < hi)] + [(_naive(new[0][0]), 2.0)])
    assert got == want


def test_volume_model_flags_held_out_spikes(spark):
    rnd = random.Random(11)
    rows, spikes = [], set()
    for m in range(6000):
        start = T0 + dt.timedelta(minutes=m)
        hour = start.hour
        vol = math.exp(rnd.gauss(2.0 + 0.5 * math.sin(hour / 24 * 2 * math.pi), 0.3))
        if m >= 3000 and m % 97 == 0:
            vol *= 15
            spikes.add(_naive(start))
        rows.append((start, start + dt.timedelta(minutes=1), "BTCUSDT", 1.0, 1.0, 1.0, 1.0, vol, 1, 1.0))
    df = spark.createDataFrame(rows, CANDLE_SCHEMA)
    cut = F.lit(T0 + dt.timedelta(minutes=3000))
    model = VM.train_volume_model(df.where(F.col("window_start") < cut))
    scored = VM.score_volumes(df.where(F.col("window_start") >= cut), model).collect()
    flagged = {r.window_start for r in scored if r.anomalous}
    recall = len(flagged & spikes) / len(spikes)
    false_rate = len(flagged - spikes) / (len(scored) - len(spikes))
    assert recall >= 0.95 and false_rate <= 0.02


def test_volume_model_job_writes_versions(spark):
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    a = indicators.volume_anomaly_model(spark, data_root("sf0.01"), path)
    b = indicators.volume_anomaly_model(spark, data_root("sf0.01"), path)
    assert a.count() == b.count() > 0
    assert TB.list_partitions(spark, path) == [] and indicators._current(spark, path) == "v00000002"


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ledger_scan_prunes_partitions_and_pushes_filters(spark):
    path = tempfile.mkdtemp(prefix="ledger-") + "/l"
    trades.build_ledger(spark, data_root("sf0.01"), path)
    lo = dt.datetime(2026, 3, 2, 2, 30, tzinfo=dt.timezone.utc)
    plan = _plan(trades.scan_ledger(spark, path, "BTCUSDT", lo, lo + dt.timedelta(hours=1)))
    assert "PartitionFilters: [isnotnull(date" in plan and "= 2026-03-02)]" in plan
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(time), EqualTo(symbol,BTCUSDT)" in plan


def test_serving_filters_reach_the_scan(spark):
    from tickwise.plans import serving
    plan = _plan(serving.dash_candles_5m(spark, data_root("sf0.01")))
    assert "EqualTo(symbol,BTCUSDT)" in plan


def test_candle_aggregates_stay_hash_based_and_in_the_jvm(spark):
    root = data_root("sf0.01")
    for job in (candles.minute_candles_from_trades, candles.candle_rollup_5m, candles.multi_interval_candles,
                candles.latest_candle_snapshot, indicators.rsi_14, indicators.volume_zscore_series):
        plan = _plan(job(spark, root))
        assert "SortAggregate" not in plan, job.__name__
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_latest_snapshot_matches_newest_rows_and_text_map(spark):
    for data in ("sf0.01", "odd"):
        root = data_root(data)
        got = {r.symbol: r for r in candles.latest_candle_snapshot(spark, root).collect()}
        want = duck(root).execute("""
            SELECT symbol, max(window_start) AS ws FROM minute_candles GROUP BY symbol""").fetchall()
        assert {s for s, _ in want} == set(got)
        end = duck(root).execute("SELECT max(window_end) FROM minute_candles").fetchone()[0]
        for symbol, ws in want:
            r = got[symbol]
            assert r.window_start == _naive(ws) and r.updated_at == _naive(end)
            assert sorted(r.indicator) == sorted(c for c in CANDLE_COLUMNS if c != "symbol")
            for c in ("open_price", "high_price", "low_price", "close_price", "volume", "vwap"):
                v = getattr(r, c)
                assert (r.indicator[c] is None) == (v is None)
                assert v is None or float(r.indicator[c]) == v
            assert int(r.indicator["trade_count"]) == r.trade_count


def test_hourly_upsert_rewrites_only_touched_hours(spark):
    path = tempfile.mkdtemp(prefix="hourly-") + "/t"
    rows = [(T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1), "X", 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0)
            for m in range(0, 180, 20)]
    TB.create_table(spark.createDataFrame(rows, CANDLE_SCHEMA), path, "window_start", grain="hour")

    def files():
        fs, p = TB._fs(spark, path)
        it = fs.listFiles(p, True)
        out = set()
        while it.hasNext():
            out.add(it.next().getPath().toString())
        return out

    before = files()
    batch = [(T0 + dt.timedelta(minutes=70), T0 + dt.timedelta(minutes=71), "X", 2.0, 2.0, 2.0, 2.0, 5.0, 2, 2.0),
             (T0 + dt.timedelta(minutes=80), T0 + dt.timedelta(minutes=81), "X", 2.0, 2.0, 2.0, 2.0, 5.0, 2, 2.0)]
    TB.upsert(spark, path, spark.createDataFrame(batch, CANDLE_SCHEMA), ["window_start", "symbol"], "window_start",
              grain="hour")
    after = files()
    untouched = {f for f in before if "/hour=1/" not in f}
    assert untouched <= after
    got = sorted((r.window_start, r.volume) for r in TB.read_table(spark, path).collect())
    assert len(got) == 10 and (_naive(T0 + dt.timedelta(minutes=80)), 5.0) in got
    assert (_naive(T0 + dt.timedelta(minutes=60)), 1.0) in got
    assert TB.list_partitions(spark, path, "hour") == [T0 + dt.timedelta(hours=h) for h in range(3)]
    left = TB.apply_retention(spark, path, "window_start", T0 + dt.timedelta(hours=2, minutes=30),
                              dt.timedelta(hours=1, minutes=10), grain="hour")
    assert left == [] and TB.list_partitions(spark, path, "hour") == [T0 + dt.timedelta(hours=h) for h in (1, 2)]
    assert min(r.window_start for r in TB.read_table(spark, path).collect()) == _naive(T0 + dt.timedelta(minutes=80))


def test_command_line_lists_and_runs_jobs(spark, capsys, tmp_path):
    from tickwise.__main__ import jobs, main
    assert "minute_candles_from_trades" in jobs() and "build_ledger" not in jobs()
    assert main(["--list"]) == 0 and "rsi_14" in capsys.readouterr().out
    out = str(tmp_path / "candles")
    assert main(["candle_rollup_5m", data_root("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_second_refresh_replaces_only_its_range(spark):
    from tickwise.plans.candles import refresh_range, refresh_rollup
    path = tempfile.mkdtemp(prefix="rollup-") + "/r"

    def table(volume):
        rows = [(T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1), "BTCUSDT", 1.0, 2.0, 0.5, 1.5,
                 volume, 1, 1.0) for m in range(0, 240)]
        return spark.createDataFrame(rows, CANDLE_SCHEMA)

    now1 = T0 + dt.timedelta(hours=2, minutes=2)
    refresh_rollup(spark, path, table(1.0), now1)
    now2 = now1 + dt.timedelta(minutes=30)
    refresh_rollup(spark, path, table(2.0), now2)
    lo2, hi2 = refresh_range(now2)
    got = {r.bucket: r.volume for r in TB.read_table(spark, path).collect()}
    lo1, hi1 = refresh_range(now1)
    for b, v in got.items():
        aware = b.replace(tzinfo=dt.timezone.utc)
        assert v == (10.0 if lo2 <= aware < hi2 else 5.0), (b, v)
    assert min(got) == _naive(lo1) and max(got) == _naive(hi2 - dt.timedelta(minutes=5))


def test_anomaly_rerun_replaces_rather_than_adds(spark):
    path = tempfile.mkdtemp(prefix="anom-") + "/a"
    first = indicators.anomaly_detector_job(spark, data_root("sf0.01"), path).count()
    second = indicators.anomaly_detector_job(spark, data_root("sf0.01"), path)
    assert first > 0 and second.count() == first
    assert second.select("detected_at", "symbol").distinct().count() == first
