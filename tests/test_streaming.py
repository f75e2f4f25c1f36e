"""Streaming jobs: reference SQL with all rows available at start, and
micro-batch behaviour (late rows, replays, restarts) on small built inputs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tickwise.operators.indicators import volume_anomalies
from tickwise.plans import streams, streams_sql
from tickwise.plans.trades_sql import DECODED_TRADES_CTE
from tickwise.schemas import ANOMALY_COLUMNS, MESSAGE_SCHEMA
from tickwise.sinks import tables as TB
from tickwise.streaming import jobs as J

STREAM_CASES = [
    (streams.trade_enricher_stream, streams_sql.ENRICHED_TABLE_SQL),
    (streams.stream_five_minute_candles, streams_sql.FINAL_FIVE_MINUTE_SQL),
    (streams.api_live_feed, streams_sql.LIVE_FEED_SQL),
    (streams.stream_volume_anomalies, streams_sql.STREAM_ANOMALIES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, data, job, sql):
    root = data_root(data)
    expected = duck(root).execute(sql).fetchdf()
    assert_same_rows(job(spark, root), expected, rel=1e-6)


def test_stream_dedup_keeps_each_trade_once(spark):
    root = data_root("sf0.01")
    got = streams.stream_trade_dedup(spark, root)
    keys = duck(root).execute("WITH " + DECODED_TRADES_CTE + " SELECT DISTINCT symbol, trade_id FROM valid").fetchdf()
    assert got.count() == len(keys)
    assert got.select("symbol", "trade_id").distinct().count() == len(keys)


T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def _message(i, second, price, qty=1.0, symbol="BTCUSDT"):
    trade = {"symbol": symbol, "trade_id": i, "price": price, "quantity": qty, "buyer_market_maker": True,
             "trade_time": T0 + second * 1000, "event_time": T0 + second * 1000, "ingestion_time": T0 + second * 1000}
    return (symbol.encode(), json.dumps(trade).encode(), "raw_trades", 0, i, None, 0)


def _write_batches(spark, folder, batches):
    """One Parquet file per micro-batch, named so files sort in batch order."""
    import datetime as dt
    for n, rows in enumerate(batches):
        rows = [r[:5] + (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=n),) + r[6:]
                for r in rows]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{n:04d}")
    return folder + "/part-*"


# The late-data sequence: (id, second, price) per batch, 10-second watermark.
LATE_SEQUENCE = [[(2, 30, 11), (1, 5, 10)], [(3, 65, 12)], [(4, 2, 9)], [(5, 140, 13)], [(6, 141, 14)],
                 [(7, 1, 99)], [(8, 700, 15)]]


def test_update_mode_revisions_follow_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="stream-late-")
    src = _write_batches(spark, f"{work}/in", [[_message(*t) for t in b] for b in LATE_SEQUENCE])
    q = J.run_candle_revisions(spark, src, f"{work}/rev", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    rev = spark.read.parquet(f"{work}/rev").orderBy("batch", "window_start").collect()
    got = [(r.batch, r.window_start.minute, r.open_price, r.close_price, r.trade_count) for r in rev]
    assert got == [(0, 0, 10.0, 11.0, 2), (1, 1, 12.0, 12.0, 1), (2, 0, 9.0, 11.0, 3), (3, 2, 13.0, 13.0, 1),
                   (4, 2, 13.0, 14.0, 2), (6, 11, 15.0, 15.0, 1)]
    drops = {int(p["batchId"]): sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p["stateOperators"]) for p in q.recentProgress}
    assert drops[5] == 1 and sum(drops.values()) == 1


def test_enricher_upsert_is_replay_safe_and_resumes(spark):
    work = tempfile.mkdtemp(prefix="stream-enrich-")
    first = [[_message(1, 5, 10), _message(2, 30, 11, 2.0)]]
    src = _write_batches(spark, f"{work}/in", first)
    table = f"{work}/candles"
    qs = J.run_trade_enricher(spark, src, table, f"{work}/ck", topic_target=f"{work}/topic",
                              snapshot_path=f"{work}/snap", quarantine_path=f"{work}/bad",
                              trigger="availableNow", starting="earliest")
    for q in qs:
        q.awaitTermination()
    row = TB.read_table(spark, table).collect()
    assert len(row) == 1 and row[0].trade_count == 2 and row[0].volume == 3.0
    # a second file arrives; the restarted query continues from its checkpoint
    spark.createDataFrame([_message(3, 40, 8)[:5] + (None, 0)], MESSAGE_SCHEMA).coalesce(1) \
        .write.parquet(f"{work}/in/part-0001")
    qs = J.run_trade_enricher(spark, src, table, f"{work}/ck", topic_target=f"{work}/topic",
                              snapshot_path=f"{work}/snap", quarantine_path=f"{work}/bad",
                              trigger="availableNow", starting="earliest")
    for q in qs:
        q.awaitTermination()
    rows = TB.read_table(spark, table).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.open_price, r.close_price, r.low_price, r.trade_count, r.volume) == (10.0, 8.0, 8.0, 3, 4.0)
    snap = J.read_snapshot(spark, f"{work}/snap").collect()
    assert len(snap) == 1 and snap[0].trade_count == 3 and snap[0].indicator["trade_count"] == "3"
    # replaying a batch's upsert leaves the table as it is
    batch = TB.read_table(spark, table).drop(TB.PARTITION)
    J.enrich_batch(spark, table, None, None)(batch, 99)
    assert TB.read_table(spark, table).count() == 1
    assert os.path.isdir(f"{work}/topic")


def test_final_candles_and_dedup_resume_from_checkpoints(spark):
    work = tempfile.mkdtemp(prefix="stream-resume-")
    first = [[_message(1, 10, 10), _message(2, 200, 11), _message(3, 320, 12)]]
    src = _write_batches(spark, f"{work}/in", first)
    q = J.run_final_candles(spark, src, f"{work}/c5", f"{work}/ck5")
    q.awaitTermination()
    d = J.run_trade_dedup(spark, src, f"{work}/dd", f"{work}/ckd")
    d.awaitTermination()
    # after the stop, a repeated delivery of trade 3 and later trades arrive
    more = spark.createDataFrame([_message(3, 320, 12)[:5] + (None, 0), _message(4, 700, 13)[:5] + (None, 0),
                                  _message(5, 1300, 14)[:5] + (None, 0)], MESSAGE_SCHEMA)
    more.coalesce(1).write.parquet(f"{work}/in/part-0001")
    q = J.run_final_candles(spark, src, f"{work}/c5", f"{work}/ck5")
    q.awaitTermination()
    d = J.run_trade_dedup(spark, src, f"{work}/dd", f"{work}/ckd")
    d.awaitTermination()
    windows = [(r.window_start.minute, r.trade_count) for r in spark.read.parquet(f"{work}/c5").collect()]
    # windows 00:00 (trades 1, 2) and 00:05 (trade 3 twice) are final once the watermark
    # (1300 s - 10 s) passes them; 00:10 (trade 4) too; 00:20 (trade 5) is still open
    assert sorted(windows) == [(0, 2), (5, 2), (10, 1)]
    ids = sorted(r.trade_id for r in spark.read.parquet(f"{work}/dd").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_failed_sink_fails_the_batch_and_the_restart_replays_it(spark):
    from pyspark.errors import StreamingQueryException
    work = tempfile.mkdtemp(prefix="stream-fail-")
    src = _write_batches(spark, f"{work}/in", [[_message(1, 5, 10), _message(2, 30, 11)]])
    broken = {"url": "jdbc:derby:memory:tickwise_missing;create=true",
              "table": "no_such_table", "properties": {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}}
    qs = J.run_trade_enricher(spark, src, f"{work}/candles", f"{work}/ck", trigger="availableNow", jdbc=broken, starting="earliest")
    with pytest.raises(StreamingQueryException):
        for q in qs:
            q.awaitTermination()
    assert not TB.table_exists(spark, f"{work}/candles")
    qs = J.run_trade_enricher(spark, src, f"{work}/candles", f"{work}/ck", trigger="availableNow", starting="earliest")
    for q in qs:
        q.awaitTermination()
    rows = TB.read_table(spark, f"{work}/candles").collect()
    assert len(rows) == 1 and rows[0].trade_count == 2


def test_live_feed_delivers_each_batch_of_one_symbol(spark):
    work = tempfile.mkdtemp(prefix="stream-feed-")
    batches = [[_message(1, 5, 10), _message(2, 6, 20, symbol="ETHUSDT")], [_message(3, 7, 11)]]
    src = _write_batches(spark, f"{work}/in", batches)
    seen = []

    def subscriber(rows, batch_id):
        seen.append((batch_id, [(r.symbol, r.close_price, r.trade_count) for r in rows.collect()]))

    q = J.run_candle_revisions(spark, src, f"{work}/feed", f"{work}/ck", symbol="BTCUSDT",
                               max_files_per_trigger=1, deliver=subscriber)
    q.awaitTermination()
    assert seen == [(0, [("BTCUSDT", 10.0, 1)]), (1, [("BTCUSDT", 11.0, 2)])]


def test_file_topic_stream_starts_at_offsets(spark):
    from tickwise.sources.topic import read_topic_stream
    work = tempfile.mkdtemp(prefix="stream-offsets-")
    src = _write_batches(spark, f"{work}/in", [[_message(i, i, 1.0) for i in range(1, 9)]])
    stream = read_topic_stream(spark, src, starting={0: 5})
    q = stream.writeStream.format("parquet").option("path", f"{work}/out") \
        .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/out").collect()) == [5, 6, 7, 8]


def test_stored_anomalies_follow_revised_candles(spark, tmp_path):
    """Minute 15 stands out until a late trade raises minute 14, which then stands out itself."""
    steady = [_message(i, 60 * i, 1.0, 9.0 + 2 * (i % 2)) for i in range(15)]
    source = _write_batches(spark, f"{tmp_path}/in", [[*steady, _message(20, 905, 1.0, 14.0)], [_message(21, 899, 1.0, 40.0)]])
    one = _write_batches(spark, f"{tmp_path}/first", [[*steady, _message(20, 905, 1.0, 14.0)]])
    found = {}
    for name, path in {"first": one, "both": source}.items():
        table, anomalies = f"{tmp_path}/{name}_candles", f"{tmp_path}/{name}_anomalies"
        J.run_stream_anomalies(spark, path, table, anomalies, f"{tmp_path}/{name}_state", max_files_per_trigger=1).awaitTermination()
        found[name] = sorted(tuple(r) for r in TB.read_table(spark, anomalies).select(*ANOMALY_COLUMNS).collect())
        assert found[name] == sorted(tuple(r) for r in volume_anomalies(TB.read_table(spark, table)).select(*ANOMALY_COLUMNS).collect())
    assert [[r[4] for r in rows] for rows in found.values()] == [[14.0], [49.0]]


def test_fresh_checkpoint_adds_to_the_topic_and_snapshot(spark, tmp_path):
    """A second run numbers its batches from 0 again, here on later messages of the same partition."""
    source = _write_batches(spark, f"{tmp_path}/in", [[_message(i, 60 * i, 1.0 + i) for i in range(6)]])
    for run, start in enumerate(("earliest", {0: 4}, {0: 4})):
        checkpoint = f"{tmp_path}/state{min(run, 1)}"  # the third run goes on from the second one's checkpoint
        for q in J.run_trade_enricher(spark, source, None, checkpoint, topic_target=f"{tmp_path}/topic", snapshot_path=f"{tmp_path}/snap",
                                      trigger="availableNow", starting=start):
            q.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 6 + 2
    assert [r["close_price"] for r in J.read_snapshot(spark, f"{tmp_path}/snap").collect()] == [6.0]
