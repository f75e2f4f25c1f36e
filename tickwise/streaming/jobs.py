"""Streaming jobs: the trade enricher, final 5-minute candles, deduplication,
candle revision feeds and streaming anomaly detection.

Every sink is replay-safe: a micro-batch that fails is replayed from the
checkpoint and rewrites exactly what it wrote before (tables are upserted
by key, topic files and quarantine rows are replaced per batch id), so a
restart neither loses nor double counts.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.decode import encode_json, reject_reason
from tickwise.functions.timecols import as_utc
from tickwise.operators import snapshot as S
from tickwise.operators.indicators import volume_anomalies
from tickwise.schemas import ANOMALY_COLUMNS, CANDLE_COLUMNS, CANDLE_GRAIN, CANDLE_KEY, TRADE_COLUMNS
from tickwise.sinks import tables as TB
from tickwise.sinks.jdbc import upsert_jdbc
from tickwise.sinks.topic import publish
from tickwise.sources.topic import start_position
from tickwise.streaming.trades import WATERMARK_DELAY, candle_stream, decoded_stream, trade_stream

CANDLE_SORT = ["symbol", "window_start"]
#: Snapshot versions kept for readers that started before the newest one was written.
SNAPSHOT_VERSIONS = 20
#: Seconds that a snapshot entry lives after its last write.
SNAPSHOT_TTL = 120
_versions_written_here: set[str] = set()


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start streaming queries with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (the session's
    shuffle partitions) when it first starts, and keeps it in its
    checkpoint; adaptive execution does not coalesce them.  The session
    setting is restored once the queries have started.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _trigger(writer, trigger):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def _run_of(batch: DataFrame) -> str:
    """Id of the streaming query that a micro-batch belongs to.

    It is kept in the query's checkpoint: a restart goes on under the same id,
    and a fresh checkpoint, whose batches are numbered from 0 again, gets another.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def _replace_batch(rows: DataFrame, path: str, run: str, batch_id: int) -> None:
    """Write a micro-batch's rows to a log, replacing only what the same batch of the same query wrote."""
    out = rows.withColumn("run", F.lit(run)).withColumn("batch", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch").parquet(path))
    TB.leave_schema(out, path, ["run", "batch"])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of a snapshot's complete versions, oldest first."""
    if not TB.table_exists(spark, path):
        return []
    fs, p = TB._fs(spark, path)
    found = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("version="))
    return [f"{path}/{n}" for n in found if TB.table_exists(spark, f"{path}/{n}/_SUCCESS")]


def update_snapshot(spark: SparkSession, snapshot_path: str, batch: DataFrame, now) -> str:
    """Merge a batch of candle revisions into the latest-candle snapshot; returns the new version's folder.

    Each batch writes the next version from the newest one, so the version
    being read is never overwritten.  A symbol's row only gives way to the
    same or a newer minute, so a replayed batch changes nothing but its stamp.
    Entries without a write for ``SNAPSHOT_TTL`` seconds are left behind.
    """
    rows = S.snapshot_rows(S.latest_per_symbol(batch.select(*CANDLE_COLUMNS)), now)
    versions = _versions(spark, snapshot_path)
    merged = S.fresh(S.apply_batch(spark.read.parquet(versions[-1]), rows), now, SNAPSHOT_TTL) if versions else rows
    return _next_version(snapshot_path, versions, merged)


def _next_version(snapshot_path: str, versions: list[str], rows: DataFrame) -> str:
    number = int(versions[-1].rsplit("=", 1)[1]) + 1 if versions else 0
    target = f"{snapshot_path}/version={number:012d}"
    rows.write.mode("overwrite").parquet(target)
    _versions_written_here.add(target)
    return target


def drop_replaced_versions(spark: SparkSession, snapshot_path: str, keep: int = 1) -> list[str]:
    """Delete all snapshot versions that this process wrote but the newest ``keep``; returns the other replaced ones."""
    left = []
    for path in _versions(spark, snapshot_path)[:-keep]:
        if path in _versions_written_here:
            fs, old = TB._fs(spark, path)
            fs.delete(old, True)
            _versions_written_here.discard(path)
        else:
            left.append(path)
    return left


def expire_snapshot(spark: SparkSession, snapshot_path: str, now, ttl_seconds: int = SNAPSHOT_TTL) -> list[str]:
    """Remove entries without a write for ``ttl_seconds`` before ``now``, and replaced versions.

    Without expired entries no version is written.  Returns replaced versions of
    other processes, which stay; readers use the newest one alone.
    """
    stored = read_snapshot(spark, snapshot_path)
    live = S.fresh(stored, now, ttl_seconds)
    if live.count() < stored.count():
        _next_version(snapshot_path, _versions(spark, snapshot_path), live)
    return drop_replaced_versions(spark, snapshot_path)


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The newest version of the latest-candle snapshot."""
    versions = _versions(spark, snapshot_path)
    if not versions:
        raise FileNotFoundError(f"no snapshot under {snapshot_path}")
    return spark.read.parquet(versions[-1])


def enrich_batch(spark: SparkSession, table_path: str | None, topic_target, snapshot_path: str | None,
                 topic: str = "enriched_trades", jdbc: dict | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: upsert candles, publish revisions, update the snapshot.

    The candle table is a Parquet table at ``table_path``, or a database
    table when ``jdbc`` gives url, table and properties (staged merge).
    Empty micro-batches are skipped.  Any sink error propagates, so Spark
    fails the batch and replays it on restart.  Of the snapshot versions that
    this process wrote, the newest ``SNAPSHOT_VERSIONS`` stay.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = _run_of(batch)
        batch = batch.select(*CANDLE_COLUMNS).persist()
        try:
            if batch.isEmpty():
                return
            if jdbc is not None:
                upsert_jdbc(spark, batch, jdbc["url"], jdbc["table"], CANDLE_KEY, batch_id,
                            properties=jdbc.get("properties"), dialect=jdbc.get("dialect", "standard"))
            if table_path is not None:
                TB.upsert(spark, table_path, batch, CANDLE_KEY, "window_start", CANDLE_SORT, CANDLE_GRAIN)
            if topic_target is not None:
                publish(encode_json(batch, CANDLE_COLUMNS, "symbol"), topic_target, topic, batch_id, run)
            if snapshot_path is not None:
                update_snapshot(spark, snapshot_path, batch, F.current_timestamp())
                drop_replaced_versions(spark, snapshot_path, SNAPSHOT_VERSIONS)
        finally:
            batch.unpersist()

    return handle


def quarantine_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler writing rejected trade messages under their query and batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("topic", "partition", "offset", "timestamp", reject_reason().alias("reason"))
        _replace_batch(rows, path, _run_of(batch), batch_id)

    return handle


def run_trade_enricher(spark: SparkSession, source, table_path: str | None, checkpoint: str,
                       topic_target=None, snapshot_path: str | None = None, quarantine_path: str | None = None,
                       trigger="30 seconds", max_files_per_trigger: int | None = None, jdbc: dict | None = None, starting="latest"):
    """Start the enricher: invalid trades to a quarantine, and 1-minute candles
    (update mode, 10 s watermark) upserted into the candle table, published
    as revisions and folded into the latest snapshot.  Returns the queries.

    ``starting`` says where a new checkpoint begins: 'latest' (a new consumer
    leaves out what the topic holds already), 'earliest' or a partition ->
    offset map.  A restart goes on where the checkpoint stopped.  The other
    jobs take the parameter too and start with the earliest message.
    """
    starting = start_position(spark, source, starting, checkpoint)
    queries = []
    if quarantine_path is not None:
        bad = decoded_stream(spark, source, max_files_per_trigger, starting).where(~F.col("valid"))
        q = _trigger(bad.writeStream.foreachBatch(quarantine_batch(quarantine_path))
                     .option("checkpointLocation", f"{checkpoint}/quarantine"), trigger)
        queries.append(q.start())
    candles = candle_stream(trade_stream(spark, source, WATERMARK_DELAY, max_files_per_trigger, starting))
    w = (candles.writeStream.outputMode("update")
         .foreachBatch(enrich_batch(spark, table_path, topic_target, snapshot_path, jdbc=jdbc))
         .option("checkpointLocation", f"{checkpoint}/candles"))
    queries.append(_trigger(w, trigger).start())
    return queries


def run_final_candles(spark: SparkSession, source, out_path: str, checkpoint: str, width: str = "5 minutes",
                      trigger="availableNow", max_files_per_trigger: int | None = None, starting="earliest"):
    """Append-mode candles: each window is written once, when the watermark
    (greatest trade time seen minus 10 s) passes its end."""
    starting = start_position(spark, source, starting, checkpoint)
    candles = candle_stream(trade_stream(spark, source, WATERMARK_DELAY, max_files_per_trigger, starting), width)
    w = (candles.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()


def run_trade_dedup(spark: SparkSession, source, out_path: str, checkpoint: str, delay: str = "1 hour",
                    trigger="availableNow", max_files_per_trigger: int | None = None, starting="earliest"):
    """Drop repeated deliveries of a trade: each (symbol, trade_id) is emitted
    once; keys are remembered until the trade-time watermark (``delay``
    behind the newest trade) passes them."""
    starting = start_position(spark, source, starting, checkpoint)
    trades = decoded_stream(spark, source, max_files_per_trigger, starting).where("valid").withWatermark("event_ts", delay)
    unique = trades.dropDuplicatesWithinWatermark(["symbol", "trade_id"]).select(*TRADE_COLUMNS)
    w = (unique.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()


def revisions_batch(target, topic: str | None, symbol: str | None = None,
                    deliver: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler publishing every changed candle of the batch.

    With ``topic`` the revisions go out as keyed JSON messages; without it
    they are written as typed rows under their batch id (a revision log).
    ``deliver``, if given, is also called with each non-empty batch of
    revisions as it is produced (a subscriber such as a socket push).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CANDLE_COLUMNS)
        if symbol is not None:
            rows = rows.where(F.col("symbol") == symbol)
        if deliver is not None and not rows.isEmpty():
            deliver(rows, batch_id)
        if topic is not None:
            publish(encode_json(rows, CANDLE_COLUMNS, "symbol"), target, topic, batch_id, _run_of(batch))
        else:
            _replace_batch(rows, target, _run_of(batch), batch_id)

    return handle


def run_candle_revisions(spark: SparkSession, source, target, checkpoint: str, topic: str | None = None,
                         symbol: str | None = None, trigger="availableNow",
                         max_files_per_trigger: int | None = None,
                         deliver: Callable[[DataFrame, int], None] | None = None, starting="earliest"):
    """Emit every changed 1-minute candle on each micro-batch (update mode),
    optionally for one symbol only (a live feed)."""
    starting = start_position(spark, source, starting, checkpoint)
    trades = trade_stream(spark, source, WATERMARK_DELAY, max_files_per_trigger, starting)
    if symbol is not None:
        trades = trades.where(F.col("symbol") == symbol)
    w = (candle_stream(trades).writeStream.outputMode("update")
         .foreachBatch(revisions_batch(target, topic, symbol, deliver)).option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Per (window_start, symbol) the revision of the greatest batch id."""
    cols = [c for c in CANDLE_COLUMNS if c not in ("window_start", "symbol")]
    return revisions.groupBy("window_start", "symbol").agg(
        *[F.max_by(c, "batch").alias(c) for c in cols]).select(*CANDLE_COLUMNS)


def anomalies_batch(spark: SparkSession, table_path: str, anomalies_path: str,
                    lookback_minutes: int = 30) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: upsert the batch's candles, rerun detection over
    the stored candles that they affect, and replace those candles' anomalies.

    A changed candle affects its own score and those of the symbol's candles
    up to ``lookback_minutes`` later, whose baseline holds it.
    """
    lookback = dt.timedelta(minutes=lookback_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*CANDLE_COLUMNS).persist()
        try:
            if batch.isEmpty():
                return
            TB.upsert(spark, table_path, batch, CANDLE_KEY, "window_start", CANDLE_SORT, CANDLE_GRAIN)
            lo, hi = (as_utc(t) for t in batch.select(F.min("window_start"), F.max("window_start")).first())
            stored = (TB.read_range(spark, table_path, "window_start", lo - lookback, hi + lookback, CANDLE_GRAIN)
                      .join(batch.select("symbol").distinct(), "symbol", "left_semi"))
            changed = batch.select("symbol", "window_start", F.lit(1).alias("_changed"))
            recent = Window.partitionBy("symbol").orderBy(F.unix_micros("window_start")).rangeBetween(-lookback_minutes * 60_000_000, 0)
            affected = (stored.join(changed, ["symbol", "window_start"], "left")
                        .withColumn("_affected", F.max("_changed").over(recent)).where(F.col("_affected").isNotNull())
                        .select("symbol", F.col("window_end").alias("detected_at")))
            affected = TB.materialize(affected, "affected_candles")
            found = volume_anomalies(stored, lookback_minutes=lookback_minutes).join(affected, ["detected_at", "symbol"], "left_semi")
            until = as_utc(affected.select(F.max("detected_at")).first()[0])
            if TB.table_exists(spark, anomalies_path):
                earlier = TB.read_range(spark, anomalies_path, "detected_at", lo, until).select(*ANOMALY_COLUMNS)
                found = found.select(*ANOMALY_COLUMNS).unionByName(earlier.join(affected, ["detected_at", "symbol"], "left_anti"))
            TB.replace_range(spark, anomalies_path, found.select(*ANOMALY_COLUMNS), "detected_at", lo,
                             until + dt.timedelta(microseconds=1), ["symbol", "detected_at"])
        finally:
            batch.unpersist()

    return handle


def run_stream_anomalies(spark: SparkSession, source, table_path: str, anomalies_path: str, checkpoint: str,
                         trigger="availableNow", max_files_per_trigger: int | None = None, starting="earliest"):
    """Streaming candles feeding volume anomaly detection over stored candles."""
    starting = start_position(spark, source, starting, checkpoint)
    candles = candle_stream(trade_stream(spark, source, WATERMARK_DELAY, max_files_per_trigger, starting))
    w = (candles.writeStream.outputMode("update")
         .foreachBatch(anomalies_batch(spark, table_path, anomalies_path))
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()
