"""Indicator jobs: volume z-scores and anomalies, RSI."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import as_utc
from tickwise.operators import indicators as I
from tickwise.operators import volume_model as VM
from tickwise.schemas import ALERT_COLUMNS, ANOMALY_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sources import tables as src


def volume_zscore_series(spark: SparkSession, root: str) -> DataFrame:
    """Every candle with its trailing 30-minute volume baseline and z-score."""
    return I.volume_zscores(src.minute_candles(spark, root))


def write_anomalies(spark: SparkSession, candles: DataFrame, path: str, threshold: float = 3.0) -> None:
    """Detect anomalies and write them, replacing all stored anomalies of the
    candles' time range: a rerun adds no copies, and anomalies of candles that
    were corrected since then go."""
    a = I.volume_anomalies(candles, threshold)
    lo, hi = candles.select(F.min("window_end"), F.max("window_end")).first()
    if TB.table_exists(spark, path) and lo is not None:
        TB.replace_range(spark, path, a, "detected_at", lo, hi + dt.timedelta(microseconds=1), ["symbol", "detected_at"])
    elif not TB.table_exists(spark, path):
        TB.create_table(a, path, "detected_at", ["symbol", "detected_at"])


def anomaly_detector_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Flag candles more than 3 sample deviations above the trailing 30-minute
    mean volume and write the anomalies table; returns the table."""
    path = path or f"{run_dir(spark, 'anomaly_detector')}/anomalies"
    write_anomalies(spark, src.minute_candles(spark, root), path)
    if not TB.table_exists(spark, path):
        return spark.createDataFrame([], I.volume_anomalies(src.minute_candles(spark, root)).schema)
    return TB.read_table(spark, path).select(*ANOMALY_COLUMNS)


def refresh_alerts(spark: SparkSession, anomalies: DataFrame, path: str, since, gap_minutes: int = 30) -> None:
    """Bring the alerts table in line with all ``anomalies`` after changes from ``since`` on.

    An alert that was still open at ``since`` is built anew from its start, so it
    is extended and not raised again; closed ones stay as they are.
    """
    since, gap = as_utc(since), dt.timedelta(minutes=gap_minutes)
    if not TB.table_exists(spark, path):
        TB.create_table(I.volume_alerts(anomalies, gap_minutes), path, "opened_at", ["symbol", "opened_at"])
        return
    stored = TB.read_table(spark, path).select(*ALERT_COLUMNS)
    still_open = F.col("last_seen_at") >= F.lit(since - gap)
    starts = TB.materialize(stored.where(still_open).groupBy("symbol").agg(F.min("opened_at").alias("_from")), "open_alerts")
    rows = anomalies.join(starts, "symbol", "left").where(F.col("detected_at") >= F.least("_from", F.lit(since)))
    first = starts.select(F.min("_from")).first()[0]
    lo = min(since, as_utc(first)) if first else since
    new = I.volume_alerts(rows, gap_minutes).unionByName(stored.where(~still_open & (F.col("opened_at") >= F.lit(lo))))
    last = max(as_utc(t) for t in [since, new.select(F.max("opened_at")).first()[0], stored.select(F.max("opened_at")).first()[0]] if t)
    TB.replace_range(spark, path, new, "opened_at", lo, last + dt.timedelta(microseconds=1), ["symbol", "opened_at"])


def volume_alert_job(spark: SparkSession, root: str, path: str | None = None, since=None) -> DataFrame:
    """Turn the volume anomalies of all stored candles into alerts and write the alerts table; returns it.

    On a later run over the same ``path``, ``since`` names the first changed
    minute (default: the start of the history)."""
    candles = src.minute_candles(spark, root)
    anomalies = TB.materialize(I.volume_anomalies(candles), "anomalies")
    path = path or f"{run_dir(spark, 'volume_alerts')}/alerts"
    since = since or anomalies.select(F.min("detected_at")).first()[0] or dt.datetime(1970, 1, 1)
    refresh_alerts(spark, anomalies, path, since)
    return TB.read_table(spark, path).select(*ALERT_COLUMNS)


def rsi_backtest(spark: SparkSession, root: str, buy_below: float = 30, sell_above: float = 70) -> DataFrame:
    """Purchases and sales of trading every symbol by its 14-period RSI."""
    return I.rsi_trades(rsi_14(spark, root), buy_below, sell_above)


def rsi_14(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """14-period Wilder RSI of each symbol's closes."""
    return I.rsi(src.minute_candles(spark, root), period)


def rsi_incremental(spark: SparkSession, candles: DataFrame, state_path: str, period: int = 14) -> DataFrame:
    """RSI of newly arrived candles continuing from the state stored at
    ``state_path`` (if any); the updated state is written as a new version
    folder, which the next run reads."""
    state = _read_state(spark, state_path)
    rows, new_state = I.rsi_scan(candles, state, period)
    rows = TB.materialize(rows, "rsi_increment")
    _write_state(spark, new_state, state_path)
    return rows


def _current(spark, state_path):
    """Newest state version folder (v00000001, v00000002, ...), or None."""
    if not TB.table_exists(spark, state_path):
        return None
    fs, p = TB._fs(spark, state_path)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    versions = sorted(n for n in names if n.startswith("v") and n[1:].isdigit())
    return versions[-1] if versions else None


def _read_state(spark, state_path):
    version = _current(spark, state_path)
    if version is None:
        return None
    return spark.read.schema(I.RSI_STATE_SCHEMA).parquet(f"{state_path}/{version}")


def _write_state(spark, state, state_path):
    """Write the state as the next version; earlier versions are kept, so a
    failed write never loses the last good state."""
    version = _current(spark, state_path)
    nxt = f"v{(int(version[1:]) + 1) if version else 1:08d}"
    state.write.mode("errorifexists").parquet(f"{state_path}/{nxt}")


def rsi_incremental_carry(spark: SparkSession, root: str, cut=None, period: int = 14) -> DataFrame:
    """Two runs of the incremental RSI: candles before ``cut`` (default: the
    middle of the candle history), then candles from ``cut`` on, continuing
    from the carried per-symbol state; returns the second run's rows."""
    candles = src.minute_candles(spark, root)
    if cut is None:
        lo, hi = candles.select(F.min("window_start"), F.max("window_start")).first()
        cut = as_utc(lo) + (as_utc(hi) - as_utc(lo)) / 2
    cut_lit = F.lit(as_utc(cut))
    state_path = f"{run_dir(spark, 'rsi_carry')}/state"
    rsi_incremental(spark, candles.where(F.col("window_start") < cut_lit), state_path, period)
    return rsi_incremental(spark, candles.where(F.col("window_start") >= cut_lit), state_path, period)


def volume_anomaly_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Retrain the volume-anomaly model on all stored candles and write it as
    a new model version (earlier versions are kept); returns the model."""
    path = path or f"{run_dir(spark, 'volume_model')}/model"
    model = VM.train_volume_model(src.minute_candles(spark, root))
    version = _current(spark, path)
    nxt = f"v{(int(version[1:]) + 1) if version else 1:08d}"
    model.withColumn("trained_at", F.current_timestamp()).write.mode("errorifexists").parquet(f"{path}/{nxt}")
    return spark.read.parquet(f"{path}/{nxt}")
