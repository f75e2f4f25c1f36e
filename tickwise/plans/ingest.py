"""Ingestion jobs: exchange frames, market-data responses and forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timecols import ts_from_ms
from tickwise.functions.decode import encode_json
from tickwise.operators import candles as C
from tickwise.operators import frames as FR
from tickwise.operators import market as M
from tickwise.operators import posts as P
from tickwise.schemas import SNAPSHOT_COLUMNS
from tickwise.session import run_dir
from tickwise.sinks import tables as TB
from tickwise.sinks.topic import publish
from tickwise.sources import tables as src


def _latest_ms(df: DataFrame, col: str):
    return df.select(F.max(F.unix_millis(F.col(col)))).scalar()


def exchange_frame_ingest(spark: SparkSession, root: str, now_ms=None, topic_target=None,
                          quarantine: str | None = None) -> DataFrame:
    """Trade frames -> keyed trade messages stamped with ``now_ms`` (default:
    the latest receive time).  Rejected trade frames go to a quarantine and
    the messages are published keyed by symbol to the trade topic.  Frames
    are parsed once; both outputs read the parsed copy."""
    frames = src.exchange_frames(spark, root)
    now = _latest_ms(frames, "received_at") if now_ms is None else now_ms
    out = run_dir(spark, "frame_ingest")
    classified = TB.materialize(FR.classify_frames(frames), "classified_frames")
    TB.write_quarantine(FR.rejects_of(classified), quarantine or f"{out}/rejected_frames", "received_at")
    messages = FR.messages_of(FR.trades_of(classified, now))
    publish(messages, topic_target or f"{out}/raw_trades", "raw_trades")
    return messages


def exchange_frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    """conn_id, seq and reason of frames that cannot become trades."""
    return FR.frame_rejects(src.exchange_frames(spark, root))


def frame_to_candle_flow(spark: SparkSession, root: str, now_ms: int = 0, quarantine: str | None = None) -> DataFrame:
    """Frames -> trade messages -> 1-minute candles in one job, rejected frames quarantined."""
    frames = src.exchange_frames(spark, root)
    classified = TB.materialize(FR.classify_frames(frames), "classified_frames")
    TB.write_quarantine(FR.rejects_of(classified), quarantine or f"{run_dir(spark, 'frame_flow')}/rejected_frames",
                        "received_at")
    trades = FR.trades_of(classified, now_ms).withColumn("event_ts", ts_from_ms("trade_time"))
    return C.candles_from_trades(trades)


def market_metadata_ingest(spark: SparkSession, root: str, topic_target=None,
                           quarantine: str | None = None) -> DataFrame:
    """Market responses -> 14-field snapshots of catalog coins, top 10 by
    market cap per poll; rejects are quarantined, records published by symbol."""
    responses = src.market_responses(spark, root)
    out = run_dir(spark, "market_ingest")
    rejects = M.response_rejects(responses).withColumn("polled_ts", F.timestamp_millis("polled_at"))
    TB.write_quarantine(rejects, quarantine or f"{out}/rejected_responses", "polled_ts")
    snaps = TB.materialize(M.snapshots(responses, src.asset_catalog(spark, root)), "snapshots")
    publish(encode_json(snaps, SNAPSHOT_COLUMNS, "symbol"), topic_target or f"{out}/market_metadata",
            "market_metadata")
    return snaps


def market_response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Responses and elements the snapshot job cannot use, with a reason each."""
    return M.response_rejects(src.market_responses(spark, root))


def forum_post_ingest(spark: SparkSession, root: str, since: float = 0, now_ms=None, topic_target=None) -> DataFrame:
    """Tracked-community posts created at or after ``since`` (epoch seconds),
    tagged by keyword substring, one record per (post, symbol), published
    keyed by symbol; ingested_at = ``now_ms`` (default: latest fetch time)."""
    posts = src.forum_posts(spark, root)
    now = _latest_ms(posts, "fetched_at") if now_ms is None else now_ms
    tagged = TB.materialize(P.tagged_posts(posts, src.asset_catalog(spark, root), since).drop("selftext"), "tagged_posts")
    publish(P.record_messages(tagged, now), topic_target or f"{run_dir(spark, 'post_ingest')}/forum_posts", "forum_posts")
    return P.post_records(tagged, now)


def tag_post_symbols_whole_word(spark: SparkSession, root: str, since=None) -> DataFrame:
    """post_id and symbols for posts whose keywords occur as whole words."""
    return P.whole_word_tags(src.forum_posts(spark, root), src.asset_catalog(spark, root), since)


def post_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each post id with the number of versions."""
    return P.latest_versions(src.forum_posts(spark, root))


def symbol_mentions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Posts, score and comments mentioning each symbol per UTC hour."""
    return P.mentions_hourly(src.forum_posts(spark, root), src.asset_catalog(spark, root))

