"""Exchange socket frames -> keyed trade messages, with a quarantine.

Frames use case-sensitive one-letter keys (``t``/``T`` and ``e``/``E`` differ),
so they are parsed into a string map rather than a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.decode import ends_with
from tickwise.schemas import FRAME_REQUIRED_KEYS, TRADE_COLUMNS

# Price and quantity text must be a plain decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame once: conn_id, seq, received_at, the key map ``_m``,
    whether it is a trade frame, and the quarantine reason (NULL when usable
    or not a trade frame)."""
    m = frames.withColumn("_m", F.when(ends_with(F.col("frame"), "}"),
                                       F.from_json(F.col("frame"), "map<string,string>")))
    is_trade = F.coalesce(F.col("_m")["e"] == F.lit("trade"), F.lit(False))
    missing = F.lit(False)
    for k in FRAME_REQUIRED_KEYS:
        missing = missing | F.col("_m")[k].isNull()
    p, q = F.col("_m")["p"], F.col("_m")["q"]
    bad = ~(p.rlike(DECIMAL_TEXT) & q.rlike(DECIMAL_TEXT))
    reason = (F.when(F.col("_m").isNull(), F.lit("unparsable"))
              .when(~is_trade, F.lit(None))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_number")))
    return m.select("conn_id", "seq", "received_at", "_m", is_trade.alias("_trade"), reason.alias("reason"))


def rejects_of(classified: DataFrame) -> DataFrame:
    """conn_id, seq, received_at and reason of frames that cannot become trades."""
    return classified.where(F.col("reason").isNotNull()).select("conn_id", "seq", "received_at", "reason")


def trades_of(classified: DataFrame, now_ms=None) -> DataFrame:
    """Typed trades of the usable trade frames, ingestion_time = ``now_ms``."""
    now = F.unix_millis(F.current_timestamp()) if now_ms is None else (
        now_ms if isinstance(now_ms, Column) else F.lit(int(now_ms)))
    m = F.col("_m")
    ok = classified.where(F.col("_trade") & F.col("reason").isNull())
    return ok.select(
        m["s"].alias("symbol"),
        m["t"].try_cast("bigint").alias("trade_id"),
        m["p"].try_cast("double").alias("price"),
        m["q"].try_cast("double").alias("quantity"),
        m["m"].try_cast("boolean").alias("buyer_market_maker"),
        m["T"].try_cast("bigint").alias("trade_time"),
        m["E"].try_cast("bigint").alias("event_time"),
        now.cast("bigint").alias("ingestion_time"),
    )


def messages_of(trades: DataFrame) -> DataFrame:
    """Trade rows plus key (UTF-8 symbol) and value (UTF-8 JSON of the eight fields)."""
    return trades.select(*TRADE_COLUMNS,
                         F.encode(F.col("symbol"), "UTF-8").alias("key"),
                         F.encode(F.to_json(F.struct(*TRADE_COLUMNS), {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def frame_rejects(frames: DataFrame) -> DataFrame:
    """conn_id, seq, reason for frames that cannot become trades:
    'unparsable', or for trade frames 'missing_field' then 'bad_number'."""
    return rejects_of(classify_frames(frames)).select("conn_id", "seq", "reason")


def frame_trades(frames: DataFrame, now_ms=None) -> DataFrame:
    """Typed trades of the usable trade frames, ingestion_time = ``now_ms``."""
    return trades_of(classify_frames(frames), now_ms)


def trade_messages_from_frames(frames: DataFrame, now_ms=None) -> DataFrame:
    """Trade rows plus key and value, as published to the trade topic."""
    return messages_of(frame_trades(frames, now_ms))
