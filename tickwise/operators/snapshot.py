"""Latest-candle snapshot per symbol and the indicator lookups served from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.ordering import micros_hash_key
from tickwise.schemas import CANDLE_COLUMNS

_VALUE_COLUMNS = [c for c in CANDLE_COLUMNS if c != "symbol"]


def latest_per_symbol(candles: DataFrame) -> DataFrame:
    """The candle with the greatest window_start per symbol, regardless of input order.

    Every column is taken with ``max_by`` on one packed key (window_start,
    then a hash of the whole row), so the aggregate stays hash-based with
    map-side partials and all columns come from the same input row.
    """
    key = micros_hash_key("window_start", *[F.col(c) for c in CANDLE_COLUMNS])
    return candles.groupBy("symbol").agg(*[F.max_by(c, key).alias(c) for c in _VALUE_COLUMNS]) \
        .select(*CANDLE_COLUMNS)


def indicator_map() -> Column:
    """The nine non-symbol candle fields as a text map (NULL stays NULL)."""
    pairs = []
    for c in _VALUE_COLUMNS:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*pairs)


def snapshot_rows(latest: DataFrame, updated_at) -> DataFrame:
    """Typed candle columns, the text map and the write stamp."""
    ts = updated_at if isinstance(updated_at, Column) else F.lit(updated_at)
    return latest.select(*CANDLE_COLUMNS, indicator_map().alias("indicator"),
                         ts.cast("timestamp").alias("updated_at"))


def apply_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of candles into a snapshot: a symbol's row is replaced
    only by a newer or equal window_start (the batch wins ties).  Any write
    to a symbol restarts its lifetime (updated_at)."""
    both = snapshot.select(*CANDLE_COLUMNS, "updated_at", F.lit(0).alias("_p")).unionByName(
        batch.select(*CANDLE_COLUMNS, "updated_at", F.lit(1).alias("_p")))
    key = (F.unix_micros("window_start").cast("decimal(38,0)") * F.lit(10) + F.col("_p").cast("decimal(38,0)"))
    merged = both.groupBy("symbol").agg(*[F.max_by(c, key).alias(c) for c in _VALUE_COLUMNS], F.max("updated_at").alias("updated_at"))
    return merged.select(*CANDLE_COLUMNS, indicator_map().alias("indicator"), "updated_at")


def indicator_snapshot(candles: DataFrame, now: Column, ttl_seconds: int = 120) -> DataFrame:
    """Unexpired snapshot as served: per symbol the newest candle, updated_at = its window_end.

    Only candles that ended within ``ttl_seconds`` before ``now`` are read:
    where a symbol's newest candle is older, its entry has expired.
    """
    latest = latest_per_symbol(candles.where(F.col("window_end") > now - F.expr(f"INTERVAL {ttl_seconds} SECONDS")))
    return latest.select(*CANDLE_COLUMNS, F.col("window_end").alias("updated_at"))


def served_symbol(catalog: DataFrame, symbol: str) -> str:
    """Upper-case the requested symbol (no trimming); raise ValueError when it
    is not a served catalog symbol."""
    wanted = (symbol or "").upper()
    hit = catalog.where((F.col("symbol") == wanted) & F.col("served")).limit(1).count()
    if not hit:
        raise ValueError(f"unsupported symbol: {symbol!r}")
    return wanted


def fresh(snapshot: DataFrame, now, ttl_seconds: int = 120) -> DataFrame:
    """Entries with now - updated_at < ttl."""
    now_c = now if isinstance(now, Column) else F.lit(now)
    age_us = F.unix_micros(now_c.cast("timestamp")) - F.unix_micros("updated_at")
    return snapshot.where(age_us < F.lit(ttl_seconds * 1_000_000))


def indicator_lookup(snapshot: DataFrame, catalog: DataFrame, symbol: str, now,
                     ttl_seconds: int = 120) -> DataFrame:
    """The unexpired snapshot row of one served symbol (no row when expired or missing)."""
    wanted = served_symbol(catalog, symbol)
    return fresh(snapshot.where(F.col("symbol") == wanted), now, ttl_seconds)


def active_symbols(snapshot: DataFrame, catalog: DataFrame, now, ttl_seconds: int = 120) -> DataFrame:
    """Served catalog symbols with an unexpired snapshot entry."""
    served = catalog.where(F.col("served")).select("symbol")
    return served.join(fresh(snapshot, now, ttl_seconds).select("symbol"), "symbol", "left_semi")
