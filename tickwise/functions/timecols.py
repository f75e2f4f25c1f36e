"""Epoch-based time arithmetic.

Buckets are computed on epoch numbers, so they are UTC-aligned whatever the
session time zone is, and they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Interval names accepted by the candle queries, in seconds.
INTERVAL_SECONDS = {
    "1min": 60, "5min": 300, "15min": 900, "1h": 3600, "4h": 14400, "1d": 86400,
}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch milliseconds that map to a timestamp (about +-290,000 years of microseconds).
_MAX_MS = 9_000_000_000_000_000 // 1000


def floor_ms(ms, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding epoch-ms ``ms`` (NULL below the range of a BIGINT)."""
    ms = col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms)))


def next_ms(ms, width_ms: int) -> Column:
    """End of the bucket of :func:`floor_ms`; the greatest BIGINT where it lies beyond the range."""
    ms = col(ms)
    end = F.try_add(ms, F.lit(width_ms) - F.pmod(ms, F.lit(width_ms)))
    return F.when(ms.isNotNull(), F.coalesce(end, F.lit(2**63 - 1)))


def ts_from_ms(ms) -> Column:
    """Epoch milliseconds to a timestamp; NULL for values no timestamp can hold."""
    ms = col(ms)
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def floor_ts(ts, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts``."""
    micros = F.unix_micros(col(ts))
    width = width_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hour_of_ms(ms) -> Column:
    """UTC hour start of an epoch-ms value, as a timestamp."""
    return ts_from_ms(floor_ms(ms, HOUR_MS))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def as_utc(value) -> dt.datetime:
    """Python datetime/str/epoch-ms to an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(value / 1000.0, tz=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def ts_lit(value) -> Column:
    """A UTC timestamp literal (accepts a Column unchanged)."""
    if isinstance(value, Column):
        return value
    return F.lit(as_utc(value))


def parse_interval(interval: str) -> int:
    """Interval name ('5min', '1h', ...) to seconds."""
    try:
        return INTERVAL_SECONDS[interval]
    except KeyError:
        raise ValueError(f"unsupported interval {interval!r}; use one of {sorted(INTERVAL_SECONDS)}") from None
