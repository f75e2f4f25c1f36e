"""Parameter defaults derived from the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timecols import as_utc


def latest_candle_end(candles: DataFrame) -> Column:
    """Greatest window_end of the candle table (NULL without candles).

    It is fetched as a value, so that time bounds derived from it are pushed
    down to the scan.
    """
    return F.timestamp_micros(F.lit(candles.select(F.unix_micros(F.max("window_end"))).first()[0]).cast("long"))


def latest_candle_end_value(candles: DataFrame) -> dt.datetime:
    """Greatest window_end of the candle table, fetched as one value."""
    return as_utc(candles.select(F.max("window_end")).first()[0])


def latest_candle_start_value(candles: DataFrame) -> dt.datetime:
    return as_utc(candles.select(F.max("window_start")).first()[0])


def candle_span(candles: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    lo, hi = candles.select(F.min("window_start"), F.max("window_start")).first()
    return as_utc(lo), as_utc(hi)


def latest_arrival(messages: DataFrame) -> Column:
    """Greatest broker timestamp of a message table, as a lazy scalar subquery."""
    return messages.select(F.max("timestamp")).scalar()


def latest_arrival_value(messages: DataFrame) -> dt.datetime:
    return as_utc(messages.select(F.max("timestamp")).first()[0])
