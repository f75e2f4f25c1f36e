"""The JDBC candle sink against an in-process, in-memory Derby database."""

from __future__ import annotations

import datetime as dt

from tickwise.schemas import CANDLE_SCHEMA
from tickwise.sinks.jdbc import _execute, merge_statement, upsert_jdbc, write_jdbc

URL = "jdbc:derby:memory:tickwise_candles;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _candle(minute, volume):
    s = T0 + dt.timedelta(minutes=minute)
    return (s, s + dt.timedelta(minutes=1), "BTCUSDT", 1.0, 2.0, 0.5, 1.5, volume, 3, 1.2)


def test_staged_merge_replaces_by_key_and_skips_empty(spark):
    _execute(spark, URL, PROPS, ['CREATE TABLE trade_indicators ("window_start" TIMESTAMP NOT NULL, '
                                 '"window_end" TIMESTAMP NOT NULL, "symbol" VARCHAR(32) NOT NULL, '
                                 '"open_price" DOUBLE, "high_price" DOUBLE, "low_price" DOUBLE, "close_price" DOUBLE, '
                                 '"volume" DOUBLE, "trade_count" BIGINT, "vwap" DOUBLE, '
                                 'PRIMARY KEY ("window_start", "symbol"))'])
    keys = ["window_start", "symbol"]
    first = spark.createDataFrame([_candle(0, 4.0), _candle(1, 1.0)], CANDLE_SCHEMA)
    again = spark.createDataFrame([_candle(0, 6.0)], CANDLE_SCHEMA)
    assert upsert_jdbc(spark, first, URL, "trade_indicators", keys, 0, properties=PROPS)
    for batch_id in (1, 1):  # a replayed batch changes nothing further
        assert upsert_jdbc(spark, again, URL, "trade_indicators", keys, batch_id, properties=PROPS)
    assert not upsert_jdbc(spark, again.limit(0), URL, "trade_indicators", keys, 2, properties=PROPS)
    rows = spark.read.jdbc(URL, "trade_indicators", properties=PROPS).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.volume) for r in rows] == [(0, 6.0), (1, 1.0)]
    assert not write_jdbc(again.limit(0), URL, "unused", PROPS)


def test_postgresql_statement_shape():
    sql = merge_statement("t", "s", ["window_start", "symbol", "volume"], ["window_start", "symbol"], "postgresql")
    assert sql == ('INSERT INTO t ("window_start", "symbol", "volume") SELECT "window_start", "symbol", "volume" '
                   'FROM s ON CONFLICT ("window_start", "symbol") DO UPDATE SET "volume" = EXCLUDED."volume"')
