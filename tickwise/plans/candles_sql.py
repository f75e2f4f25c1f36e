"""Reference SQL (DuckDB dialect) for the candle jobs.

Bucket starts are computed on epoch microseconds, so they are UTC-aligned.
"""

from tickwise.plans.trades_sql import DECODED_TRADES_CTE, MINUTE_CANDLES_CTE

# States of 1-minute candles per bucket of {width} seconds; {src} is the candle source.
_ROLLUP = """
SELECT make_timestamp((epoch_us(window_start) // ({width}::BIGINT * 1000000)) * ({width}::BIGINT * 1000000)) AS bucket, symbol,
       first(open_price ORDER BY window_start) AS "open", max(high_price) AS high, min(low_price) AS low,
       last(close_price ORDER BY window_start) AS "close", sum(volume) AS volume, sum(trade_count) AS trades,
       avg(vwap) AS avg_vwap,
       sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL)
         / nullif(sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL), 0) AS vwap
FROM {src} GROUP BY ALL
"""


def rollup_sql(width_seconds: int, source: str = "minute_candles") -> str:
    """SQL rolling ``source`` candles into buckets of ``width_seconds``."""
    return _ROLLUP.format(width=width_seconds, src=source)


ROLLUP_5M_SQL = rollup_sql(300)

MULTI_INTERVAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS interval, * FROM ({rollup_sql(secs)})"
    for name, secs in [("15min", 900), ("1h", 3600), ("4h", 14400), ("1d", 86400)])

# The backfill and reconciliation range: one hour centred on the latest stored window_start.
_RANGE = """
_range AS (
    SELECT max(window_start) - INTERVAL 30 MINUTE AS lo, max(window_start) + INTERVAL 30 MINUTE AS hi
    FROM minute_candles
)"""

BACKFILLED_CANDLES_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + "," + _RANGE + """
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, volume,
       trade_count, vwap
FROM minute_candles, _range WHERE NOT (window_start >= lo AND window_start < hi)
UNION ALL
SELECT c.* FROM candles c, _range WHERE c.window_start >= lo AND c.window_start < hi
"""

RECONCILIATION_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + "," + _RANGE + """
, s AS (SELECT m.* FROM minute_candles m, _range WHERE window_start >= lo AND window_start < hi)
, c AS (SELECT c.* FROM candles c, _range WHERE c.window_start >= lo AND c.window_start < hi)
, j AS (
    SELECT coalesce(s.window_start, c.window_start) AS window_start, coalesce(s.symbol, c.symbol) AS symbol,
           s.symbol IS NULL AS no_s, c.symbol IS NULL AS no_c,
           (  (s.open_price IS NULL) <> (c.open_price IS NULL) OR abs(s.open_price - c.open_price) > 1e-9 * greatest(abs(s.open_price), abs(c.open_price))
           OR (s.high_price IS NULL) <> (c.high_price IS NULL) OR abs(s.high_price - c.high_price) > 1e-9 * greatest(abs(s.high_price), abs(c.high_price))
           OR (s.low_price IS NULL) <> (c.low_price IS NULL) OR abs(s.low_price - c.low_price) > 1e-9 * greatest(abs(s.low_price), abs(c.low_price))
           OR (s.close_price IS NULL) <> (c.close_price IS NULL) OR abs(s.close_price - c.close_price) > 1e-9 * greatest(abs(s.close_price), abs(c.close_price))
           OR (s.volume IS NULL) <> (c.volume IS NULL) OR abs(s.volume - c.volume) > 1e-9 * greatest(abs(s.volume), abs(c.volume))
           OR (s.vwap IS NULL) <> (c.vwap IS NULL) OR abs(s.vwap - c.vwap) > 1e-9 * greatest(abs(s.vwap), abs(c.vwap))
           OR (s.trade_count IS NULL) <> (c.trade_count IS NULL) OR s.trade_count <> c.trade_count) AS diff
    FROM s FULL OUTER JOIN c ON s.window_start = c.window_start AND s.symbol = c.symbol
)
SELECT DISTINCT window_start, symbol,
       CASE WHEN no_s THEN 'missing_stored' WHEN no_c THEN 'missing_computed' ELSE 'different' END AS status
FROM j WHERE no_s OR no_c OR coalesce(diff, false)
"""

CANDLES_AFTER_RETENTION_SQL = """
SELECT * FROM minute_candles
WHERE window_start >= (SELECT max(window_end) FROM minute_candles) - INTERVAL 30 DAY
"""

CANDLE_VIOLATIONS_SQL = """
SELECT window_start, symbol, 'null_column' AS reason, count(*) AS rows FROM minute_candles
WHERE window_start IS NULL OR window_end IS NULL OR symbol IS NULL GROUP BY ALL
UNION ALL
SELECT window_start, symbol, 'duplicate_key' AS reason, count(*) AS rows FROM minute_candles
WHERE window_start IS NOT NULL AND symbol IS NOT NULL GROUP BY window_start, symbol HAVING count(*) >= 2
"""

CANDLE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT symbol, epoch_us(window_start) // 60000000 AS m FROM minute_candles
           WHERE window_start IS NOT NULL AND symbol IS NOT NULL),
n AS (SELECT symbol, m, lead(m) OVER (PARTITION BY symbol ORDER BY m) AS nxt FROM m)
SELECT symbol, make_timestamp((m + 1) * 60000000) AS gap_start, make_timestamp(nxt * 60000000) AS gap_end,
       nxt - m - 1 AS missing_minutes
FROM n WHERE nxt - m > 1
"""

CANDLE_MESSAGES_FIELDS = ["window_start", "window_end", "symbol", "open_price", "high_price", "low_price",
                          "close_price", "volume", "trade_count", "vwap"]

# Buckets wholly inside [now - 1 hour, now - 1 minute), now = latest window_end.
REFRESHED_ROLLUP_SQL = """
WITH _now AS (SELECT max(window_end) AS now FROM minute_candles),
r AS (""" + rollup_sql(300) + """)
SELECT r.* FROM r, _now
WHERE bucket >= now - INTERVAL 1 HOUR AND bucket + INTERVAL 5 MINUTE <= now - INTERVAL 1 MINUTE
"""
