"""Reference SQL (DuckDB dialect) for the streaming jobs, judged with all
rows available at start (one micro-batch, so no row is late)."""

from tickwise.plans.trades_sql import DECODED_TRADES_CTE, MINUTE_CANDLES_CTE

# The stored table after the enricher: stored keys without trades unchanged,
# every key with trades holding its computed candle.
ENRICHED_TABLE_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + """
SELECT m.window_start, m.window_end, m.symbol, m.open_price, m.high_price, m.low_price, m.close_price,
       m.volume, m.trade_count, m.vwap
FROM minute_candles m ANTI JOIN candles c ON m.window_start = c.window_start AND m.symbol = c.symbol
UNION ALL
SELECT * FROM candles
"""

# 5-minute windows whose end is at or before the final watermark.
FINAL_FIVE_MINUTE_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT * FROM (
SELECT epoch_ms(trade_time - (trade_time % 300000)) AS window_start,
       epoch_ms(trade_time - (trade_time % 300000) + 300000) AS window_end, symbol,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
       sum(quantity) AS volume, count(*) AS trade_count,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM valid GROUP BY ALL
) WHERE window_end <= epoch_ms((SELECT max(trade_time) FROM valid) - 10000)
"""

LIVE_FEED_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + """
SELECT * FROM candles WHERE symbol = 'BTCUSDT'
"""

# Anomalies appended by the streaming detector: the volume rule over the
# enriched candle table, for the candles the stream wrote.
STREAM_ANOMALIES_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + """
, enriched AS (
    SELECT m.window_start, m.window_end, m.symbol, m.close_price, m.volume
    FROM minute_candles m ANTI JOIN candles c ON m.window_start = c.window_start AND m.symbol = c.symbol
    UNION ALL
    SELECT window_start, window_end, symbol, close_price, volume FROM candles
), zs AS (
    SELECT window_start, window_end, symbol, close_price, volume,
           count(volume) OVER w AS n, avg(volume) OVER w AS mean, stddev_samp(volume) OVER w AS sd
    FROM enriched WHERE volume IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
                 RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
)
SELECT z.window_end AS detected_at, z.symbol, (z.volume - z.mean) / z.sd AS anomaly_score, z.close_price, z.volume
FROM zs z SEMI JOIN candles c
  ON z.symbol = c.symbol AND z.window_start BETWEEN c.window_start AND c.window_start + INTERVAL 30 MINUTE
WHERE z.n >= 10 AND z.sd > 0 AND (z.volume - z.mean) / z.sd > 3
"""
