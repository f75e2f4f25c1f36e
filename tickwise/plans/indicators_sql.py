"""Reference SQL (DuckDB dialect) for the indicator jobs."""

# Trailing 30-minute baseline of every candle with a non-null volume (own start excluded).
ZSCORE_CTE = """
zs AS (
    SELECT window_start, window_end, symbol, close_price, volume,
           count(volume) OVER w AS baseline_count, avg(volume) OVER w AS baseline_mean,
           stddev_samp(volume) OVER w AS baseline_sd
    FROM minute_candles WHERE volume IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
                 RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
), zscores AS (
    SELECT *, CASE WHEN baseline_count >= 10 AND baseline_sd > 0
                   THEN (volume - baseline_mean) / baseline_sd END AS z
    FROM zs
), anomalies AS (
    SELECT window_end AS detected_at, symbol, z AS anomaly_score, close_price, volume
    FROM zscores WHERE z > 3
)
"""

ZSCORE_SQL = "WITH " + ZSCORE_CTE + """
SELECT window_start, symbol, volume, baseline_count, baseline_mean, baseline_sd, z FROM zscores
"""

ANOMALIES_SQL = "WITH " + ZSCORE_CTE + "SELECT * FROM anomalies"

# Wilder RSI as a recursive CTE: seed with the mean of the first 14 changes,
# then avg = (13 * previous + value) / 14.
RSI_CTE = """
RECURSIVE c AS (
    SELECT symbol, window_start, close_price,
           row_number() OVER (PARTITION BY symbol ORDER BY window_start) - 1 AS r,
           close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS x
    FROM minute_candles WHERE close_price IS NOT NULL
), seed AS (
    SELECT symbol, avg(greatest(x, 0)) AS g, avg(greatest(-x, 0)) AS l
    FROM c WHERE r BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14
), rec AS (
    SELECT c.symbol, c.r, s.g, s.l FROM c JOIN seed s ON c.symbol = s.symbol WHERE c.r = 14
    UNION ALL
    SELECT c.symbol, c.r, (13 * rec.g + greatest(c.x, 0)) / 14, (13 * rec.l + greatest(-c.x, 0)) / 14
    FROM rec JOIN c ON c.symbol = rec.symbol AND c.r = rec.r + 1
), rsi AS (
    SELECT c.symbol, c.window_start, c.close_price,
           CASE WHEN rec.g IS NULL THEN NULL WHEN rec.g + rec.l = 0 THEN 50.0
                ELSE 100 * rec.g / (rec.g + rec.l) END AS rsi
    FROM c LEFT JOIN rec ON c.symbol = rec.symbol AND c.r = rec.r
)
"""

RSI_SQL = "WITH " + RSI_CTE + "SELECT * FROM rsi"

RSI_AFTER_CUT_SQL = "WITH " + RSI_CTE + """
SELECT * FROM rsi
WHERE window_start >= (SELECT make_timestamp((epoch_us(min(window_start)) + epoch_us(max(window_start))) // 2)
                       FROM minute_candles)
"""
