"""Reference SQL (DuckDB dialect) for the trade-message jobs.

Each constant states, independently of the Spark code, what one job
returns, over the tables registered as views under their own names.
Tests run both and compare.  Parameters that default to data-derived
values are derived the same way here.
"""

# Common table expressions: every message decoded (a field of the wrong JSON
# type is NULL, a value that is not a complete JSON object gives all NULL),
# and the valid trades among them.
DECODED_TRADES_CTE = """
_msg AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS txt FROM trade_messages
), _obj AS (
    SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM _msg
), decoded AS (
    SELECT topic, "partition", "offset", "timestamp", j IS NULL AS malformed,
        CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
        CASE WHEN json_type(j, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_id') AS BIGINT) END AS trade_id,
        CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(j, '$.buyer_market_maker') = 'BOOLEAN' THEN CAST(json_extract(j, '$.buyer_market_maker') AS BOOLEAN) END AS buyer_market_maker,
        CASE WHEN json_type(j, '$.trade_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.trade_time') AS BIGINT) END AS trade_time,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.ingestion_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.ingestion_time') AS BIGINT) END AS ingestion_time
    FROM _obj
), valid AS (
    SELECT * FROM decoded
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
      AND quantity IS NOT NULL AND trade_time IS NOT NULL
)
"""

DECODE_TRADE_MESSAGES_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT topic, "partition", "offset", symbol, trade_id, price, quantity, buyer_market_maker,
       trade_time, event_time, ingestion_time, epoch_ms(trade_time) AS event_ts,
       (symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
        AND quantity IS NOT NULL AND trade_time IS NOT NULL) AS valid
FROM decoded
"""

TRADE_REJECTS_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT topic, "partition", "offset",
       CASE WHEN malformed THEN 'malformed' WHEN symbol IS NULL THEN 'null_symbol'
            WHEN trade_id IS NULL THEN 'null_trade_id' WHEN price IS NULL THEN 'null_price'
            WHEN quantity IS NULL THEN 'null_quantity' ELSE 'null_trade_time' END AS reason
FROM decoded
WHERE NOT (symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
           AND quantity IS NOT NULL AND trade_time IS NOT NULL)
"""

FIRST_ARRIVAL_TRADES_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT topic, "partition", "offset", symbol, trade_id, price, quantity, buyer_market_maker,
       trade_time, event_time, ingestion_time
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
                                   ORDER BY "timestamp", "partition", "offset") AS rn FROM valid)
WHERE rn = 1
"""

DUPLICATE_DELIVERIES_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT symbol, trade_id, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT {'p': price, 'q': quantity, 'm': buyer_market_maker, 't': trade_time,
                       'e': event_time, 'i': ingestion_time}) > 1 AS conflicting
FROM valid GROUP BY symbol, trade_id HAVING count(*) >= 2
"""

LATE_TRADES_SQL = "WITH " + DECODED_TRADES_CTE + """
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, watermark
FROM (SELECT *, max(trade_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark
      FROM valid)
WHERE watermark IS NOT NULL AND trade_time - (trade_time % 60000) + 60000 <= watermark
"""

INGESTION_LAG_SQL = "WITH " + DECODED_TRADES_CTE + """
, lags AS (
    SELECT symbol, epoch_ms(trade_time - (trade_time % 3600000)) AS hour, ingestion_time - trade_time AS lag
    FROM valid WHERE ingestion_time IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, hour ORDER BY lag) AS rn,
           count(*) OVER (PARTITION BY symbol, hour) AS n FROM lags
)
SELECT symbol, hour, any_value(n) AS trades,
       max(lag) FILTER (WHERE rn = (n * 50 + 99) // 100) AS lag_p50_ms,
       max(lag) FILTER (WHERE rn = (n * 99 + 99) // 100) AS lag_p99_ms,
       max(lag) AS lag_max_ms
FROM ranked GROUP BY symbol, hour
"""

TOP_NOTIONAL_SQL = "WITH " + DECODED_TRADES_CTE + """
, per AS (
    SELECT epoch_ms(trade_time - (trade_time % 3600000)) AS hour, symbol,
           sum(price * quantity) AS notional, count(*) AS trades
    FROM valid GROUP BY ALL
)
SELECT hour, CAST(rank AS INTEGER) AS rank, symbol, notional, trades FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY notional DESC, symbol) AS rank FROM per)
WHERE rank <= 10
"""

LEDGER_ROWS_CTE = """
, ledger AS (
    SELECT epoch_ms(trade_time) AS "time", symbol, price, quantity, price * quantity AS notional_value,
           buyer_market_maker,
           coalesce(epoch_ms(ingestion_time), (SELECT max("timestamp") FROM trade_messages)::TIMESTAMP) AS ingested_at
    FROM valid
)
"""

LEDGER_SQL = "WITH " + DECODED_TRADES_CTE + LEDGER_ROWS_CTE + "SELECT * FROM ledger"

LEDGER_AFTER_RETENTION_SQL = "WITH " + DECODED_TRADES_CTE + LEDGER_ROWS_CTE + """
SELECT * FROM ledger
WHERE "time" >= (SELECT max("timestamp") FROM trade_messages)::TIMESTAMP - INTERVAL 7 DAY
"""

LEDGER_RANGE_SCAN_SQL = "WITH " + DECODED_TRADES_CTE + LEDGER_ROWS_CTE + """
SELECT * FROM ledger
WHERE symbol = 'BTCUSDT'
  AND "time" >= (SELECT max("timestamp") FROM trade_messages)::TIMESTAMP - INTERVAL 1 HOUR
  AND "time" < (SELECT max("timestamp") FROM trade_messages)::TIMESTAMP
ORDER BY "time" DESC
"""

ALL_MESSAGES_SQL = "SELECT * FROM trade_messages"

MINUTE_CANDLES_CTE = """
, candles AS (
    SELECT epoch_ms(trade_time - (trade_time % 60000)) AS window_start,
           epoch_ms(trade_time - (trade_time % 60000) + 60000) AS window_end, symbol,
           first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
           sum(quantity) AS volume, count(*) AS trade_count,
           sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
    FROM valid GROUP BY ALL
)
"""

MINUTE_CANDLES_SQL = "WITH " + DECODED_TRADES_CTE + MINUTE_CANDLES_CTE + "SELECT * FROM candles"
