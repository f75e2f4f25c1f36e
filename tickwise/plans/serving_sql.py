"""Reference SQL (DuckDB dialect) for the serving jobs."""

from tickwise.plans.candles_sql import rollup_sql
from tickwise.plans.indicators_sql import ZSCORE_CTE
from tickwise.plans.ingest_sql import ELEMENTS_CTE
from tickwise.plans.trades_sql import DECODED_TRADES_CTE

_END = "(SELECT max(window_end) FROM minute_candles)"

CANDLES_PANEL_SQL = f"""
SELECT bucket AS "time", "open", high, low, "close", volume FROM ({rollup_sql(300)})
WHERE symbol = 'BTCUSDT' AND bucket >= {_END} - INTERVAL 6 HOUR AND bucket < {_END}
ORDER BY "time"
"""

VOLUME_PANEL_SQL = f"""
SELECT bucket AS "time", volume FROM ({rollup_sql(300)})
WHERE symbol = 'BTCUSDT' AND bucket >= {_END} - INTERVAL 6 HOUR AND bucket < {_END}
ORDER BY "time"
"""

VWAP_PANEL_SQL = f"""
SELECT window_start AS "time", vwap FROM minute_candles
WHERE symbol = 'BTCUSDT' AND window_start >= {_END} - INTERVAL 6 HOUR AND window_start < {_END}
ORDER BY "time"
"""

LATEST_MARKET_SQL = "WITH " + ELEMENTS_CTE + """
SELECT symbol, market_cap_rank, price_change_percentage_24h_in_currency AS price_change_pct_24h,
       CASE WHEN price_change_percentage_24h_in_currency < 0 THEN 'red'
            WHEN price_change_percentage_24h_in_currency >= 2 THEN 'green'
            WHEN price_change_percentage_24h_in_currency IS NOT NULL THEN 'yellow' END AS band
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC, market_cap_rank ASC NULLS LAST,
                           price_change_percentage_24h_in_currency DESC NULLS LAST) = 1
"""


def _round(col: str, scale: int) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DECIMAL(38,{scale}))"


RECENT_ANOMALIES_SQL = "WITH " + ZSCORE_CTE + f"""
SELECT detected_at AS "time", symbol, {_round('anomaly_score', 2)} AS score, {_round('close_price', 2)} AS price,
       {_round('volume', 4)} AS volume
FROM anomalies WHERE detected_at >= (SELECT min(window_start) FROM minute_candles)
ORDER BY detected_at DESC, symbol LIMIT 50
"""

OHLCV_HISTORY_SQL = f"""
SELECT * FROM ({rollup_sql(900, "(SELECT * FROM minute_candles WHERE symbol = 'BTCUSDT' AND window_start >= "
                                + _END + " - INTERVAL 24 HOUR AND window_start < " + _END + ")")})
ORDER BY bucket
"""

ANOMALY_SEARCH_SQL = "WITH " + ZSCORE_CTE + f"""
SELECT * FROM anomalies
WHERE symbol = 'BTCUSDT' AND detected_at >= {_END} - INTERVAL 24 HOUR AND detected_at <= {_END}
  AND anomaly_score >= 3.5
ORDER BY detected_at DESC
"""

_SNAPSHOT = """
snap AS (
    SELECT *, window_end AS updated_at FROM minute_candles
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
)
"""

INDICATOR_GET_SQL = "WITH " + _SNAPSHOT + f"""
SELECT * FROM snap WHERE symbol = 'BTCUSDT' AND {_END} - updated_at < INTERVAL 120 SECOND
"""

INDICATOR_LIST_SQL = "WITH " + _SNAPSHOT + f"""
SELECT c.symbol FROM asset_catalog c
WHERE c.served AND EXISTS (SELECT 1 FROM snap s WHERE s.symbol = c.symbol
                           AND {_END} - s.updated_at < INTERVAL 120 SECOND)
"""

DIVERGENCE_SQL = "WITH " + ELEMENTS_CTE + "," + DECODED_TRADES_CTE + """
, _snap AS (SELECT row_number() OVER () AS sid, * FROM snapshots)
, _last AS (
    SELECT s.sid, max({'t': v.trade_time, 'i': v.trade_id, 'p': v.price}) AS lt
    FROM _snap s JOIN valid v ON v.symbol = s.symbol AND v.trade_time <= s.polled_at
    GROUP BY s.sid
)
SELECT s.symbol, s.polled_at, s.current_price, l.lt.t AS trade_time, l.lt.p AS trade_price,
       CASE WHEN l.lt.p <> 0 THEN (s.current_price / l.lt.p - 1) * 100 END AS divergence_pct
FROM _snap s LEFT JOIN _last l USING (sid)
"""

MARKET_DOMINANCE_SQL = "WITH " + ELEMENTS_CTE + """
, _minutes AS (SELECT DISTINCT window_start AS minute FROM minute_candles)
, _prices AS (SELECT symbol, window_start, max(close_price) AS price FROM minute_candles WHERE close_price IS NOT NULL GROUP BY ALL)
, _supplies AS (
    SELECT symbol, polled_at, max(circulating_supply) AS supply FROM snapshots WHERE circulating_supply IS NOT NULL GROUP BY ALL
), _priced AS (
    SELECT m.minute, p.symbol, arg_max(p.price, p.window_start) AS price
    FROM _minutes m JOIN _prices p ON p.window_start <= m.minute
    WHERE p.symbol IN (SELECT symbol FROM asset_catalog WHERE quote_asset = 'USDT')
    GROUP BY ALL
), _supplied AS (
    SELECT m.minute, s.symbol, arg_max(s.supply, s.polled_at) AS supply
    FROM _minutes m JOIN _supplies s ON s.polled_at < epoch_ms(m.minute) + 60000
    GROUP BY ALL
), _valued AS (SELECT minute, symbol, price, supply, price * supply AS market_value FROM _priced JOIN _supplied USING (minute, symbol))
SELECT *, market_value / nullif(sum(market_value) OVER (PARTITION BY minute), 0) AS share FROM _valued
"""
