"""Fixed schemas of the messages and tables the jobs exchange."""

from pyspark.sql import types as T

# The eight fields of a trade message, in message order.
TRADE_FIELDS = [
    ("symbol", T.StringType()),
    ("trade_id", T.LongType()),
    ("price", T.DoubleType()),
    ("quantity", T.DoubleType()),
    ("buyer_market_maker", T.BooleanType()),
    ("trade_time", T.LongType()),
    ("event_time", T.LongType()),
    ("ingestion_time", T.LongType()),
]
TRADE_COLUMNS = [name for name, _ in TRADE_FIELDS]
TRADE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRADE_FIELDS])

# Columns of a message-queue record (the trade topic dump has this shape).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_ID = ["topic", "partition", "offset"]

# The stored 1-minute candle, key (window_start, symbol).
CANDLE_COLUMNS = ["window_start", "window_end", "symbol", "open_price", "high_price",
                  "low_price", "close_price", "volume", "trade_count", "vwap"]
CANDLE_KEY = ["window_start", "symbol"]
# Stored candle tables are partitioned by hour: streaming upserts rewrite one hour, not a day.
CANDLE_GRAIN = "hour"
CANDLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("vwap", T.DoubleType()),
])

# A rolled-up candle (5 minutes and coarser).
ROLLUP_COLUMNS = ["bucket", "symbol", "open", "high", "low", "close", "volume", "trades",
                  "avg_vwap", "vwap"]

# The stored trade ledger (one row per valid trade message, no key).
LEDGER_COLUMNS = ["time", "symbol", "price", "quantity", "notional_value",
                  "buyer_market_maker", "ingested_at"]

# A volume anomaly.
ANOMALY_COLUMNS = ["detected_at", "symbol", "anomaly_score", "close_price", "volume"]

# A volume alert: one lasting spike of a symbol.
ALERT_COLUMNS = ["symbol", "opened_at", "last_seen_at", "anomalies", "peak_score"]

# Market snapshot record (one coin of one poll).
SNAPSHOT_COLUMNS = [
    "symbol", "coin_id", "name", "current_price", "market_cap", "market_cap_rank",
    "total_volume_24h", "high_24h", "low_24h", "price_change_percentage_1h_in_currency",
    "price_change_percentage_24h_in_currency", "price_change_percentage_7d_in_currency",
    "circulating_supply", "polled_at",
]

# Keys every coin object of a market response must carry.
MARKET_REQUIRED_KEYS = ["id", "name", "current_price", "market_cap", "market_cap_rank",
                        "total_volume", "high_24h", "low_24h", "circulating_supply"]
MARKET_ELEMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.IntegerType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("high_24h", T.DoubleType()),
    T.StructField("low_24h", T.DoubleType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("price_change_percentage_1h_in_currency", T.DoubleType()),
    T.StructField("price_change_percentage_24h_in_currency", T.DoubleType()),
    T.StructField("price_change_percentage_7d_in_currency", T.DoubleType()),
])

# Keys an exchange trade frame must carry (case-sensitive one-letter keys).
FRAME_REQUIRED_KEYS = ["s", "t", "p", "q", "m", "T", "E"]
