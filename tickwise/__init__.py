"""tickwise: market-data analytics on Spark.

Turns raw exchange trades, socket frames, market snapshots and forum posts
into 1-minute OHLCV/VWAP candles, rollups, indicators (RSI, volume z-score
anomalies) and serving queries.  Every job is a DataFrame function, so the
same code runs as a batch job over stored tables and inside Structured
Streaming micro-batches.

Layout:
  functions/  column expressions (decoding, ordering keys, time buckets, text)
  sources/    readers for stored tables and message topics
  operators/  DataFrame -> DataFrame transformations (candles, trades, ...)
  sinks/      partitioned table writes, upserts, retention, quarantine, topics
  streaming/  Structured Streaming jobs
  plans/      runnable jobs: (spark, table_root, **params) -> DataFrame
"""

__version__ = "0.1.0"
