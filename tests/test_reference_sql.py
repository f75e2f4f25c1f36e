"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from tickwise.plans import (candles, candles_sql, indicators, indicators_sql, ingest, ingest_sql, serving,
                            serving_sql, trades, trades_sql)

CASES = [
    (trades.decode_trade_messages, trades_sql.DECODE_TRADE_MESSAGES_SQL, False),
    (trades.check_trade_constraints, trades_sql.TRADE_REJECTS_SQL, False),
    (trades.deduplicated_trades, trades_sql.FIRST_ARRIVAL_TRADES_SQL, False),
    (trades.duplicate_trade_deliveries, trades_sql.DUPLICATE_DELIVERIES_SQL, False),
    (trades.late_trade_report, trades_sql.LATE_TRADES_SQL, False),
    (trades.ingestion_lag_stats, trades_sql.INGESTION_LAG_SQL, False),
    (trades.top_symbols_by_notional, trades_sql.TOP_NOTIONAL_SQL, False),
    (trades.trade_ledger_write, trades_sql.LEDGER_SQL, False),
    (trades.trade_ledger_retention, trades_sql.LEDGER_AFTER_RETENTION_SQL, False),
    (trades.ledger_symbol_range_scan, trades_sql.LEDGER_RANGE_SCAN_SQL, False),
    (trades.topic_replay_from_offsets, trades_sql.ALL_MESSAGES_SQL, False),
    (candles.minute_candles_from_trades, trades_sql.MINUTE_CANDLES_SQL, False),
    (candles.candle_rollup_5m, candles_sql.ROLLUP_5M_SQL, False),
    (candles.multi_interval_candles, candles_sql.MULTI_INTERVAL_SQL, False),
    (candles.candle_backfill_range, candles_sql.BACKFILLED_CANDLES_SQL, False),
    (candles.candle_reconciliation, candles_sql.RECONCILIATION_SQL, False),
    (candles.candle_retention, candles_sql.CANDLES_AFTER_RETENTION_SQL, False),
    (candles.check_candle_constraints, candles_sql.CANDLE_VIOLATIONS_SQL, False),
    (candles.candle_gap_report, candles_sql.CANDLE_GAPS_SQL, False),
    (candles.rollup_refresh_job, candles_sql.REFRESHED_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data, job, sql, ordered):
    root = data_root(data)
    expected = duck(root).execute(sql).fetchdf()
    assert_same_rows(job(spark, root), expected, ordered=ordered, rel=1e-6)


INGEST_CASES = [
    (ingest.exchange_frame_rejects, ingest_sql.FRAME_REJECTS_SQL),
    (ingest.frame_to_candle_flow, ingest_sql.FRAME_CANDLES_SQL),
    (ingest.market_metadata_ingest, ingest_sql.SNAPSHOTS_SQL),
    (ingest.market_response_rejects, ingest_sql.RESPONSE_REJECTS_SQL),
    (ingest.forum_post_ingest, ingest_sql.POST_RECORDS_SQL),
    (ingest.tag_post_symbols_whole_word, ingest_sql.WHOLE_WORD_TAGS_SQL),
    (ingest.post_latest_version, ingest_sql.LATEST_POSTS_SQL),
    (ingest.symbol_mentions_hourly, ingest_sql.MENTIONS_HOURLY_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", INGEST_CASES, ids=[c[0].__name__ for c in INGEST_CASES])
def test_ingest_job_matches_reference_sql(spark, data, job, sql):
    root = data_root(data)
    expected = duck(root).execute(sql).fetchdf()
    assert_same_rows(job(spark, root), expected, rel=1e-6)


SERVING_CASES = [
    (indicators.volume_zscore_series, indicators_sql.ZSCORE_SQL, False),
    (indicators.anomaly_detector_job, indicators_sql.ANOMALIES_SQL, False),
    (indicators.rsi_14, indicators_sql.RSI_SQL, False),
    (indicators.rsi_incremental_carry, indicators_sql.RSI_AFTER_CUT_SQL, False),
    (serving.dash_candles_5m, serving_sql.CANDLES_PANEL_SQL, True),
    (serving.dash_volume_5m, serving_sql.VOLUME_PANEL_SQL, True),
    (serving.dash_vwap_1m, serving_sql.VWAP_PANEL_SQL, True),
    (serving.dash_latest_market, serving_sql.LATEST_MARKET_SQL, False),
    (serving.dash_recent_anomalies, serving_sql.RECENT_ANOMALIES_SQL, True),
    (serving.api_ohlcv_history, serving_sql.OHLCV_HISTORY_SQL, True),
    (serving.api_anomaly_search, serving_sql.ANOMALY_SEARCH_SQL, True),
    (serving.indicator_api_get, serving_sql.INDICATOR_GET_SQL, False),
    (serving.indicator_api_list, serving_sql.INDICATOR_LIST_SQL, False),
    (serving.snapshot_trade_divergence, serving_sql.DIVERGENCE_SQL, False),
    (serving.market_dominance_series, serving_sql.MARKET_DOMINANCE_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", SERVING_CASES, ids=[c[0].__name__ for c in SERVING_CASES])
def test_serving_job_matches_reference_sql(spark, data, job, sql, ordered):
    root = data_root(data)
    expected = duck(root).execute(sql).fetchdf()
    assert_same_rows(job(spark, root), expected, ordered=ordered, rel=1e-6)
