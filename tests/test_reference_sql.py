"""Each batch job against its reference SQL on the sf0.01 tables and on the odd tables.

The odd tables are a small copy with extra nulls, repeated rows and repeated
keys, so every job also meets its edge cases there.
"""

from __future__ import annotations

import os

import pytest

from tickflow.plans import jobs, streaming_jobs
from tickflow.plans import reference_sql as ref
from tests.support import assert_same_rows, duckdb_result

CASES = [
    ("parse_ticks", jobs.parse_ticks_job, ref.PARSE_TICKS_SQL, ["partition", "offset"]),
    ("parse_bars", jobs.parse_bars_job, ref.PARSE_BARS_SQL, ["partition", "offset"]),
    ("topic_replay", jobs.topic_replay_job, ref.TOPIC_REPLAY_SQL, ["partition", "offset"]),
    ("message_quarantine", jobs.message_quarantine_job, ref.MESSAGE_QUARANTINE_SQL, ["partition", "offset"]),
    ("message_quality_daily", jobs.message_quality_daily_job, ref.MESSAGE_QUALITY_DAILY_SQL, ["day", "outcome"]),
    ("window_avg_close", jobs.window_avg_close_job, ref.WINDOW_AVG_CLOSE_SQL, ["symbol", "window_start"]),
    ("sliding_window_avg", jobs.sliding_window_avg_job, ref.SLIDING_WINDOW_AVG_SQL, ["symbol", "window_start"]),
    ("rolling_avg_last_n", jobs.rolling_avg_last_n_job, ref.ROLLING_AVG_LAST_N_SQL, ["partition", "offset"]),
    ("live_series_multi", jobs.live_series_multi_job, ref.LIVE_SERIES_MULTI_SQL, ["partition", "offset"]),
    ("live_series_single", jobs.live_series_single_job, ref.LIVE_SERIES_SINGLE_SQL, ["partition", "offset"]),
    ("live_board_multi", jobs.live_board_multi_job, ref.LIVE_BOARD_MULTI_SQL, ["symbol"]),
    ("late_ticks", jobs.late_ticks_job, ref.LATE_TICKS_SQL, ["partition", "offset"]),
    ("price_move_alerts", jobs.price_move_alerts_job, ref.PRICE_MOVE_ALERTS_SQL, ["partition", "offset"]),
    ("trades_dedup", jobs.trades_dedup_job, ref.TRADES_DEDUP_SQL, ["trade_id"]),
    ("minute_bars_from_trades", jobs.minute_bars_from_trades_job, ref.MINUTE_BARS_FROM_TRADES_SQL, ["symbol", "bar_ts"]),
    ("daily_ohlcv", jobs.daily_ohlcv_job, ref.DAILY_OHLCV_SQL, ["symbol", "day"]),
    ("vwap_window", jobs.vwap_window_job, ref.VWAP_WINDOW_SQL, ["symbol", "window_start"]),
    ("venue_share", jobs.venue_share_job, ref.VENUE_SHARE_SQL, ["symbol", "day", "venue"]),
    ("volume_profile", jobs.volume_profile_job, ref.VOLUME_PROFILE_SQL, ["symbol", "day", "band_low"]),
    ("session_open_close", jobs.session_open_close_job, ref.SESSION_OPEN_CLOSE_SQL, ["symbol", "day"]),
    ("session_vwap_running", jobs.session_vwap_running_job, ref.SESSION_VWAP_RUNNING_SQL, ["trade_id"]),
    ("bar_records", jobs.bar_records_job, ref.BAR_RECORDS_SQL, ["row_id"]),
    ("vendor_bar_quarantine", jobs.vendor_bar_quarantine_job, ref.VENDOR_BAR_QUARANTINE_SQL, ["row_id"]),
    ("vendor_bars_curate", jobs.vendor_bars_curate_job, ref.VENDOR_BARS_CURATE_SQL, ["symbol", "ts"]),
    ("latest_session_bars", jobs.latest_session_bars_job, ref.LATEST_SESSION_BARS_SQL, ["row_id"]),
    ("watchlist_missing", jobs.watchlist_missing_job, ref.WATCHLIST_MISSING_SQL, ["symbol"]),
    ("daily_bars_from_vendor", jobs.daily_bars_from_vendor_job, ref.DAILY_BARS_FROM_VENDOR_SQL, ["symbol", "day"]),
    ("missing_minutes", jobs.missing_minutes_job, ref.MISSING_MINUTES_SQL, ["symbol", "minute_ts"]),
    ("gap_fill_minute_bars", jobs.gap_fill_minute_bars_job, ref.GAP_FILL_MINUTE_BARS_SQL, ["symbol", "ts"]),
    ("feed_status", jobs.feed_status_job, ref.FEED_STATUS_SQL, ["symbol"]),
    ("bars_from_messages_upsert", jobs.bars_from_messages_upsert_job, ref.BARS_FROM_MESSAGES_UPSERT_SQL, ["symbol", "ts"]),
    ("repeated_polls_report", jobs.repeated_polls_report_job, ref.REPEATED_POLLS_REPORT_SQL, ["symbol", "ts"]),
    ("feed_vs_vendor_reconcile", jobs.feed_vs_vendor_reconcile_job, ref.FEED_VS_VENDOR_RECONCILE_SQL, ["symbol", "ts"]),
    ("bar_trade_reconcile", jobs.bar_trade_reconcile_job, ref.BAR_TRADE_RECONCILE_SQL, ["symbol", "ts"]),
    ("trades_asof_vendor_bar", jobs.trades_asof_vendor_bar_job, ref.TRADES_ASOF_VENDOR_BAR_SQL, ["trade_id"]),
    ("feed_latency", jobs.feed_latency_job, ref.FEED_LATENCY_SQL, ["symbol", "day"]),
    ("daily_feed_digest", jobs.daily_feed_digest_job, ref.DAILY_FEED_DIGEST_SQL, ["symbol", "day"]),
    ("watchlist_coverage_daily", jobs.watchlist_coverage_daily_job, ref.WATCHLIST_COVERAGE_DAILY_SQL, ["symbol", "day"]),
    ("feed_gap_alerts", jobs.feed_gap_alerts_job, ref.FEED_GAP_ALERTS_SQL, ["symbol", "gap_start"]),
    ("stale_symbols", jobs.stale_symbols_job, ref.STALE_SYMBOLS_SQL, ["symbol", "gap_start"]),
    ("minute_returns", jobs.minute_returns_job, ref.MINUTE_RETURNS_SQL, ["symbol", "bar_ts"]),
    ("realized_volatility_daily", jobs.realized_volatility_daily_job, ref.REALIZED_VOLATILITY_DAILY_SQL, ["symbol", "day"]),
    ("top_movers_daily", jobs.top_movers_daily_job, ref.TOP_MOVERS_DAILY_SQL, ["day", "rank"]),
    ("bollinger_bands", jobs.bollinger_bands_job, ref.BOLLINGER_BANDS_SQL, ["symbol", "bar_ts"]),
    ("return_zscore_anomalies", jobs.return_zscore_anomalies_job, ref.RETURN_ZSCORE_ANOMALIES_SQL, ["symbol", "bar_ts"]),
    ("volume_trend_fit", jobs.volume_trend_fit_job, ref.VOLUME_TREND_FIT_SQL, ["symbol"]),
    ("symbol_correlation", jobs.symbol_correlation_job, ref.SYMBOL_CORRELATION_SQL, ["symbol_a", "symbol_b"]),
    ("approx_distinct_symbols_daily", jobs.approx_distinct_symbols_daily_job, ref.APPROX_DISTINCT_SYMBOLS_DAILY_SQL, ["day"]),
    ("payload_fields", jobs.payload_fields_job, ref.PAYLOAD_FIELDS_SQL, ["field", "json_type"]),
    ("consolidated_minute_bars", jobs.consolidated_minute_bars_job, ref.CONSOLIDATED_MINUTE_BARS_SQL, ["symbol", "ts"]),
    ("vendor_bar_versions", jobs.vendor_bar_versions_job, ref.VENDOR_BAR_VERSIONS_SQL, ["symbol", "ts", "version"]),
    ("ma_crossover_backtest", jobs.ma_crossover_backtest_job, ref.MA_CROSSOVER_BACKTEST_SQL, ["symbol"]),
    ("watchlist_index", jobs.watchlist_index_job, ref.WATCHLIST_INDEX_SQL, ["minute_ts"]),
    ("feed_backfill", jobs.feed_backfill_job, ref.FEED_BACKFILL_BARS_SQL, ["symbol", "ts"]),
    ("stream_topic_clean", streaming_jobs.stream_topic_clean_job, ref.TOPIC_CLEAN_BARS_SQL, ["partition", "offset"]),
    ("approx_heavy_symbols", jobs.approx_heavy_symbols_job, ref.APPROX_HEAVY_SYMBOLS_SQL, ["symbol"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_small, name, job, sql, keys):
    expected = duckdb_result(sql, sf_small)
    actual = job(spark, sf_small).toPandas()
    assert_same_rows(actual, expected, keys, rel=1e-9, abs_=1e-9)


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, keys):
    expected = duckdb_result(sql, odd_dir)
    actual = job(spark, odd_dir).toPandas()
    assert_same_rows(actual, expected, keys, rel=1e-9, abs_=1e-9)
