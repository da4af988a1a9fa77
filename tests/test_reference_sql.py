"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from tests import oracle
from tickwise.plans import bar_jobs, bar_sql, delivery_jobs, feed_jobs, feed_sql, market_jobs, regression_jobs, tape_jobs
from tickwise.streaming import aggregates, alerts, dedupe, index

CASES = [
    (bar_jobs.load_bar_history, bar_sql.LOAD_BAR_HISTORY_SQL),
    (bar_jobs.merge_bar_fetches, bar_sql.MERGED_BARS_SQL),
    (bar_jobs.profile_bar_columns, bar_sql.PROFILE_BAR_COLUMNS_SQL),
    (bar_jobs.bar_history_preview, bar_sql.BAR_HISTORY_PREVIEW_SQL),
    (bar_jobs.bar_simple_returns, bar_sql.BAR_SIMPLE_RETURNS_SQL),
    (bar_jobs.day_of_month_bars, bar_sql.DAY_OF_MONTH_BARS_SQL),
    (bar_jobs.resample_15min_means, bar_sql.RESAMPLE_15MIN_MEANS_SQL),
    (bar_jobs.hourly_mean_bars, bar_sql.HOURLY_MEAN_BARS_SQL),
    (bar_jobs.densify_buckets, bar_sql.DENSIFY_BUCKETS_SQL),
    (bar_jobs.pair_days_by_position, bar_sql.PAIR_DAYS_BY_POSITION_SQL),
    (bar_jobs.bar_daily_summary, bar_sql.BAR_DAILY_SUMMARY_SQL),
    (bar_jobs.bar_fetch_revisions, bar_sql.BAR_FETCH_REVISIONS_SQL),
    (bar_jobs.empty_bucket_report, bar_sql.EMPTY_BUCKET_REPORT_SQL),
    (regression_jobs.next_day_close_regression, bar_sql.NEXT_DAY_CLOSE_REGRESSION_SQL),
    (regression_jobs.ols_fitted_values, bar_sql.OLS_FITTED_VALUES_SQL),
    (regression_jobs.next_day_regression_all_day_pairs, bar_sql.NEXT_DAY_REGRESSION_ALL_DAY_PAIRS_SQL),
    (regression_jobs.forecast_next_day_closes, bar_sql.FORECAST_NEXT_DAY_CLOSES_SQL),
    (regression_jobs.backtest_next_day_forecast, bar_sql.BACKTEST_NEXT_DAY_FORECAST_SQL),
    (market_jobs.most_correlated_symbols, bar_sql.MOST_CORRELATED_SYMBOLS_SQL),
    (feed_jobs.complete_bar_history, feed_sql.COMPLETE_BAR_HISTORY_SQL),
    (feed_jobs.audit_run_subscriptions, feed_sql.AUDIT_RUN_SUBSCRIPTIONS_SQL),
    (feed_jobs.next_day_regression_from_trades, bar_sql.NEXT_DAY_REGRESSION_FROM_TRADES_SQL),
    (feed_jobs.extract_trade_fields, feed_sql.EXTRACT_TRADE_FIELDS_SQL),
    (feed_jobs.frame_trade_times, feed_sql.FRAME_TRADE_TIMES_SQL),
    (feed_jobs.decode_trades, feed_sql.DECODE_TRADES_SQL),
    (feed_jobs.run_date_trades, feed_sql.RUN_DATE_TRADES_SQL),
    (feed_jobs.index_documents, feed_sql.INDEX_DOCUMENTS_SQL),
    (feed_jobs.replay_topic_text, feed_sql.REPLAY_TOPIC_TEXT_SQL),
    (feed_jobs.drop_control_frames, feed_sql.DROP_CONTROL_FRAMES_SQL),
    (feed_jobs.select_watchlist_frames, feed_sql.SELECT_WATCHLIST_FRAMES_SQL),
    (feed_jobs.capture_window_frames, feed_sql.CAPTURE_WINDOW_FRAMES_SQL),
    (feed_jobs.relay_feed_to_topic, feed_sql.RELAY_FEED_TO_TOPIC_SQL),
    (feed_jobs.capture_run_summary, feed_sql.CAPTURE_RUN_SUMMARY_SQL),
    (feed_jobs.infer_capture_sessions, feed_sql.INFER_CAPTURE_SESSIONS_SQL),
    (feed_jobs.partition_minute_throughput, feed_sql.PARTITION_MINUTE_THROUGHPUT_SQL),
    (feed_jobs.offset_gap_report, feed_sql.OFFSET_GAP_REPORT_SQL),
    (feed_jobs.quarantine_bad_frames, feed_sql.QUARANTINE_BAD_FRAMES_SQL),
    (feed_jobs.dedupe_trades, feed_sql.DEDUPE_TRADES_SQL),
    (feed_jobs.late_trade_report, feed_sql.LATE_TRADE_REPORT_SQL),
    (feed_jobs.unknown_ticker_frames, feed_sql.UNKNOWN_TICKER_FRAMES_SQL),
    (feed_jobs.exchange_daily_activity, feed_sql.EXCHANGE_DAILY_ACTIVITY_SQL),
    (feed_jobs.top_tickers_by_trades, feed_sql.TOP_TICKERS_BY_TRADES_SQL),
    (feed_jobs.trade_minute_bars, feed_sql.TRADE_MINUTE_BARS_SQL),
    (feed_jobs.trade_daily_bars, feed_sql.TRADE_DAILY_BARS_SQL),
    (feed_jobs.trade_vwap_minute_bars, feed_sql.TRADE_VWAP_MINUTE_BARS_SQL),
    (feed_jobs.bar_trade_reconciliation, bar_sql.BAR_TRADE_RECONCILIATION_SQL),
    (feed_jobs.watchlist_activity, feed_sql.WATCHLIST_ACTIVITY_SQL),
    (feed_jobs.profile_trade_columns, feed_sql.PROFILE_TRADE_COLUMNS_SQL),
    (feed_jobs.discover_feed_schema, feed_sql.DISCOVER_FEED_SCHEMA_SQL),
    (tape_jobs.build_trade_tape, feed_sql.TRADE_TAPE_SQL),
    (tape_jobs.separate_misprints, feed_sql.SEPARATE_MISPRINTS_SQL),
    (delivery_jobs.duplicate_frame_report, feed_sql.DUPLICATE_FRAME_REPORT_SQL),
    (delivery_jobs.lost_acked_records, feed_sql.LOST_ACKED_RECORDS_SQL),
    (delivery_jobs.topic_round_trip_audit, feed_sql.TOPIC_ROUND_TRIP_AUDIT_SQL),
    (delivery_jobs.send_outcome_summary, feed_sql.SEND_OUTCOME_SUMMARY_SQL),
    (index.backfill_index_for_date, feed_sql.BACKFILL_INDEX_FOR_DATE_SQL),
    (index.ingest_trades_to_index, feed_sql.INGEST_TRADES_TO_INDEX_SQL),
    (index.ingest_trades_continuously, feed_sql.INGEST_TRADES_CONTINUOUSLY_SQL),
    (dedupe.stream_trade_dedupe, feed_sql.STREAM_TRADE_DEDUPE_SQL),
    (alerts.stream_price_alerts, feed_sql.STREAM_PRICE_ALERTS_SQL),
    (aggregates.stream_day_movers, feed_sql.STREAM_DAY_MOVERS_SQL),
    (aggregates.stream_minute_bars, feed_sql.STREAM_MINUTE_BARS_SQL),
    (aggregates.stream_latest_trade_per_ticker, feed_sql.STREAM_LATEST_TRADE_PER_TICKER_SQL),
    (aggregates.stream_run_date_ticker_counts, feed_sql.STREAM_RUN_DATE_TICKER_COUNTS_SQL),
]


# The odd-rows folder is also checked with DuckDB in another time zone: the
# reference SQL takes every date and bucket in UTC explicitly.
FOLDERS = [("sf0.01", "UTC"), ("odd", "America/New_York")]


@pytest.mark.parametrize("folder,duck_zone", FOLDERS, ids=[f[0] for f in FOLDERS])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, duck_zone, job, sql):
    data_dir = f"{data_root}/{folder}"
    problems = oracle.diff(job(spark, data_dir), oracle.duck(data_dir, duck_zone), sql)
    assert not problems, problems
