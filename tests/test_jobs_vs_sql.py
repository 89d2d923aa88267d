"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from feedmart.jobs import loads as load_jobs
from feedmart.jobs import matches as match_jobs
from feedmart.jobs import pages as page_jobs
from feedmart.jobs import streams as stream_jobs
from feedmart.jobs import trade_cleaning as cleaning_jobs
from feedmart.jobs import trade_summaries as summary_jobs
from tests.compare import assert_same_rows

CASES = {
    "buy_sell_volume": (summary_jobs.buy_sell_volume, summary_jobs.BUY_SELL_VOLUME_SQL),
    "void_trades_removal": (load_jobs.void_trades_removal, load_jobs.VOID_TRADES_REMOVAL_SQL),
    "minute_price_bars": (summary_jobs.minute_price_bars, summary_jobs.MINUTE_PRICE_BARS_SQL),
    "league_table": (match_jobs.league_table, match_jobs.LEAGUE_TABLE_SQL),
    "late_trades_backfill": (stream_jobs.late_trades_backfill, stream_jobs.LATE_TRADES_BACKFILL_SQL),
    "daily_trade_stats": (summary_jobs.daily_trade_stats, summary_jobs.DAILY_TRADE_STATS_SQL),
    "daily_trade_stats_by_symbol": (
        summary_jobs.daily_trade_stats_by_symbol,
        summary_jobs.DAILY_TRADE_STATS_BY_SYMBOL_SQL,
    ),
    "daily_trade_stats_by_exchange": (
        summary_jobs.daily_trade_stats_by_exchange,
        summary_jobs.DAILY_TRADE_STATS_BY_EXCHANGE_SQL,
    ),
    "hourly_exchange_stats": (summary_jobs.hourly_exchange_stats, summary_jobs.HOURLY_EXCHANGE_STATS_SQL),
    "hourly_exchange_stats_by_symbol": (
        summary_jobs.hourly_exchange_stats_by_symbol,
        summary_jobs.HOURLY_EXCHANGE_STATS_BY_SYMBOL_SQL,
    ),
    "hourly_exchange_metrics": (summary_jobs.hourly_exchange_metrics, summary_jobs.HOURLY_EXCHANGE_METRICS_SQL),
    "hourly_exchange_share": (summary_jobs.hourly_exchange_share, summary_jobs.HOURLY_EXCHANGE_SHARE_SQL),
    "hourly_exchange_metrics_by_symbol": (
        summary_jobs.hourly_exchange_metrics_by_symbol,
        summary_jobs.HOURLY_EXCHANGE_METRICS_BY_SYMBOL_SQL,
    ),
    "hourly_exchange_metrics_clock": (
        summary_jobs.hourly_exchange_metrics_clock,
        summary_jobs.HOURLY_EXCHANGE_METRICS_CLOCK_SQL,
    ),
    "hour_total_volume": (summary_jobs.hour_total_volume, summary_jobs.HOUR_TOTAL_VOLUME_SQL),
    "rolling_volume_by_exchange": (
        summary_jobs.rolling_volume_by_exchange,
        summary_jobs.ROLLING_VOLUME_BY_EXCHANGE_SQL,
    ),
    "rolling_volume_by_exchange_clock": (
        summary_jobs.rolling_volume_by_exchange_clock,
        summary_jobs.ROLLING_VOLUME_BY_EXCHANGE_CLOCK_SQL,
    ),
    "rolling_volume_all_exchanges": (
        summary_jobs.rolling_volume_all_exchanges,
        summary_jobs.ROLLING_VOLUME_ALL_EXCHANGES_SQL,
    ),
    "rolling_volume_all_exchanges_clock": (
        summary_jobs.rolling_volume_all_exchanges_clock,
        summary_jobs.ROLLING_VOLUME_ALL_EXCHANGES_CLOCK_SQL,
    ),
    "hourly_price_change": (summary_jobs.hourly_price_change, summary_jobs.HOURLY_PRICE_CHANGE_SQL),
    "normalize_ns_timestamp": (cleaning_jobs.normalize_ns_timestamp, cleaning_jobs.NORMALIZE_NS_TIMESTAMP_SQL),
    "time_buckets": (cleaning_jobs.time_buckets, cleaning_jobs.TIME_BUCKETS_SQL),
    "rename_columns": (cleaning_jobs.rename_columns, cleaning_jobs.RENAME_COLUMNS_SQL),
    "keep_columns": (cleaning_jobs.keep_columns, cleaning_jobs.KEEP_COLUMNS_SQL),
    "nan_to_null": (cleaning_jobs.nan_to_null, cleaning_jobs.NAN_TO_NULL_SQL),
    "lookup_join": (cleaning_jobs.lookup_join, cleaning_jobs.LOOKUP_JOIN_SQL),
    "clean_trades": (cleaning_jobs.clean_trades, cleaning_jobs.CLEAN_TRADES_SQL),
    "sort_by_time": (cleaning_jobs.sort_by_time, cleaning_jobs.SORT_BY_TIME_SQL),
    "unknown_exchange_trades": (cleaning_jobs.unknown_exchange_trades, cleaning_jobs.UNKNOWN_EXCHANGE_TRADES_SQL),
    "union_batches": (cleaning_jobs.union_batches, cleaning_jobs.UNION_BATCHES_SQL),
    "repeated_trade_report": (cleaning_jobs.repeated_trade_report, cleaning_jobs.REPEATED_TRADE_REPORT_SQL),
    "scan_trades": (page_jobs.scan_trades, page_jobs.SCAN_TRADES_SQL),
    "split_date_range": (page_jobs.split_date_range, page_jobs.SPLIT_DATE_RANGE_SQL),
    "page_chain_report": (page_jobs.page_chain_report, page_jobs.PAGE_CHAIN_REPORT_SQL),
    "flatten_json": (match_jobs.flatten_json, match_jobs.FLATTEN_JSON_SQL),
    "drop_columns": (match_jobs.drop_columns, match_jobs.DROP_COLUMNS_SQL),
    "lowercase_columns": (match_jobs.lowercase_columns, match_jobs.LOWERCASE_COLUMNS_SQL),
    "coerce_nullable_int": (match_jobs.coerce_nullable_int, match_jobs.COERCE_NULLABLE_INT_SQL),
    "parse_utc_timestamp": (match_jobs.parse_utc_timestamp, match_jobs.PARSE_UTC_TIMESTAMP_SQL),
    "parse_date": (match_jobs.parse_date, match_jobs.PARSE_DATE_SQL),
    "clean_matches": (match_jobs.clean_matches, match_jobs.CLEAN_MATCHES_SQL),
    "align_to_schema": (match_jobs.align_to_schema, match_jobs.ALIGN_TO_SCHEMA_SQL),
    "match_status_history": (match_jobs.match_status_history, match_jobs.MATCH_STATUS_HISTORY_SQL),
    "scan_competitions": (match_jobs.scan_competitions, match_jobs.SCAN_COMPETITIONS_SQL),
    "competition_ids": (match_jobs.competition_ids, match_jobs.COMPETITION_IDS_SQL),
    "scan_table": (match_jobs.scan_table, match_jobs.SCAN_TABLE_SQL),
    "scan_sql": (match_jobs.scan_sql, match_jobs.SCAN_SQL_SQL),
    "high_water_mark": (load_jobs.high_water_mark, load_jobs.HIGH_WATER_MARK_SQL),
    "high_water_mark_by_symbol": (load_jobs.high_water_mark_by_symbol, load_jobs.HIGH_WATER_MARK_BY_SYMBOL_SQL),
    "next_start_time": (load_jobs.next_start_time, load_jobs.NEXT_START_TIME_SQL),
    "incremental_filter": (load_jobs.incremental_filter, load_jobs.INCREMENTAL_FILTER_SQL),
    "assign_record_id": (load_jobs.assign_record_id, load_jobs.ASSIGN_RECORD_ID_SQL),
    "trade_load_counts": (load_jobs.trade_load_counts, load_jobs.TRADE_LOAD_COUNTS_SQL),
    "trades_load": (load_jobs.trades_load, load_jobs.TRADES_LOAD_SQL),
    "trades_full_load": (load_jobs.trades_full_load, load_jobs.TRADES_FULL_LOAD_SQL),
    "refresh_touched_days": (load_jobs.refresh_touched_days, load_jobs.REFRESH_TOUCHED_DAYS_SQL),
    "refresh_derived_tables": (load_jobs.refresh_derived_tables, load_jobs.REFRESH_DERIVED_TABLES_SQL),
    "create_table_as": (load_jobs.create_table_as, load_jobs.CREATE_TABLE_AS_SQL),
    "write_append": (load_jobs.write_append, load_jobs.WRITE_APPEND_SQL),
    "write_overwrite": (load_jobs.write_overwrite, load_jobs.WRITE_OVERWRITE_SQL),
    "write_upsert": (load_jobs.write_upsert, load_jobs.WRITE_UPSERT_SQL),
    "matches_load": (load_jobs.matches_load, load_jobs.MATCHES_LOAD_SQL),
    "replicate_full": (load_jobs.replicate_full, load_jobs.REPLICATE_FULL_SQL),
    "run_configured_jobs": (load_jobs.run_configured_jobs, load_jobs.RUN_CONFIGURED_JOBS_SQL),
    "stream_trades": (stream_jobs.stream_trades, stream_jobs.STREAM_TRADES_SQL),
    "stream_daily_trade_stats": (stream_jobs.stream_daily_trade_stats, stream_jobs.STREAM_DAILY_TRADE_STATS_SQL),
    "stream_hourly_exchange_metrics": (stream_jobs.stream_hourly_exchange_metrics, stream_jobs.STREAM_HOURLY_EXCHANGE_METRICS_SQL),
    "stream_matches": (stream_jobs.stream_matches, stream_jobs.STREAM_MATCHES_SQL),
    "late_trade_report": (stream_jobs.late_trade_report, stream_jobs.LATE_TRADE_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    rows = assert_same_rows(job(spark, tables_dir), tables_dir, sql)
    assert rows >= 0
