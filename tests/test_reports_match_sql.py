"""Each batch report equals its expected-result SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from brook.plans import (
    access_log_reports as al,
    book_reports as bk,
    layout_reports as lay,
    member_reports as mem,
    passenger_reports as ps,
    quote_reports as qt,
    raw_log_reports as raw,
    topic_reports as tp,
    traffic_reports as tr,
)
from brook.streaming import jobs
from tests.conftest import duckdb_rows, spark_rows

CASES = {
    "log_row_count": (al.log_row_count, al.LOG_ROW_COUNT_SQL),
    "csv_log_latency_seconds": (al.csv_log_latency_seconds, al.CSV_LOG_LATENCY_SECONDS_SQL),
    "csv_log_bad_request_users": (al.csv_log_bad_request_users, al.CSV_LOG_BAD_REQUEST_USERS_SQL),
    "csv_log_latency_stats": (al.csv_log_latency_stats, al.CSV_LOG_LATENCY_STATS_SQL),
    "csv_log_minute_ips": (al.csv_log_minute_ips, al.CSV_LOG_MINUTE_IPS_SQL),
    "ip_minute_hits": (al.ip_minute_hits, al.IP_MINUTE_HITS_SQL),
    "requests_as_of": (al.requests_as_of, al.REQUESTS_AS_OF_SQL),
    "endpoint_counts_batch_plus_recent": (al.endpoint_counts_batch_plus_recent, al.ENDPOINT_COUNTS_SQL),
    "hourly_error_share": (al.hourly_error_share, al.HOURLY_ERROR_SHARE_SQL),
    "method_status_grid": (al.method_status_grid, al.METHOD_STATUS_GRID_SQL),
    "status_lookup_broadcast": (al.status_lookup_broadcast, al.STATUS_LOOKUP_SQL),
    "latency_band_join": (al.latency_band_join, al.LATENCY_BAND_SQL),
    "cached_log_recounts": (al.cached_log_recounts, al.CACHED_LOG_RECOUNTS_SQL),
    "request_log_ip_sessions": (al.request_log_ip_sessions, al.REQUEST_LOG_IP_SESSIONS_SQL),
    "raw_log_method_counts": (raw.raw_log_method_counts, raw.RAW_LOG_METHOD_COUNTS_SQL),
    "raw_log_not_found": (raw.raw_log_not_found, raw.RAW_LOG_NOT_FOUND_SQL),
    "raw_log_success": (raw.raw_log_success, raw.RAW_LOG_SUCCESS_SQL),
    "raw_log_post_playbooks": (raw.raw_log_post_playbooks, raw.RAW_LOG_POST_PLAYBOOKS_SQL),
    "raw_log_requests_per_minute": (raw.raw_log_requests_per_minute, raw.RAW_LOG_REQUESTS_PER_MINUTE_SQL),
    "raw_log_ips_by_status_method": (raw.raw_log_ips_by_status_method, raw.RAW_LOG_IPS_BY_STATUS_METHOD_SQL),
    "raw_log_ip_hits_by_status_method": (raw.raw_log_ip_hits_by_status_method, raw.RAW_LOG_IP_HITS_SQL),
    "member_join_inner": (mem.member_join_inner, mem.MEMBER_JOIN_SQL["inner"]),
    "member_join_left": (mem.member_join_left, mem.MEMBER_JOIN_SQL["left"]),
    "member_join_right": (mem.member_join_right, mem.MEMBER_JOIN_SQL["right"]),
    "member_join_full": (mem.member_join_full, mem.MEMBER_JOIN_SQL["full"]),
    "member_join_bucketed": (mem.member_join_bucketed, mem.MEMBER_JOIN_SQL["inner"]),
    "member_join_copartitioned": (mem.member_join_copartitioned, mem.MEMBER_JOIN_COPARTITIONED_SQL),
    "visits_for_name": (mem.visits_for_name, mem.VISITS_FOR_NAME_SQL),
    "members_first_rows": (mem.members_first_rows, mem.MEMBERS_FIRST_ROWS_SQL),
    "traffic_hourly_totals": (tr.traffic_hourly_totals, tr.TRAFFIC_HOURLY_TOTALS_SQL),
    "traffic_sliding_totals": (tr.traffic_sliding_totals, tr.TRAFFIC_SLIDING_TOTALS_SQL),
    "top_domain_per_hour": (tr.top_domain_per_hour, tr.TOP_DOMAIN_PER_HOUR_SQL),
    "traffic_domain_sessions": (tr.traffic_domain_sessions, tr.TRAFFIC_DOMAIN_SESSIONS_SQL),
    "traffic_drop_redelivered": (tr.traffic_drop_redelivered, tr.TRAFFIC_DROP_REDELIVERED_SQL),
    "quote_parse": (qt.quote_parse, qt.QUOTE_PARSE_SQL),
    "quote_malformed_lines": (qt.quote_malformed_lines, qt.QUOTE_MALFORMED_LINES_SQL),
    "quotes_per_ticker": (qt.quotes_per_ticker, qt.QUOTES_PER_TICKER_SQL),
    "volume_per_date": (qt.volume_per_date, qt.VOLUME_PER_DATE_SQL),
    "quotes_for_ticker": (qt.quotes_for_ticker, qt.QUOTES_FOR_TICKER_SQL),
    "quotes_high_volume": (qt.quotes_high_volume, qt.QUOTES_HIGH_VOLUME_SQL),
    "first_class_adults": (ps.first_class_adults, ps.FIRST_CLASS_ADULTS_SQL),
    "passengers_coalesced_write": (ps.passengers_coalesced_write, ps.FIRST_CLASS_ADULTS_SQL),
    "passenger_cohort_means": (ps.passenger_cohort_means, ps.PASSENGER_COHORT_MEANS_SQL),
    "request_log_even_files": (lay.request_log_even_files, lay.REQUEST_LOG_ROWS_SQL),
    "request_log_files_by_endpoint": (lay.request_log_files_by_endpoint, lay.REQUEST_LOG_ROWS_SQL),
    "request_log_range_files": (lay.request_log_range_files, lay.REQUEST_LOG_ROWS_SQL),
    "authors_with_books": (bk.authors_with_books, bk.AUTHORS_WITH_BOOKS_SQL),
    "documents_feed_books": (bk.documents_feed_books, bk.DOCUMENTS_FEED_BOOKS_SQL),
    "items_feed_books": (bk.items_feed_books, bk.ITEMS_FEED_BOOKS_SQL),
    "isbn_price_comparison": (bk.isbn_price_comparison, bk.ISBN_PRICE_COMPARISON_SQL),
    "spread_keyless_records": (bk.spread_keyless_records, bk.SPREAD_KEYLESS_RECORDS_SQL),
    "decode_demo_records": (tp.decode_demo_records, tp.DECODE_DEMO_RECORDS_SQL),
    "records_until_marker": (tp.records_until_marker, tp.RECORDS_UNTIL_MARKER_SQL),
    "drop_redelivered_records": (tp.drop_redelivered_records, tp.DROP_REDELIVERED_RECORDS_SQL),
    "consumer_lag": (tp.consumer_lag, tp.CONSUMER_LAG_SQL),
    "topic_partition_profile": (tp.topic_partition_profile, tp.TOPIC_PARTITION_PROFILE_SQL),
    "quote_price_history": (qt.quote_price_history, qt.QUOTE_PRICE_HISTORY_SQL),
    "daily_latency_power_sums": (al.daily_latency_power_sums, al.DAILY_LATENCY_POWER_SUMS_SQL),
    "access_log_daily_report": (al.access_log_daily_report, al.ACCESS_LOG_DAILY_REPORT_SQL),
    "book_master_catalogue": (bk.book_master_catalogue, bk.BOOK_MASTER_CATALOGUE_SQL),
    "book_price_monitor": (jobs.book_price_monitor, bk.BOOK_PRICE_MONITOR_SQL),
    "memo_words": (tp.memo_words, tp.MEMO_WORDS_SQL),
    "authors_and_books": (bk.authors_and_books, bk.AUTHORS_AND_BOOKS_SQL),
    "request_log_balanced_files": (lay.request_log_balanced_files, lay.REQUEST_LOG_ROWS_SQL),
    "quote_monthly_bars": (qt.quote_monthly_bars, qt.QUOTE_MONTHLY_BARS_SQL),
    "page_transitions": (al.page_transitions, al.PAGE_TRANSITIONS_SQL),
    "consumer_delay_report": (tp.consumer_delay_report, tp.CONSUMER_DELAY_SQL),
    "book_search_index": (bk.book_search_index, bk.BOOK_SEARCH_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_dir, name):
    report, sql = CASES[name]
    assert spark_rows(report(spark, sf_dir)) == duckdb_rows(sf_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, name):
    """The same comparison on a small copy of the tables with nulls, repeats and repeated keys."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy in the data folder")
    report, sql = CASES[name]
    assert spark_rows(report(spark, odd)) == duckdb_rows(odd, sql)
