"""Each job against its reference SQL (DuckDB over the same Parquet files)."""

from __future__ import annotations

import pytest

from kiln.plans import (actions, activity, analytics, catalog, documents, logs, retail, sessions,
                        streams, users, words)
from oracle import assert_matches

CASES = {
    "cohort_retention": (actions.cohort_retention, actions.COHORT_RETENTION_SQL),
    "retention_from_states": (actions.retention_from_states, actions.RETENTION_FROM_STATES_SQL),
    "action_store_lifecycle": (actions.action_store_lifecycle, actions.ACTION_STORE_LIFECYCLE_SQL),
    "purchase_funnel": (actions.purchase_funnel, actions.PURCHASE_FUNNEL_SQL),
    "sensor_incidents": (logs.sensor_incidents, logs.SENSOR_INCIDENTS_SQL),
    "daily_action_rollup": (actions.daily_action_rollup, actions.DAILY_ACTION_ROLLUP_SQL),
    "action_rollup_merge": (actions.action_rollup_merge, actions.ACTION_ROLLUP_MERGE_SQL),
    "action_expiry": (actions.action_expiry, actions.ACTION_EXPIRY_SQL),
    "access_log_parse": (logs.access_log_parse, logs.ACCESS_LOG_PARSE_SQL),
    "access_traffic_summary": (logs.access_traffic_summary, logs.ACCESS_TRAFFIC_SUMMARY_SQL),
    "access_status_counts": (logs.access_status_counts, logs.ACCESS_STATUS_COUNTS_SQL),
    "access_success_rate": (logs.access_success_rate, logs.ACCESS_SUCCESS_RATE_SQL),
    "access_top_endpoints": (logs.access_top_endpoints, logs.ACCESS_TOP_ENDPOINTS_SQL),
    "access_method_counts": (logs.access_method_counts, logs.ACCESS_METHOD_COUNTS_SQL),
    "sensor_log_parse": (logs.sensor_log_parse, logs.SENSOR_LOG_PARSE_SQL),
    "sensor_status_counts": (logs.sensor_status_counts, logs.SENSOR_STATUS_COUNTS_SQL),
    "sensor_error_counts": (logs.sensor_error_counts, logs.SENSOR_ERROR_COUNTS_SQL),
    "sensor_error_code_counts": (logs.sensor_error_code_counts, logs.SENSOR_ERROR_CODE_COUNTS_SQL),
    "sensor_temperature_stats": (logs.sensor_temperature_stats, logs.SENSOR_TEMPERATURE_STATS_SQL),
    "sensor_hot_readings": (logs.sensor_hot_readings, logs.SENSOR_HOT_READINGS_SQL),
    "sensor_log_rejects": (logs.sensor_log_rejects, logs.SENSOR_LOG_REJECTS_SQL),
    "word_length_stats": (words.word_length_stats, words.WORD_LENGTH_STATS_SQL),
    "word_charset_counts": (words.word_charset_counts, words.WORD_CHARSET_COUNTS_SQL),
    "word_length_histogram": (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    "word_top_affixes": (words.word_top_affixes, words.WORD_TOP_AFFIXES_SQL),
    "word_extremes": (words.word_extremes, words.WORD_EXTREMES_SQL),
    "word_letter_count": (words.word_letter_count, words.WORD_LETTER_COUNT_SQL),
    "word_palindromes": (words.word_palindromes, words.WORD_PALINDROMES_SQL),
    "session_daily_event_counts": (sessions.session_daily_event_counts,
                                   sessions.SESSION_DAILY_EVENT_COUNTS_SQL),
    "unique_sessions": (sessions.unique_sessions, sessions.UNIQUE_SESSIONS_SQL),
    "sessions_per_user": (sessions.sessions_per_user, sessions.SESSIONS_PER_USER_SQL),
    "session_event_counts": (sessions.session_event_counts, sessions.SESSION_EVENT_COUNTS_SQL),
    "session_durations": (sessions.session_durations, sessions.SESSION_DURATIONS_SQL),
    "average_session_duration": (sessions.average_session_duration,
                                 sessions.AVERAGE_SESSION_DURATION_SQL),
    "session_purchase_summary": (sessions.session_purchase_summary,
                                 sessions.SESSION_PURCHASE_SUMMARY_SQL),
    "document_find": (documents.document_find, documents.DOCUMENT_FIND_SQL),
    "document_update": (documents.document_update, documents.DOCUMENT_UPDATE_SQL),
    "document_delete": (documents.document_delete, documents.DOCUMENT_DELETE_SQL),
    "retail_clean_load": (retail.retail_clean_load, retail.RETAIL_CLEAN_LOAD_SQL),
    "retail_catalog_conflicts": (retail.retail_catalog_conflicts, retail.RETAIL_CATALOG_CONFLICTS_SQL),
    "retail_cleaning_summary": (retail.retail_cleaning_summary, retail.RETAIL_CLEANING_SUMMARY_SQL),
    "retail_top_categories": (retail.retail_top_categories, retail.RETAIL_TOP_CATEGORIES_SQL),
    "retail_avg_ticket_by_payment": (retail.retail_avg_ticket_by_payment,
                                     retail.RETAIL_AVG_TICKET_BY_PAYMENT_SQL),
    "retail_avg_ticket_by_location": (retail.retail_avg_ticket_by_location,
                                      retail.RETAIL_AVG_TICKET_BY_LOCATION_SQL),
    "retail_sales_by_weekday": (retail.retail_sales_by_weekday, retail.RETAIL_SALES_BY_WEEKDAY_SQL),
    "retail_sales_by_month": (retail.retail_sales_by_month, retail.RETAIL_SALES_BY_MONTH_SQL),
    "retail_customer_lifetime_value": (retail.retail_customer_lifetime_value,
                                       retail.RETAIL_CUSTOMER_LIFETIME_VALUE_SQL),
    "catalog_constraint_check": (catalog.catalog_constraint_check, catalog.CATALOG_CONSTRAINT_CHECK_SQL),
    "catalog_null_profile": (catalog.catalog_null_profile, catalog.CATALOG_NULL_PROFILE_SQL),
    "catalog_rows_with_nulls": (catalog.catalog_rows_with_nulls, catalog.CATALOG_ROWS_WITH_NULLS_SQL),
    "catalog_key_profile": (catalog.catalog_key_profile, catalog.CATALOG_KEY_PROFILE_SQL),
    "catalog_domain_violations": (catalog.catalog_domain_violations,
                                  catalog.CATALOG_DOMAIN_VIOLATIONS_SQL),
    "catalog_cast_failures": (catalog.catalog_cast_failures, catalog.CATALOG_CAST_FAILURES_SQL),
    "price_suffix_profile": (catalog.price_suffix_profile, catalog.PRICE_SUFFIX_PROFILE_SQL),
    "catalog_negative_prices": (catalog.catalog_negative_prices, catalog.CATALOG_NEGATIVE_PRICES_SQL),
    "user_audit_apply": (users.user_audit_apply, users.USER_AUDIT_APPLY_SQL),
    "user_snapshot_diff": (users.user_snapshot_diff, users.USER_SNAPSHOT_DIFF_SQL),
    "audit_day_export": (users.audit_day_export, users.AUDIT_DAY_EXPORT_SQL),
    "user_current_table": (users.user_current_table, users.USER_CURRENT_TABLE_SQL),
    "user_version_history": (users.user_version_history, users.USER_VERSION_HISTORY_SQL),
    "inactive_users": (activity.inactive_users, activity.INACTIVE_USERS_SQL),
    "inactive_user_archive": (activity.inactive_user_archive, activity.INACTIVE_USER_ARCHIVE_SQL),
    "archive_live_snapshot": (activity.archive_live_snapshot, activity.ARCHIVE_LIVE_SNAPSHOT_SQL),
    "archive_report": (activity.archive_report, activity.ARCHIVE_REPORT_SQL),
    "outbox_publish": (streams.outbox_publish, streams.OUTBOX_PUBLISH_SQL),
    "outbox_event_relay": (streams.outbox_event_relay, streams.OUTBOX_EVENT_RELAY_SQL),
    "event_stream_ingest": (streams.event_stream_ingest, streams.EVENT_STREAM_INGEST_SQL),
    "event_stream_quarantine": (streams.event_stream_quarantine, streams.EVENT_STREAM_QUARANTINE_SQL),
    "event_delivery_audit": (streams.event_delivery_audit, streams.EVENT_DELIVERY_AUDIT_SQL),
    "action_rollup_maintain": (streams.action_rollup_maintain, streams.ACTION_ROLLUP_MAINTAIN_SQL),
    "dimension_match_counts": (analytics.dimension_match_counts, analytics.DIMENSION_MATCH_COUNTS_SQL),
    "extreme_rows": (analytics.extreme_rows, analytics.EXTREME_ROWS_SQL),
    "rows_above_threshold": (analytics.rows_above_threshold, analytics.ROWS_ABOVE_THRESHOLD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_matches(job(spark, base), base, sql)
