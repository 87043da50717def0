"""Every job against its reference SQL (DuckDB over the same Parquet tables).

Runs on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import os

import pytest

from habitmart import jobs
from habitmart.operators import analysis_sql, dimensions_sql, habits_sql, quality_sql, usage_sql
from habitmart.plans import mart_sql
from habitmart.sources import snapshots_sql
from tests.compare import diff

CASES = {
    "discover_backups": snapshots_sql.DISCOVER_BACKUPS_SQL,
    "discover_exports": snapshots_sql.DISCOVER_EXPORTS_SQL,
    "latest_snapshot": snapshots_sql.LATEST_SNAPSHOT_SQL,
    "scan_backup_habits": habits_sql.SCAN_BACKUP_HABITS_SQL,
    "scan_backup_repetitions": habits_sql.SCAN_BACKUP_REPETITIONS_SQL,
    "filter_active_habits": habits_sql.FILTER_ACTIVE_HABITS_SQL,
    "join_habit_repetitions": habits_sql.JOIN_HABIT_REPETITIONS_SQL,
    "epoch_ms_to_date": habits_sql.EPOCH_MS_TO_DATE_SQL,
    "label_habit_type": habits_sql.LABEL_HABIT_TYPE_SQL,
    "scale_habit_value": habits_sql.SCALE_HABIT_VALUE_SQL,
    "ingest_habits": habits_sql.INGEST_HABITS_SQL,
    "fact_habits": habits_sql.FACT_HABITS_SQL,
    "habit_extract_count": habits_sql.HABIT_EXTRACT_COUNT_SQL,
    "scan_usage_exports": usage_sql.SCAN_USAGE_EXPORTS_SQL,
    "normalize_headers": usage_sql.NORMALIZE_HEADERS_SQL,
    "drop_total_column": usage_sql.DROP_TOTAL_COLUMN_SQL,
    "unpivot_usage": usage_sql.UNPIVOT_USAGE_SQL,
    "normalize_durations": usage_sql.NORMALIZE_DURATIONS_SQL,
    "normalize_polish_dates": usage_sql.NORMALIZE_POLISH_DATES_SQL,
    "ingest_usage": usage_sql.INGEST_USAGE_SQL,
    "usage_reduction_stats": usage_sql.USAGE_REDUCTION_STATS_SQL,
    "staged_csv_roundtrip": usage_sql.STAGED_CSV_ROUNDTRIP_SQL,
    "fact_usage": mart_sql.FACT_USAGE_SQL,
    "replace_mart_table": mart_sql.FACT_USAGE_SQL,
    "dim_calendar": mart_sql.DIM_CALENDAR_SQL,
    "date_series": mart_sql.DATE_SERIES_SQL,
    "dim_app": dimensions_sql.DIM_APP_SQL,
    "dim_habit": dimensions_sql.DIM_HABIT_SQL,
    "habit_effect_across_owners": analysis_sql.HABIT_EFFECT_ACROSS_OWNERS_SQL,
    "habit_goal_attainment": habits_sql.HABIT_GOAL_ATTAINMENT_SQL,
    "mart_audit_history": mart_sql.MART_AUDIT_HISTORY_SQL,
    "build_mart": mart_sql.BUILD_MART_SQL,
    "snapshots_to_mart": mart_sql.BUILD_MART_SQL,
    "mart_restart": mart_sql.BUILD_MART_SQL,
    "mart_row_counts": mart_sql.MART_ROW_COUNTS_SQL,
    "validate_exports": quality_sql.VALIDATE_EXPORTS_SQL,
    "quarantine_unreadable_snapshots": quality_sql.QUARANTINE_UNREADABLE_SNAPSHOTS_SQL,
    "orphan_repetitions": quality_sql.ORPHAN_REPETITIONS_SQL,
    "backup_quality_report": quality_sql.BACKUP_QUALITY_REPORT_SQL,
    "duplicate_sheet_rows": quality_sql.DUPLICATE_SHEET_ROWS_SQL,
    "total_column_check": quality_sql.TOTAL_COLUMN_CHECK_SQL,
    "day_header_parse_stats": quality_sql.DAY_HEADER_PARSE_STATS_SQL,
    "snapshot_time_anomalies": quality_sql.SNAPSHOT_TIME_ANOMALIES_SQL,
    "out_of_calendar_facts": quality_sql.OUT_OF_CALENDAR_FACTS_SQL,
    "usage_by_calendar": analysis_sql.USAGE_BY_CALENDAR_SQL,
    "owner_month_overview": analysis_sql.OWNER_MONTH_OVERVIEW_SQL,
    "daily_timeline": analysis_sql.DAILY_TIMELINE_SQL,
    "habit_usage_correlation": analysis_sql.HABIT_USAGE_CORRELATION_SQL,
    "lagged_habit_usage_correlation": analysis_sql.LAGGED_HABIT_USAGE_CORRELATION_SQL,
    "habit_effect_on_usage": analysis_sql.HABIT_EFFECT_ON_USAGE_SQL,
    "habit_usage_by_weekday": analysis_sql.HABIT_USAGE_BY_WEEKDAY_SQL,
    "daily_usage_per_owner": analysis_sql.DAILY_USAGE_PER_OWNER_SQL,
    "top_apps_per_owner": analysis_sql.TOP_APPS_PER_OWNER_SQL,
    "weekday_usage_profile": analysis_sql.WEEKDAY_USAGE_PROFILE_SQL,
    "device_share": analysis_sql.DEVICE_SHARE_SQL,
    "app_reach": analysis_sql.APP_REACH_SQL,
    "monthly_habit_summary": analysis_sql.MONTHLY_HABIT_SUMMARY_SQL,
    "habit_streaks": analysis_sql.HABIT_STREAKS_SQL,
    "habit_completion_rate": analysis_sql.HABIT_COMPLETION_RATE_SQL,
    "measurable_habit_stats": analysis_sql.MEASURABLE_HABIT_STATS_SQL,
    "rolling_7day_usage": analysis_sql.ROLLING_7DAY_USAGE_SQL,
    "usage_week_over_week": analysis_sql.USAGE_WEEK_OVER_WEEK_SQL,
    "usage_anomaly_days": analysis_sql.USAGE_ANOMALY_DAYS_SQL,
    "owner_activity_summary": analysis_sql.OWNER_ACTIVITY_SUMMARY_SQL,
    "backup_diff": analysis_sql.BACKUP_DIFF_SQL,
    "habit_renames": analysis_sql.HABIT_RENAMES_SQL,
    "export_coverage_gaps": analysis_sql.EXPORT_COVERAGE_GAPS_SQL,
    "snapshot_cleanup": analysis_sql.SNAPSHOT_CLEANUP_SQL,
    "fact_unlocks": analysis_sql.FACT_UNLOCKS_SQL,
    "habit_survival": habits_sql.HABIT_SURVIVAL_SQL,
    "usage_history_upsert": analysis_sql.USAGE_HISTORY_UPSERT_SQL,
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, dataset, name):
    base = os.path.join(data_root, dataset)
    problem = diff(getattr(jobs, name)(spark, base), base, CASES[name])
    assert problem is None, problem
