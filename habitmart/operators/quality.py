"""Data-quality reports over snapshots, decoded content and the facts.

All reports are grouped aggregates with map-side partial aggregation; row-level checks on
sheet rows use higher-order functions over the ``cells`` array, so they need no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmart.functions import (
    duration_seconds,
    epoch_ms_to_date,
    is_january_fallback,
    polish_header_date,
    utc_date_of_timestamp,
)
from habitmart.operators.usage import (
    DEVICE_HEADER,
    TOTAL_HEADER,
    app_cell,
    day_columns,
    first_sheet,
    has_header,
    header_columns,
    is_day_cell,
    of_lowest_rows,
)
from habitmart.plans.calendar import DEFAULT_END, DEFAULT_START
from habitmart.sources.snapshots import (
    HABITS_SOURCE,
    USAGE_SOURCE,
    SnapshotTables,
    candidate_snapshots,
    discover_backups,
    discover_exports,
    latest_snapshot,
)


def _is_day_struct(c: Column, i: Column) -> Column:
    return is_day_cell(i + 1, c["header"])


def day_cells(cells: Column) -> Column:
    """The day cells of a sheet row (array of (header, cell))."""
    return F.filter(cells, _is_day_struct)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# -- exports ---------------------------------------------------------------------------
def export_layout(export_rows: DataFrame) -> DataFrame:
    """Per export file: content, device/total/day columns of sheet 0, rows and sheets.

    Each row gives a few numbers and leaves its cells behind; sheets are summed up, then files.
    """
    cells = F.col("cells")
    sheets = export_rows.select(
        "file_id", "owner_id", "sheet_no", "row_no",
        has_header(cells, DEVICE_HEADER).alias("device"), has_header(cells, TOTAL_HEADER).alias("total"),
        F.size(day_cells(cells)).cast("bigint").alias("n_days"),
    ).groupBy("file_id", "sheet_no").agg(
        F.first("owner_id").alias("owner_id"), F.bool_or("device").alias("device"), F.bool_or("total").alias("total"),
        F.min_by("n_days", "row_no").alias("first_days"), F.max("n_days").alias("most_days"), F.count(F.lit(1)).alias("n"),
    )
    sheet0 = F.col("sheet_no") == 0
    return sheets.groupBy("file_id").agg(
        F.first("owner_id").alias("owner_id"),
        F.coalesce(F.bool_or(sheet0 & F.col("device")), F.lit(False)).alias("has_device"),
        F.coalesce(F.bool_or(sheet0 & F.col("total")), F.lit(False)).alias("has_total"),
        F.coalesce(F.max(F.when(sheet0, F.col("first_days"))), F.lit(0)).cast("bigint").alias("n_day_columns"),
        F.coalesce(F.bool_or(sheet0 & (F.col("most_days") > 0)), F.lit(False)).alias("has_day"),
        F.sum(F.when(sheet0, F.col("n")).otherwise(0)).cast("bigint").alias("n_rows"),
        F.count("sheet_no").cast("bigint").alias("n_sheets"),
    )


def validate_exports(export_rows: DataFrame) -> DataFrame:
    """Layout check of every decoded export, chosen or not."""
    return export_layout(export_rows).select(
        "file_id", "owner_id", "has_device", "has_total", "n_day_columns", "n_rows", "n_sheets",
    )


def quarantine_unreadable_snapshots(tables: SnapshotTables) -> DataFrame:
    """Chosen files that cannot feed the mart, with the first applicable reason."""
    chosen = latest_snapshot(candidate_snapshots(tables.snapshot_files))
    chosen_ids = F.broadcast(chosen.select("file_id"))  # at most two numbers for each owner
    habit_files = tables.backup_habits.join(chosen_ids, "file_id", "left_semi").select(
        "file_id").distinct().withColumn("has_content", F.lit(True))
    layout = export_layout(tables.export_rows.join(chosen_ids, "file_id", "left_semi")).select(
        "file_id", F.lit(True).alias("has_rows"), "has_device", "has_day")
    joined = chosen.join(habit_files, "file_id", "left").join(layout, "file_id", "left")
    is_habits = F.col("source") == HABITS_SOURCE
    reason = (
        F.when(is_habits & F.col("has_content").isNull(), "no_content")
        .when(~is_habits & F.col("has_rows").isNull(), "no_content")
        .when(~is_habits & ~F.col("has_device"), "no_device_column")
        .when(~is_habits & ~F.col("has_day"), "no_day_columns")
    )
    return joined.select("owner_id", "source", "file_id", "path", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_sheet_rows(export_rows: DataFrame) -> DataFrame:
    """Groups of equal sheet-0 rows (cell by cell, NULL equal to NULL) within a file.

    Rows are compared by the SHA-256 of their cells, which is much shorter than the cells.
    """
    digest = F.sha2(F.to_json("cells"), 256)
    return first_sheet(export_rows).select(
        "file_id", "row_no", "owner_id", F.unhex(digest).alias("digest"), app_cell(F.col("cells")).alias("aplikacja"),
    ).groupBy("file_id", "digest", "aplikacja").agg(
        F.min("row_no").alias("first_row_no"),
        F.first("owner_id").alias("owner_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_copies"),
    ).where(F.col("n_copies") >= 2).select("file_id", "first_row_no", "owner_id", "aplikacja", "n_copies")


def total_column_check(export_rows: DataFrame) -> DataFrame:
    """Stated row total versus the sum of the row's day cells, in seconds."""
    cells = F.col("cells")
    total_cell = F.get(F.filter(cells, lambda c: c["header"] == F.lit(TOTAL_HEADER)), 0)["cell"]
    day_sum = F.aggregate(
        day_cells(cells), F.lit(0).cast("bigint"),
        lambda acc, c: F.try_add(acc, duration_seconds(c["cell"])),
    )
    rows = first_sheet(export_rows).where(has_header(cells, TOTAL_HEADER)).select(
        "file_id", "row_no",
        duration_seconds(total_cell).alias("total_seconds"),
        day_sum.alias("day_seconds"),
    )
    return rows.withColumn("matches", F.col("total_seconds") == F.col("day_seconds"))


def day_headers(export_rows: DataFrame) -> DataFrame:
    """One row per day-column header of sheet 0 of every export, with its position."""
    return header_columns(first_sheet(export_rows)).where(is_day_cell(F.col("position"), F.col("header")))


def day_header_parse_stats(export_rows: DataFrame) -> DataFrame:
    """Per export: how its day headers parse (valid, January guesses, invalid)."""
    headers = F.filter(F.col("cells.header"), lambda h, i: is_day_cell(i + 1, h))
    parsed = of_lowest_rows(
        first_sheet(export_rows), dates=F.transform(headers, polish_header_date), n_guessed=F.size(F.filter(headers, is_january_fallback)))
    with_headers = first_sheet(export_rows).select("file_id").distinct()
    valid = F.filter("dates", lambda date: date.isNotNull())
    stats = parsed.select(
        "file_id",
        F.size("dates").cast("bigint").alias("n_headers"),
        F.size(valid).cast("bigint").alias("n_valid"),
        F.col("n_guessed").cast("bigint").alias("n_january_fallback"),
        (F.size("dates") - F.size(valid)).cast("bigint").alias("n_invalid"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    ).where(F.col("dates").isNotNull())
    zero = F.lit(0).cast("bigint")
    return with_headers.join(stats, "file_id", "left").select(
        "file_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_headers", "n_valid", "n_january_fallback", "n_invalid")],
        "first_date", "last_date",
    )


# -- backups ---------------------------------------------------------------------------
def orphan_repetitions(backup_habits: DataFrame, backup_repetitions: DataFrame) -> DataFrame:
    """(file, habit id) pairs of repetitions whose habit is missing from the same file."""
    per_habit = backup_repetitions.where(F.col("habit").isNotNull()).groupBy("file_id", "habit").agg(
        F.first("owner_id").alias("owner_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    ids = backup_habits.select("file_id", F.col("id").alias("habit"))
    return per_habit.join(ids, ["file_id", "habit"], "left_anti").select(
        "file_id", "owner_id", "habit", "n_rows", "first_timestamp", "last_timestamp"
    )


def backup_quality_report(backup_habits: DataFrame, backup_repetitions: DataFrame,
                          start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Per decoded backup: habit flags, orphans, NULL instants, duplicates, out-of-calendar dates."""
    t, a = F.col("type"), F.col("archived")
    habit_stats = backup_habits.groupBy("file_id").agg(
        F.first("owner_id").alias("h_owner"),
        F.count(F.lit(1)).cast("bigint").alias("n_habits"),
        _count_if(t.isNull() | ~t.isin(0, 1)).alias("n_bad_type"),
        _count_if(a.isNull()).alias("n_null_archived"),
        _count_if(a == 1).alias("n_archived"),
    )
    # Exact duplicates collapse first, so later steps see one row per distinct repetition.
    distinct_reps = backup_repetitions.groupBy("file_id", "habit", "timestamp", "value").agg(
        F.first("owner_id").alias("owner_id"), F.count(F.lit(1)).alias("c")
    )
    d = epoch_ms_to_date(F.col("timestamp"))
    per_habit = distinct_reps.groupBy("file_id", "habit").agg(
        F.first("owner_id").alias("owner_id"),
        F.sum("c").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("n_null_ts"),
        F.sum(F.when((d < F.lit(start)) | (d >= F.lit(end)), F.col("c")).otherwise(0)).cast("bigint").alias("n_out"),
    )
    ids = backup_habits.select("file_id", F.col("id").alias("habit"), F.lit(True).alias("known"))
    rep_stats = per_habit.join(ids, ["file_id", "habit"], "left").groupBy("file_id").agg(
        F.first("owner_id").alias("r_owner"),
        F.sum("n").cast("bigint").alias("n_repetitions"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_orphans"),
        F.sum("n_null_ts").cast("bigint").alias("n_null_timestamp"),
        (F.sum("n") - F.sum("n_distinct")).cast("bigint").alias("n_duplicates"),
        F.sum("n_out").cast("bigint").alias("n_outside_calendar"),
    )
    zero = F.lit(0).cast("bigint")
    counts = ["n_habits", "n_bad_type", "n_null_archived", "n_archived", "n_repetitions",
              "n_orphans", "n_null_timestamp", "n_duplicates", "n_outside_calendar"]
    return habit_stats.join(rep_stats, "file_id", "full").select(
        "file_id", F.coalesce("h_owner", "r_owner").alias("owner_id"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts],
    )


# -- snapshots and facts ----------------------------------------------------------------
def snapshot_time_anomalies(tables: SnapshotTables, end: dt.date = DEFAULT_END) -> DataFrame:
    """Candidate files whose content is dated after their modification time."""
    rep_dates = tables.backup_repetitions.select("file_id", epoch_ms_to_date(F.col("timestamp")).alias("d"))
    header_dates = day_columns(first_sheet(tables.export_rows)).select("file_id", F.col("date").alias("d"))
    content = rep_dates.unionByName(header_dates).where(F.col("d") < F.lit(end)).groupBy("file_id").agg(
        F.max("d").alias("content_date"))
    files = candidate_snapshots(tables.snapshot_files).select(
        "file_id", "owner_id", "source", utc_date_of_timestamp(F.col("modification_time")).alias("mtime_date"))
    return files.join(content, "file_id", "inner").where(
        F.col("content_date") > F.col("mtime_date")
    ).select(
        "file_id", "owner_id", "source", "mtime_date", "content_date",
        F.datediff("content_date", "mtime_date").cast("bigint").alias("days_ahead"),
    )


def out_of_calendar_facts(fact_usage_rows: DataFrame, fact_habit_rows: DataFrame,
                          start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Per fact table and owner: rows whose date is NULL or outside the calendar."""
    def per_owner(frame: DataFrame, name: str) -> DataFrame:
        d = F.col("date")
        return frame.groupBy("owner_id").agg(
            _count_if(d.isNull()).alias("n_null_date"),
            _count_if(d < F.lit(start)).alias("n_before"),
            _count_if(d >= F.lit(end)).alias("n_after"),
        ).select(F.lit(name).alias("table_name"), "owner_id", "n_null_date", "n_before", "n_after")

    both = per_owner(fact_usage_rows, "fact_stayfree").unionByName(per_owner(fact_habit_rows, "fact_habits"))
    return both.where((F.col("n_null_date") + F.col("n_before") + F.col("n_after")) > 0)


def usage_reduction_stats(cells_with_minutes: DataFrame) -> DataFrame:
    """Rows before and after the positive-minutes filter, and bad or guessed dates kept."""
    kept = F.col("usage_minutes") > 0
    stats = cells_with_minutes.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        _count_if(kept).alias("rows_after"),
        _count_if(kept & F.col("date").isNull()).alias("null_date_rows"),
        _count_if(kept & is_january_fallback(F.col("raw_date"))).alias("january_fallback_rows"),
    )
    zero = F.lit(0).cast("bigint")
    before = F.coalesce(F.col("rows_before"), zero)
    after = F.coalesce(F.col("rows_after"), zero)
    return stats.select(
        before.alias("rows_before"), after.alias("rows_after"),
        F.when(before > 0, 1.0 - after / before).alias("reduction_ratio"),
        F.coalesce("null_date_rows", zero).alias("null_date_rows"),
        F.coalesce("january_fallback_rows", zero).alias("january_fallback_rows"),
    )


def habit_extract_count(raw_habits: DataFrame) -> DataFrame:
    return raw_habits.agg(
        F.count(F.lit(1)).cast("bigint").alias("extracted_rows"),
        F.count_distinct("owner_id").cast("bigint").alias("owners"),
    )


__all__ = [
    "backup_quality_report", "day_header_parse_stats", "day_headers", "duplicate_sheet_rows",
    "export_layout", "habit_extract_count", "orphan_repetitions", "out_of_calendar_facts",
    "quarantine_unreadable_snapshots", "snapshot_time_anomalies", "total_column_check",
    "usage_reduction_stats", "validate_exports", "discover_backups", "discover_exports",
    "USAGE_SOURCE",
]
