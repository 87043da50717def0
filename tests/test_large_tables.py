"""How much the jobs carry along: what they sort, group and deal out must stay small on large tables."""

import datetime as dt
from dataclasses import replace

import pyarrow as pa
import pytest

from habitmart.operators import analysis, habits, history, quality, usage
from habitmart.plans.owner_table import OwnerTable
from habitmart.sources import decoders
from habitmart.streaming import DailyTotals
from tests.test_dimensions_and_intake import _file, _habit, _ms, _sheet, snapshots  # the last is a fixture

START, END = dt.date(2018, 1, 1), dt.date(2027, 1, 1)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(snapshots):
    files = [_file(1, 1, "usage", "2024-01-10"), _file(2, 1, "habits", "2024-01-10"), _file(3, 1, "habits", "2024-01-11")]
    logged = [(f, 1, 1, _ms(day), 2) for f, day in [(2, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-02"), (3, "2024-01-03"), (3, "2024-01-03")]]
    return snapshots(files, [_habit(2, 1, 1, "Run"), _habit(3, 1, 1, "Run")], logged, _sheet(1, 1, "5 stycznia 2024", "9m", "0s"))


@pytest.mark.parametrize("report", [quality.validate_exports, quality.duplicate_sheet_rows])
def test_reports_group_rows_without_their_cells(tables, report):
    assert not [line for line in _plan(report(tables.export_rows)).splitlines() if "Aggregate(" in line and "cells#" in line]


def _grouped(frame):
    return [line for line in _plan(frame).splitlines() if "Aggregate(" in line]


def test_header_statistics_group_dates_instead_of_cells(tables):
    found = quality.day_header_parse_stats(tables.export_rows)
    assert not [line for line in _grouped(found) if "cells#" in line]
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, 0, 0, dt.date(2024, 1, 5), dt.date(2024, 1, 5))]


def test_time_anomalies_group_dates_instead_of_cells(tables):
    assert not [line for line in _grouped(quality.snapshot_time_anomalies(tables)) if "cells#" in line]


def test_coverage_gaps_group_dates_instead_of_cells(tables):
    assert not [line for line in _grouped(history.export_coverage_gaps(tables)) if "cells#" in line]


def test_days_are_decided_without_paths(tables):
    windows = [line for line in _plan(history.day_deciders(tables)).splitlines() if "date#" in line and "Exchange hashpartitioning(owner_id" in line]
    assert windows and "Window [max(age_rank" in _plan(history.day_deciders(tables))


def test_daily_usage_gathers_the_days_of_a_name(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(70)]
    rows = [(1, d, "a", "x", 1.25) for d in day] + [(1, day[0], "a", "y", 2.0), (1, day[0], "b", None, 0.5), (1, day[69], None, "x", 1.0), (1, None, "c", "x", 1.0)]
    found = analysis.daily_usage_per_owner(spark.createDataFrame(rows, "owner_id long, date date, aplikacja string, urzadzenie string, usage_minutes double"))
    by_day = {r.date: (r.total_minutes, r.n_apps, r.n_devices) for r in found.collect()}
    assert by_day == {d: (1.25, 1, 1) for d in day} | {day[0]: (3.75, 2, 2), day[69]: (2.25, 1, 1)}
    assert "partial_bit_or" in _plan(found)


def test_cells_without_usage_are_dropped_before_they_are_parsed(tables):
    plan = _plan(usage.ingest_usage(tables)).splitlines()
    dropped = next(i for i, line in enumerate(plan) if "= 0s)" in line and "Filter" in line)
    assert dropped > next(i for i, line in enumerate(plan) if "usage_minutes#" in line and "Generate" in line)  # below it


def test_prepared_buckets_are_put_in_place_without_dealing_out_rows(spark, scratch, monkeypatch):
    written, write = [], OwnerTable._write
    monkeypatch.setattr(OwnerTable, "_write", lambda self, rows, *to: (written.append("Exchange" in _plan(rows)), write(self, rows, *to))[1])
    table = OwnerTable(spark, scratch, spark.createDataFrame([], "owner_id long").schema)
    rows = spark.createDataFrame([(1,), (2,)], "owner_id long")
    table.replace(rows, rows)
    assert written == [True, False]
    assert sorted(r.owner_id for r in table.read().collect()) == [1, 2]


def test_headers_come_from_the_lowest_row_and_only_that_is_grouped(spark):
    rows = [(1, 1, 0, 1, [("a", "x")]), (1, 1, 0, 2, [("b", "x")]), (2, 1, 0, 5, [("c", "x")]), (2, 1, 0, 4, [("d", "x")]), (3, 1, 0, 0, [("e", "x")]), (3, 1, 0, 1, [("f", "x")])]
    sheet = spark.createDataFrame(rows, "file_id long, owner_id long, sheet_no long, row_no long, cells array<struct<header: string, cell: string>>")
    headers = usage.sheet_headers(sheet)
    assert {r.file_id: r.cells[0].header for r in headers.collect()} == {1: "a", 2: "d", 3: "e"}
    assert "BroadcastHashJoin" in _plan(headers)


def test_content_stays_in_place_when_files_are_chosen(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the listing were large
    try:
        for chosen in (usage.chosen_first_sheet(tables), habits.scan_backup_repetitions(tables)):
            assert "SortMergeJoin" not in _plan(chosen)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_filled_cells_are_dealt_out(tables):
    assert [r.cell for r in history.deciding_cells(tables).collect()] == ["9m"]


def test_cleanup_gathers_days_before_they_are_compared(tables):
    found = history.snapshot_cleanup(tables, START, END)
    assert {r.file_id: (r.n_items, r.n_last, r.deletable) for r in found.collect()} == {1: (1, 1, False), 2: (2, 1, False), 3: (2, 2, False)}
    assert "partial_bit_or" in _plan(found)


def test_streaks_go_on_from_one_span_of_days_to_the_next(spark):
    days = [dt.date(1969, 12, 30) + dt.timedelta(n) for n in range(140)] + [dt.date(2024, 1, 1)]
    facts = spark.createDataFrame([(1, d, "Run", 2.0) for d in days], "owner_id long, date date, habit_name string, result_value double")
    streak = analysis.habit_streaks(facts).first()
    assert (streak.longest_streak, streak.longest_start, streak.longest_end) == (140, days[0], days[139])
    assert (streak.current_streak, streak.last_done) == (1, days[140])
    assert analysis._done_runs(facts).count() == 5


def test_backups_are_passed_on_one_by_one():
    # Made-up bytes that are no database.
    batch = pa.RecordBatch.from_pydict({"file_id": [1, 2, 3], "owner_id": [1, 1, 1], "content": [b"no", None, b"neither"]})
    assert [len(b) for b in decoders._decode_backup_batches(iter([batch]))] == [1, 1, 1]


def test_replaced_rows_are_written_once(spark, scratch, monkeypatch):
    written, write = [], OwnerTable._write
    monkeypatch.setattr(OwnerTable, "_write", lambda self, rows, *to: (written.append(rows.where("owner_id IS NOT NULL").count()), write(self, rows, *to))[1])
    rows = spark.createDataFrame([(n,) for n in range(20)], "owner_id long")
    table = OwnerTable(spark, scratch, rows.schema, buckets=2)
    table.replace(rows, rows)
    table.compact()
    assert written == [20, 0, 20, 0]
    stored = spark.read.parquet(table.folder).where("owner_id IS NOT NULL")
    assert table.read().count() == stored.count() == 20


def test_content_stays_in_place_when_owners_or_files_are_left_out(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lists were large
    try:
        for seen in (tables.without_owners(tables.snapshot_files.limit(0)), tables.restrict_files(tables.snapshot_files)):
            assert "SortMergeJoin" not in _plan(seen.export_rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_covered_days_sum_up_columns_where_they_are_read(spark, snapshots):
    old, new = "5 stycznia 2024", "6 stycznia 2024"
    sheets = _sheet(1, 1, old, "9m", "1h", "0s", None) + _sheet(2, 1, old, "2m", "30s") + _sheet(3, 1, new, "0s") + _sheet(4, 2, "5 stycznia 1999", "1m")
    files = [_file(1, 1, "usage", "2024-01-10"), _file(2, 1, "usage", "2024-01-09"), _file(3, 1, "usage", "2024-01-08"), _file(4, 2, "usage", "2024-01-08")]
    found = history.covered_day_minutes(snapshots(files, exports=sheets), START, END)
    assert sorted(map(tuple, found.collect())) == [(1, dt.date(2024, 1, 5), 69.0), (1, dt.date(2024, 1, 6), 0.0)]
    assert not [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line and "aplikacja#" in line or "filled#" in line]
    assert [line for line in _grouped(found) if "keys=[file_id" in line and "position" in line and "partial_sum" in line]


@pytest.mark.parametrize("report", [analysis.habit_usage_by_weekday, analysis.habit_usage_correlation])
def test_habit_entries_meet_their_days_before_they_are_sorted_or_grouped(spark, report):
    day = dt.date(2024, 1, 1)
    timeline = spark.createDataFrame([(1, day, 5.0, 0, True), (1, day + dt.timedelta(7), 9.0, 0, True)],
                                     "owner_id long, date date, usage_minutes double, habit_entries long, has_usage boolean")
    habits = spark.createDataFrame([(1, day, "Run", 1.0), (1, day, "Run", 1.0), (1, day - dt.timedelta(900), "Run", 7.0), (1, None, "Run", 7.0)],
                                   "owner_id long, date date, habit_name string, result_value double")
    found = report(timeline, habits)
    assert "ShuffledHashJoin [owner_id" in _plan(found)
    assert not [line for line in _grouped(found) if "habit_name" in line and "date#" in line and "partial_" in line and " y#" not in line]
    row = found.first()
    assert (row.n_done, row.n_not, row.diff) == (1, 1, -4.0) if "n_done" in row else (row.n_days, round(row.r, 9)) == (2, -1.0)


def test_timeline_joins_days_without_sorting_them(spark):
    usage = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5.0)], "owner_id long, date date, usage_minutes double")
    habits = spark.createDataFrame([(1, dt.date(2024, 1, 3))], "owner_id long, date date")
    found = analysis.daily_timeline(usage, habits)
    assert "SortMergeJoin" not in _plan(found)
    assert sorted((r.date.day, r.usage_minutes, r.habit_entries) for r in found.collect()) == [(1, 5.0, 0), (2, 0.0, 0), (3, 0.0, 1)]


def test_backups_are_compared_by_dealing_out_each_repetition_once(snapshots):
    files = [_file(n, owner, "habits", day) for n, owner, day in [(5, 1, "2024-01-01"), (3, 1, "2024-01-02"), (4, 1, "2024-01-03"), (6, 2, "2024-01-01"), (7, 1, "2024-01-04")]]
    logged = [(f, 1, 1, 10, 2) for f in (5, 5, 3, 4)] + [(f, 1, None, None, None) for f in (5, 4, 4)] + [(3, 1, 1, 20, None), (3, 1, 1, 20, None), (4, 1, 1, 20, 0), (6, 2, 1, 10, 2)]
    found = history.backup_diff(snapshots(files, repetitions=logged))
    assert len([line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line and "timestamp#" in line]) == 1
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (1, 5, 3, None, None, None, "removed"), (1, 5, 3, 1, 20, None, "added"), (1, 3, 4, None, None, None, "added"),
        (1, 3, 4, 1, 20, None, "removed"), (1, 3, 4, 1, 20, 0, "added")], key=repr)


def test_daily_totals_read_the_sheets_once_for_headers_and_once_for_cells(spark, scratch, snapshots):
    sheets = _sheet(1, 1, "5 stycznia 2024", "9m", "1h", "0s", None) + _sheet(1, 1, "7 stycznia 2024", *["3m"] * 5)[4:]
    sheets += _sheet(2, 1, "6 stycznia 2024", "1m", "2m")[1:] + _sheet(3, 1, None, "8m") + _sheet(4, 2, "6 stycznia 2024", "0s")
    tables = snapshots([_file(n, 1 + n // 4, "usage", "2024-01-10") for n in range(1, 6)], exports=sheets)
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    handler = DailyTotals(spark, scratch, replace(tables, export_rows=tables.export_rows.mapInArrow(counted, tables.export_rows.schema)))
    handler(tables.snapshot_files, 0)
    assert sorted(map(tuple, handler.current_totals().collect())) == [(1, dt.date(2024, 1, 5), 72.0), (1, dt.date(2024, 1, 6), 2.0)]
    assert n_read.value == 2 * len(sheets)
