"""Erasing owners, cleaning up snapshots, unlock counts, survival and the forecast's test, on made-up snapshots."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from habitmart.operators import history
from habitmart.operators.habits import habit_survival
from habitmart.plans.erasure import ErasableMart
from tests.test_dimensions_and_intake import _file, _habit, _ms, _sheet, snapshots

START, END = dt.date(2018, 1, 1), dt.date(2027, 1, 1)


def _rows(mart):
    return {name: sorted(map(tuple, rows.collect()), key=repr) for name, rows in mart.tables().items()}


def test_erased_owner_leaves_no_stored_row(spark, scratch, snapshots):
    files = [_file(1, 1, "usage", "2024-01-10"), _file(2, 2, "usage", "2024-01-10"), _file(3, 1, "habits", "2024-01-10"), _file(4, 2, "habits", "2024-01-10")]
    exports = _sheet(1, 1, "5 stycznia 2024", "9m") + _sheet(2, 2, "5 stycznia 2024", "1h", "5m")
    exports += [(1, 1, 0, 9, [("Aplikacja", "only mine"), ("Urządzenie", "phone"), ("5 stycznia 2024", "3m")])]
    habits, logged = [_habit(3, 1, 1, "Secret"), _habit(4, 2, 1, "Run")], [(3, 1, 1, _ms("2024-01-01"), 2), (4, 2, 1, _ms("2024-01-01"), 2)]
    tables = snapshots(files, habits, logged, exports)
    mart = ErasableMart(spark, f"{scratch}/mart", buckets=2)
    mart.refresh(snapshots([*files[1:], _file(5, 1, "usage", "2023-12-01")], habits, logged, exports))  # an earlier version
    mart.refresh(tables)
    report = {r.table_name: (r.rows_erased, r.rows_left) for r in mart.erase(1).collect()}
    assert report == {"fact_stayfree": (2, 2), "fact_habits": (1, 1), "dim_app": (1, 1), "dim_habit": (1, 1), "usage_history": (2, 2)}

    never = ErasableMart(spark, f"{scratch}/never", buckets=2)
    never.refresh(tables.without_owners(spark.createDataFrame([(1,)], "owner_id long")))
    left = _rows(mart)
    assert left == _rows(never) and left["dim_app"] == [("app", "app", "app", 2)]
    mart.refresh(tables)
    assert _rows(mart) == left
    assert {r.rows_erased for r in mart.erase(1).collect()} == {0} == {r.rows_erased for r in mart.erase(77).collect()}

    stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(f"{scratch}/mart")
    for (path,) in stored.where(~F.col("path").contains("erased_owners")).select("path").collect():
        for row in pq.ParquetFile(path.removeprefix("file:")).read().to_pylist():
            assert row.get("owner_id") != 1 and row.get("aplikacja") != "only mine", path


def test_deletable_files_hold_nothing_of_their_own(snapshots):
    files = [_file(i, 1, "habits", f"2024-0{i}-01") for i in (1, 2, 3, 4)] + [_file(5, 1, "usage", "2024-01-01"), _file(6, 1, "usage", "2024-02-01")]
    habits = [_habit(i, 1, 1, "Run") for i in (1, 2, 3)]
    logged = [(1, 1, 1, _ms("2024-01-01"), 2), (2, 1, 1, _ms("2024-01-01"), 0), (2, 1, 1, _ms("2024-01-02"), 2),
              (3, 1, 1, _ms("2024-01-01"), 2), (3, 1, 1, _ms("2024-01-01"), 2), (3, 1, 9, _ms("2024-01-02"), 2), (3, 1, 1, _ms("2017-01-02"), 2)]
    exports = _sheet(5, 1, "5 stycznia 2024", "9m") + [(6, 1, 0, 1, [("Aplikacja", "app"), ("5 stycznia 2024", "9m")])]
    found = history.snapshot_cleanup(snapshots(files, habits, logged, exports), START, END)
    assert {r.file_id: (r.n_items, r.n_last, r.deletable) for r in found.collect()} == {
        1: (1, 0, True), 2: (2, 1, False), 3: (1, 1, False), 4: (0, 0, False), 5: (1, 1, False), 6: (0, 0, False)}


def test_only_whole_numbers_are_unlocks(snapshots):
    day, cells = "5 stycznia 2024", ["7", "007", "0", "", None, "5m", "1.5", " 7", "7\n", "٧", "9" * 19]
    sheet = [(f, o, 1, row, c) for f, o, _, row, c in _sheet(1, 1, day, *cells)]
    old = [(2, 1, 1, 1, [("Aplikacja", "app"), ("Urządzenie", "phone"), (day, "4"), ("4 stycznia 2024", "3")])]
    tables = snapshots([_file(1, 1, "usage", "2024-02-01"), _file(2, 1, "usage", "2024-01-09")], exports=sheet + old)
    assert sorted(tuple(r)[1:] for r in history.fact_unlocks(tables).collect()) == [
        (dt.date(2024, 1, 4), "app", "phone", 3), (dt.date(2024, 1, 5), "app", "phone", 7), (dt.date(2024, 1, 5), "app", "phone", 7)]
    assert {r.cell for r in history.unreadable_unlocks(tables).collect()} == {*cells[3:]} - {None}


def test_kept_habits_are_at_risk_but_never_given_up(snapshots):
    lives = [("Run", 1, 1), (" run", 3, 0), ("RUN", 3, 1), ("Run", 5, 1), ("Read", 2, 0), (None, 2, 1), ("Run", 9, 2)]
    habits = [_habit(1, 1, i, name, archived=archived) for i, (name, _, archived) in enumerate(lives)]
    logged = [(1, 1, i, _ms(f"2024-01-0{d}"), 2) for i, (_, days, _) in enumerate(lives) for d in (1, days)]
    found = habit_survival(snapshots([_file(1, 1, "habits", "2024-02-01")], habits, logged), START, END)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [("run", 1, 4, 1), ("run", 3, 3, 1), ("run", 5, 1, 1)]
    assert [r.survival for r in found.orderBy("days").collect()] == pytest.approx([3 / 4, 1 / 2, 0])
