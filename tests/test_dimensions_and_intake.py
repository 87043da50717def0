"""Dimensions, goals, effects, audit history and the inbox on small snapshots made up for these tests."""

import datetime as dt
import sqlite3

import pytest
from pyspark.sql import functions as F

from habitmart.functions.names import name_key
from habitmart.operators import analysis, dimensions
from habitmart.operators.habits import habit_goal_attainment
from habitmart.plans.audit_history import mart_audit_history
from habitmart.plans.inbox import UNDECODED_TABLE, take_in
from habitmart.plans.mart import FACT_HABITS_TABLE, FACT_USAGE_TABLE
from habitmart.plans.store import MartStore
from habitmart.sources.snapshots import SnapshotTables

FILES = "file_id long, owner_id long, source string, path string, rel_path string, modification_time timestamp, length long"
HABITS = "file_id long, owner_id long, id long, name string, type long, unit string, archived long, position long, freq_num long, freq_den long, target_value double, description string, uuid string"
REPETITIONS = "file_id long, owner_id long, habit long, timestamp long, value long"
EXPORTS = "file_id long, owner_id long, sheet_no long, row_no long, cells array<struct<header: string, cell: string>>"


def _ms(day):
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _file(file_id, owner, source, day):
    name = f"{file_id}.db" if source == "habits" else f"StayFree Export {file_id}.csv"
    return file_id, owner, source, f"/{owner}/{name}", name, dt.datetime.fromisoformat(day), 9


def _habit(file_id, owner, key, name, kind=0, archived=0, num=3, den=7, target=None):
    return file_id, owner, key, name, kind, None, archived, file_id, num, den, target, f"note {file_id}", None


def _sheet(file_id, owner, day, *cells):
    head = [("Aplikacja", "app"), ("Urządzenie", "phone")]
    return [(file_id, owner, 0, row, [*head, (day, cell)]) for row, cell in enumerate(cells, 1)]


@pytest.fixture()
def snapshots(spark):
    def make(files=(), habits=(), repetitions=(), exports=()):
        return SnapshotTables(*(spark.createDataFrame(list(rows), schema) for rows, schema in (
            (files, FILES), (habits, HABITS), (repetitions, REPETITIONS), (exports, EXPORTS))))

    return make


def test_name_keys():
    assert name_key("  Café \t LATTE ") == name_key("café latte") == "café latte"
    assert name_key("cafe") != name_key("café") and name_key(" ") == ""


def test_apps_take_their_most_frequent_spelling(spark):
    rows = [("Mail",)] * 2 + [("mail",)] * 2 + [("MAIL ",)] + [("Maps",), ("",), (None,)]
    found = dimensions.dim_app(spark.createDataFrame(rows, "aplikacja string"))
    assert {tuple(r) for r in found.collect()} == {
        ("Mail", "mail", "Mail", 2), ("mail", "mail", "Mail", 2), ("MAIL ", "mail", "Mail", 1), ("Maps", "maps", "Maps", 1), ("", "", "", 1)}


def test_habit_versions_end_with_renames_and_gaps(snapshots):
    days = [f"2024-0{m}-01" for m in range(1, 8)]
    files = [_file(i, 1, "habits", day) for i, day in enumerate(days, 1)] + [_file(9, 1, "habits", "2024-02-15")]  # 9 has no habits
    names = {1: "Run", 2: "Run", 3: "Walk", 5: "Walk", 6: "Run"}  # missing in 4 and 7
    habits = [_habit(i, 1, 5, name) for i, name in names.items()] + [_habit(i, 1, 6, None, target=1.5) for i in range(1, 8)]
    found = dimensions.dim_habit(snapshots(files, habits)).select("id", "version", "name", F.date_format("valid_from", "M"), F.date_format("valid_to", "M"))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (5, 1, "Run", "1", "3"), (5, 2, "Walk", "3", "4"), (5, 3, "Walk", "5", "6"), (5, 4, "Run", "6", "7"), (6, 1, None, "1", None)]


def test_two_spellings_are_one_habit_across_owners(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 5)]
    minutes = {1: (10.0, 20.0, 30.0, 40.0), 2: (5.0, 5.0, 8.0, 8.0), 3: (1.0, 1.0, 1.0, 1.0)}
    timeline = spark.createDataFrame([(o, d, m, 0, True) for o, all_ in minutes.items() for d, m in zip(day, all_)],
                                     "owner_id long, date date, usage_minutes double, habit_entries long, has_usage boolean")
    done = [(1, day[0], "Read", 2.0), (1, day[1], " READ", 2.0), (1, day[2], "read", 0.0), (2, day[2], "read", 1.0), (3, None, "read", 1.0), (3, day[0], None, 1.0), (2, day[0], "solo", 1.0)]
    found = analysis.habit_effect_across_owners(timeline, spark.createDataFrame(done, "owner_id long, date date, habit_name string, result_value double"))
    rows = {r.habit_key: r for r in found.collect()}
    assert set(rows) == {"read", "solo"}  # owner 1: 15 - 35 = -20; owner 2: 8 - 6 = 2
    assert rows["read"].n_owners == 2 and rows["read"].mean_diff == pytest.approx(-9) and rows["read"].std_error == pytest.approx(11)
    assert rows["solo"].n_owners == 1 and rows["solo"].mean_diff == pytest.approx(5 - 7) and rows["solo"].std_error is None


def test_goals_of_weeks_without_entries(snapshots):
    files = [_file(1, 1, "habits", "2024-03-01")]
    habits = [_habit(1, 1, 1, "Run", num=2, den=7), _habit(1, 1, 2, "Water", kind=1, num=1, den=0, target=2.0), _habit(1, 1, 3, "Old", archived=1), _habit(1, 1, 4, "Zero", num=0, den=7)]
    entries = [(1, "2024-01-01", 2), (1, "2024-01-07", 2), (1, "2024-01-07", 2), (1, "2024-01-15", 0), (1, "2017-12-31", 2),
               (2, "2024-01-02", 1999), (2, "2024-01-03", 2000), (3, "2024-01-01", 2), (4, "2024-01-01", 0)]
    tables = snapshots(files, habits, [(1, 1, h, _ms(d), v) for h, d, v in entries])
    found = habit_goal_attainment(tables, dt.date(2018, 1, 1), dt.date(2027, 1, 1))
    week = [dt.date(2024, 1, d) for d in (1, 8, 15)]
    assert [tuple(r) for r in found.orderBy("id", "week_start").collect()] == [
        (1, 1, "Run", week[0], 2, 2.0, True), (1, 1, "Run", week[1], 0, 2.0, False), (1, 1, "Run", week[2], 0, 2.0, False),
        (1, 2, "Water", week[0], 1, None, None), (1, 4, "Zero", week[0], 0, 0.0, True)]


def test_audit_of_months_without_new_files(snapshots):
    files = [_file(1, 1, "usage", "2024-01-10"), _file(2, 1, "usage", "2024-01-20"), _file(3, 1, "usage", "2024-04-01"), _file(4, 2, "habits", "2024-02-05")]
    exports = _sheet(1, 1, "5 stycznia 2024", "9m") + _sheet(2, 1, "5 stycznia 2024", "1h", "0s", "5m")  # 3 can't be read
    found = mart_audit_history(snapshots(files, [_habit(4, 2, 1, "Run")], [(4, 2, 1, _ms("2024-01-01"), 2)] * 3, exports))
    usage, habits = ([tuple(r)[2:] for r in found.where(F.col("table_name") == name).orderBy("build_date").collect()] for name in (FACT_USAGE_TABLE, FACT_HABITS_TABLE))
    assert found.agg(F.min("build_date"), F.max("build_date")).first() == (dt.date(2024, 2, 1), dt.date(2024, 5, 1))
    assert usage == [(2, 1, None), (2, 1, 0), (2, 1, 0), (0, 0, -2)]
    assert habits == [(0, 0, None), (3, 1, 3), (3, 1, 0), (3, 1, 0)]
    assert mart_audit_history(snapshots()).count() == 0


def _backup(tmp_path, name):
    con = sqlite3.connect(tmp_path / "habits.db")
    con.execute("CREATE TABLE habits (archived INTEGER, name TEXT, id INTEGER, type INTEGER)")
    con.execute("CREATE TABLE repetitions (value INTEGER, habit INTEGER, timestamp INTEGER)")
    con.execute("INSERT INTO habits VALUES (0, ?, 1, 0)", (name,))
    con.execute("INSERT INTO repetitions VALUES (2, 1, ?)", (_ms("2024-05-01"),))
    con.commit()
    con.close()
    return (tmp_path / "habits.db").read_bytes()


def test_inbox_takes_files_in_once(spark, scratch, snapshots, tmp_path):
    files = [_file(1, 1, "usage", "2024-01-10"), _file(2, 2, "usage", "2024-01-10")]
    tables = snapshots(files, exports=_sheet(1, 1, "5 stycznia 2024", "9m") + _sheet(2, 2, "5 stycznia 2024", "9m"))
    export = 'Aplikacja,Urządzenie,6 stycznia 2024,7 stycznia 2024\r\n"a, ""b""",phone,1h,5m\r\n\r\nc,phone\r\n'.encode("utf-8-sig")
    arrived = spark.createDataFrame([
        (*_file(11, 1, "usage", "2024-02-01"), export), (*_file(12, 2, "usage", "2024-02-01"), b'Aplikacja,"cut'),
        (*_file(13, 1, "habits", "2024-02-01"), _backup(tmp_path, "Run")), (*_file(14, 2, "habits", "2024-02-01"), None),
        (*_file(10, 1, "usage", "2023-12-01"), export)], FILES + ", content binary")
    store = MartStore(spark, scratch)
    report = {tuple(r) for r in take_in(spark, tables, arrived, store).collect()}
    day = dt.date
    assert report == {(1, "usage", 11, True, 2, day(2024, 1, 6), day(2024, 1, 7)), (2, "usage", 12, True, 0, None, None),
                      (1, "habits", 13, True, 1, day(2024, 5, 1), day(2024, 5, 1)), (2, "habits", 14, True, 0, None, None)}
    assert {r.file_id for r in store.read(UNDECODED_TABLE).collect()} == {12, 14}
    facts = sorted(map(tuple, store.read(FACT_USAGE_TABLE).collect()))
    assert facts == [(1, day(2024, 1, 6), 'a, "b"', "phone", 60.0), (1, day(2024, 1, 7), 'a, "b"', "phone", 5.0)]
    again = {tuple(r) for r in take_in(spark, tables, arrived.unionByName(arrived), store).collect()}
    assert again == report and sorted(map(tuple, store.read(FACT_USAGE_TABLE).collect())) == facts
