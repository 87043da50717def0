"""Mart store, whole runs, restarts, CSV staging and incremental refresh."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.operators.history import usage_history
from habitmart.plans import full_build
from habitmart.plans.mart import (
    AUDIT_TABLE,
    CALENDAR_TABLE,
    FACT_HABITS_TABLE,
    FACT_USAGE_TABLE,
    MartParams,
    StopRequested,
)
from habitmart.plans.owner_table import OwnerTable
from habitmart.plans.refresh import MANIFEST_TABLE, RefreshedMart
from habitmart.plans.staging import read_staged, stage
from habitmart.plans.store import MartStore
from habitmart.plans.usage_history import UsageHistory
from habitmart.schemas import RAW_USAGE_SCHEMA
from habitmart.sources.snapshots import discover_exports, read_snapshot_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_snapshot_tables(spark, os.path.join(data_root, "sf0.001"))


def test_replace_keeps_one_copy_and_schema(spark, scratch):
    store = MartStore(spark, scratch)
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a", "d", 1.5)], RAW_USAGE_SCHEMA)
    store.replace(FACT_USAGE_TABLE, df)
    store.replace(FACT_USAGE_TABLE, df)
    assert _rows(store.read(FACT_USAGE_TABLE)) == _rows(df)
    store.replace(FACT_USAGE_TABLE, df.limit(0))
    empty = store.read(FACT_USAGE_TABLE)
    assert empty.count() == 0 and empty.schema == RAW_USAGE_SCHEMA


def test_stopped_build_is_invisible_and_restart_matches(spark, scratch, small):
    full_build.snapshots_to_mart(spark, small, f"{scratch}/a")
    reference = full_build.mart_store(spark, f"{scratch}/a")
    root = f"{scratch}/b"
    with pytest.raises(StopRequested):
        full_build.snapshots_to_mart(spark, small, root, stop_after=2)
    store = full_build.mart_store(spark, root)
    assert store.tables() == []          # nothing published by the stopped attempt
    audit = full_build.snapshots_to_mart(spark, small, root)
    for table in (FACT_USAGE_TABLE, FACT_HABITS_TABLE, CALENDAR_TABLE, full_build.QUARANTINE_TABLE):
        assert _rows(store.read(table)) == _rows(reference.read(table)), table
    counts = {r.table_name: r.row_count for r in audit.collect()}
    assert counts[FACT_USAGE_TABLE] == reference.read(FACT_USAGE_TABLE).count()


def _one_row(spark, name):
    return spark.createDataFrame([(name,)], "name string")


def test_two_writers_publish_whole_runs(spark, scratch):
    store = MartStore(spark, scratch)
    first, second = store.new_run(), store.new_run()
    first.write("a", _one_row(spark, "first"))
    second.write("a", _one_row(spark, "second"))
    second.write("b", _one_row(spark, "second"))
    store.publish(second)
    first.write("b", _one_row(spark, "first"))      # not finished when the other one published
    assert {r.name for t in ("a", "b") for r in store.read(t).collect()} == {"second"}
    opened = store.current()
    before = opened.read("a").collect()
    store.publish(first)                            # between a reader's two tables
    assert before == opened.read("b").collect() == [("second",)]
    assert {r.name for t in ("a", "b") for r in store.read(t).collect()} == {"first"}


def test_a_build_removes_the_obsolete_table_and_keeps_others(spark, scratch, small):
    store = full_build.mart_store(spark, scratch)
    store.replace("master_table", _one_row(spark, "old"))
    store.replace("notes", _one_row(spark, "kept"))
    audit = {tuple(r) for r in full_build.snapshots_to_mart(spark, small, scratch).collect()}
    assert "master_table" not in store.tables() and store.read("notes").count() == 1
    assert {tuple(r) for r in store.read(AUDIT_TABLE).collect()} == audit and len(audit) == 3


def _files(folder):
    """Every data file below a local folder with the time it was written."""
    root = Path(folder.removeprefix("file:"))
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_owner_table_replaces_only_touched_buckets(spark, scratch):
    table = OwnerTable(spark, scratch, RAW_USAGE_SCHEMA, buckets=8)
    assert table.read().count() == 0
    day = dt.date(2024, 1, 1)
    table.replace(spark.createDataFrame([(i, day, "a", "d", 1.0) for i in range(40)], RAW_USAGE_SCHEMA))
    before = _files(table.folder)
    change = spark.createDataFrame([(3, day, "b", "d", 2.0), (3, day, "b", "d", 2.0)], RAW_USAGE_SCHEMA)
    assert len(table.replace(change, change)) == 1
    changed = {name.split("/")[0] for name, _ in before.items() ^ _files(table.folder).items()}
    assert len(changed) == 1
    expected = [(i, day, "a", "d", 1.0) for i in range(40) if i != 3] + [(3, day, "b", "d", 2.0)] * 2
    assert _rows(table.read()) == sorted(expected, key=repr)
    assert {r.owner_id for r in table.of_owners(change).collect()} == {3}
    table.replace(change.limit(0), spark.range(40).withColumnRenamed("id", "owner_id"))  # every bucket is left empty
    assert table.read().count() == 0


def test_a_replacement_cut_off_midway_is_finished_on_opening(spark, scratch, monkeypatch):
    table = OwnerTable(spark, scratch, RAW_USAGE_SCHEMA, buckets=2)
    rows = spark.createDataFrame([(i, None, "a", "d", 1.0) for i in range(6)], RAW_USAGE_SCHEMA)
    table.replace(rows)
    monkeypatch.setattr(OwnerTable, "_finish", lambda self: None)
    table.replace(rows.where("owner_id = 1").withColumn("aplikacja", F.lit("b")), rows.where("owner_id = 1"))
    assert {r.aplikacja for r in table.read().collect()} == {"a"}
    monkeypatch.undo()
    assert sorted(r.aplikacja for r in OwnerTable(spark, scratch, RAW_USAGE_SCHEMA, buckets=2).read().collect()) == list("aaaaab")


def test_usage_history_takes_in_one_new_export(spark, scratch, small):
    exports = discover_exports(small.snapshot_files).orderBy(F.desc("modification_time")).limit(1).collect()
    new = exports[0].file_id
    merged = UsageHistory(spark, scratch, buckets=64)
    merged.merge(small.restrict_files(small.snapshot_files.where(F.col("file_id") != new)))
    before = _files(merged.rows.folder)
    assert len(merged.merge(small)) == 1
    changed = {name.split("/")[0] for name, _ in before.items() ^ _files(merged.rows.folder).items()}
    assert len(changed) == 1
    assert _rows(merged.read()) == _rows(usage_history(small))
    assert merged.merge(small) == []


def test_refresh_of_one_owner_leaves_other_buckets(spark, scratch, small):
    newest = discover_exports(small.snapshot_files).orderBy(F.desc("modification_time")).first().file_id
    mart = RefreshedMart(spark, scratch, buckets=64)
    mart.refresh(small.restrict_files(small.snapshot_files.where(F.col("file_id") != newest)))
    before = {source: _files(table.folder) for source, table in mart.facts.items()}
    mart.refresh(small)
    after = {source: _files(table.folder) for source, table in mart.facts.items()}
    assert before["habits"] == after["habits"]
    assert len({name.split("/")[0] for name, _ in before["usage"].items() ^ after["usage"].items()}) == 1
    assert _rows(mart.read(FACT_USAGE_TABLE)) == _rows(usage_ops.fact_usage(usage_ops.ingest_usage(small)))


def test_csv_staging_keeps_awkward_text(spark, scratch):
    # Made-up app names for the test: commas, quotes, emoji, spaces, decomposed accents.
    names = ['a, b', 'say "hi"', "🙂 app", "  padded  ", "Zdjécia", "", None, "line\nbreak"]
    rows = [(i, dt.date(2024, 1, 1 + i), n, "Telefon", 1.25 * i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, RAW_USAGE_SCHEMA)
    stage(df, f"{scratch}/u.csv", "csv")
    back = read_staged(spark, f"{scratch}/u.csv", "usage", "csv")
    expected = [(i, d, (None if n == "" else n), dev, m) for i, d, n, dev, m in rows]
    assert _rows(back) == sorted(expected, key=repr)


def test_incremental_refresh_equals_full_build(spark, scratch, small):
    cutoff = F.timestamp_seconds(F.lit(1751328000))
    earlier = small.restrict_files(small.snapshot_files.where(F.col("modification_time") < cutoff))
    store = RefreshedMart(spark, f"{scratch}/inc")
    first = store.refresh(earlier)
    assert {r.action for r in first.collect()} == {"rebuilt"}
    second = store.refresh(small)
    actions = {r.action for r in second.collect()}
    assert "kept" in actions and "rebuilt" in actions
    full_usage = usage_ops.fact_usage(usage_ops.ingest_usage(small))
    full_habits = habit_ops.fact_habits(habit_ops.ingest_habits(small))
    assert _rows(store.read(FACT_USAGE_TABLE)) == _rows(full_usage)
    assert _rows(store.read(FACT_HABITS_TABLE)) == _rows(full_habits)
    # A third run with nothing new keeps everyone.
    third = store.refresh(small)
    assert {r.action for r in third.collect()} == {"kept"}


def test_changed_divider_rebuilds_everyone(spark, scratch, small):
    store = RefreshedMart(spark, f"{scratch}/div")
    store.refresh(small)
    again = store.refresh(small, MartParams(divider=100.0))
    assert {r.action for r in again.collect()} == {"rebuilt"}
    expected = habit_ops.fact_habits(habit_ops.ingest_habits(small), 100.0)
    assert _rows(store.read(FACT_HABITS_TABLE)) == _rows(expected)
    assert store.read(MANIFEST_TABLE).where(~F.col("params").contains("divider=100.0")).count() == 0
