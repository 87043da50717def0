"""Streaming handlers: replayed and late batches, driven directly with static batches."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.sources.snapshots import read_snapshot_tables
from habitmart.streaming import DailyTotals, habit_upsert, listing_stream, run_stream, usage_upsert


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replayed_and_late_batches_change_nothing(spark, scratch, data_root):
    tables = read_snapshot_tables(spark, os.path.join(data_root, "sf0.001"))
    usage_listing = tables.snapshot_files.where(F.col("source") == "usage")
    older = usage_listing.where(F.col("file_id") % 2 == 0)
    newer = usage_listing.where(F.col("file_id") % 2 == 1)
    handler = usage_upsert(spark, f"{scratch}/usage", tables)
    handler(newer, 0)
    handler(newer, 0)          # the same batch again, as after a crash before its commit
    handler(older, 1)          # the rest arrives later, in any order
    handler(usage_listing, 2)  # every file again: none beats the chosen ones
    expected = usage_ops.fact_usage(usage_ops.ingest_usage(tables))
    assert _rows(handler.current_facts()) == _rows(expected)

    habits = habit_upsert(spark, f"{scratch}/habits", tables)
    listing = tables.snapshot_files.where(F.col("source") == "habits")
    habits(listing.where(F.col("file_id") % 3 == 0), 0)
    habits(listing.where(F.col("file_id") % 3 != 0), 1)
    habits(listing.where(F.col("file_id") % 3 != 0), 1)
    assert _rows(habits.current_facts()) == _rows(habit_ops.fact_habits(habit_ops.ingest_habits(tables)))


def test_compaction_keeps_current_facts(spark, scratch, data_root):
    tables = read_snapshot_tables(spark, os.path.join(data_root, "sf0.001"))
    listing = tables.snapshot_files.where(F.col("source") == "usage")
    handler = usage_upsert(spark, f"{scratch}/usage", tables)
    handler.compact()
    assert handler.current_facts().count() == 0
    handler(listing.where(F.col("file_id") % 2 == 0), 0)
    handler.compact()
    handler(listing, 1)
    handler.compact()
    assert _rows(handler.current_facts()) == _rows(usage_ops.fact_usage(usage_ops.ingest_usage(tables)))


def test_daily_totals_follow_newest_export_per_day(spark, scratch, data_root):
    tables = read_snapshot_tables(spark, os.path.join(data_root, "sf0.001"))
    listing = tables.snapshot_files.where(F.col("source") == "usage")
    handler = DailyTotals(spark, f"{scratch}/days", tables)
    handler(listing.where(F.col("file_id") % 2 == 1), 0)
    handler(listing.where(F.col("file_id") % 2 == 0), 1)
    handler(listing.where(F.col("file_id") % 2 == 0), 1)
    from habitmart.operators.history import usage_history

    history = usage_history(tables).groupBy("owner_id", "date").agg(
        F.sum(F.col("usage_minutes").cast("decimal(18,2)")).cast("double").alias("total_minutes"))
    assert _rows(handler.current_totals()) == _rows(history)


@pytest.mark.parametrize("make, current", [(usage_upsert, "current_facts"), (DailyTotals, "current_totals")])
def test_content_added_after_the_stream_has_started(spark, scratch, data_root, make, current):
    tables = read_snapshot_tables(spark, os.path.join(data_root, "sf0.001"))
    listing = tables.snapshot_files.where(F.col("source") == "usage")
    for rest in range(2):
        listing.where(F.col("file_id") % 2 == rest).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    where = f"{scratch}/export_rows"
    tables.export_rows.limit(0).write.parquet(where)
    handler = make(spark, f"{scratch}/out", lambda: replace(tables, export_rows=spark.read.parquet(where)))
    batches = []

    def arrive(batch, batch_id):
        tables.export_rows.join(batch.select("file_id"), "file_id", "left_semi").select(*tables.export_rows.columns).write.mode("append").parquet(where)
        handler(batch, batch_id)
        batches.append(batch_id)

    run_stream(listing_stream(spark, f"{scratch}/landing", listing.schema), arrive, f"{scratch}/checkpoint").awaitTermination()
    whole = make(spark, f"{scratch}/whole", tables)
    whole(listing, 0)
    found = _rows(getattr(handler, current)())
    assert len(batches) == 2 and found and found == _rows(getattr(whole, current)())
