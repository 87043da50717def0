"""The row-count audit as it would have been at the start of every past month.

A build at midnight UTC on the first of a month uses each owner's newest file before it.  So a
file is in use from the first of the next month on until a newer one is there, and its rows are
counted once, not once for each build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmart.functions import utc_date_of_timestamp
from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.plans.mart import FACT_HABITS_TABLE, FACT_USAGE_TABLE
from habitmart.sources.snapshots import HABITS_SOURCE, SnapshotTables, candidate_snapshots


def _month(time: Column) -> Column:
    return F.trunc(utc_date_of_timestamp(time), "month")


def files_in_use(snapshot_files: DataFrame) -> DataFrame:
    """(owner_id, source, file_id, first_build, last_build) of files that some build uses."""
    candidates = candidate_snapshots(snapshot_files)
    newer = F.lead("modification_time").over(Window.partitionBy("owner_id", "source").orderBy("modification_time", "path", "file_id"))
    end = candidates.agg(F.add_months(_month(F.max("modification_time")), 1)).first()[0]
    return candidates.select(
        "owner_id", "source", "file_id", F.add_months(_month(F.col("modification_time")), 1).alias("first_build"),
        F.coalesce(_month(newer), F.lit(end).cast("date")).alias("last_build")).where("first_build <= last_build")


def fact_rows_by_file(tables: SnapshotTables, files: DataFrame) -> DataFrame:
    """(file_id, n): the fact rows that each of ``files`` gives where it is the chosen one."""
    ids = files.select("file_id")
    sheets = usage_ops.first_sheet(tables.export_rows).join(ids, "file_id", "left_semi")
    usage = usage_ops.with_minutes(usage_ops.unpivot_usage(sheets)).where(F.col("usage_minutes") > 0)
    # Entries are counted before the join, so it sees one row for each habit.
    entries = tables.backup_repetitions.groupBy("file_id", "habit").agg(F.count(F.lit(1)).alias("n"))
    active = habit_ops.filter_active_habits(tables.backup_habits).join(ids, "file_id", "left_semi").select("file_id", F.col("id").alias("habit"))
    return usage.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).unionByName(
        entries.join(active, ["file_id", "habit"]).groupBy("file_id").agg(F.sum("n").alias("n")))


def mart_audit_history(tables: SnapshotTables) -> DataFrame:
    """``build_date``, ``table_name``, ``row_count``, ``n_owners`` and ``change`` of every build."""
    files = files_in_use(tables.snapshot_files)
    table = F.when(F.col("source") == HABITS_SOURCE, FACT_HABITS_TABLE).otherwise(FACT_USAGE_TABLE)
    months = F.expr("INTERVAL 1 MONTH")
    span = files.agg(F.min("first_build").alias("first"), F.max("last_build").alias("last")).where("first IS NOT NULL")
    builds = span.select(F.explode(F.sequence("first", "last", months)).alias("build_date")).select(
        "build_date", F.explode(F.array(F.lit(FACT_USAGE_TABLE), F.lit(FACT_HABITS_TABLE))).alias("table_name"))
    counted = files.join(fact_rows_by_file(tables, files), "file_id").select(
        F.explode(F.sequence("first_build", "last_build", months)).alias("build_date"), table.alias("table_name"), "n")
    sums = counted.groupBy("build_date", "table_name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("owners"))
    rows = builds.join(sums, ["build_date", "table_name"], "left").select(
        "build_date", "table_name", F.coalesce("n", F.lit(0)).alias("row_count"), F.coalesce("owners", F.lit(0)).alias("n_owners"))
    before = F.lag("row_count").over(Window.partitionBy("table_name").orderBy("build_date"))  # a row for each month
    return rows.withColumn("change", F.col("row_count") - before)
