"""History across all of an owner's snapshots, not only the newest one.

Backups repeat the history of older ones and exports overlap, so these jobs compare
consecutive snapshots or let the newest snapshot covering a day decide that day.
Consecutive pairs come from a window over each owner's file list (small: one row per file);
content is then joined on ``(file_id, ...)`` keys, which spreads even the largest owner's
rows over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmart.functions import epoch_ms_to_date, exact_minutes_sum
from habitmart.functions.calendar import day_bit, day_span
from habitmart.operators.usage import (
    DEVICE_HEADER,
    app_cell,
    day_columns,
    device_cell,
    explode_cells,
    first_sheet,
    has_header,
    is_day_cell,
    with_minutes,
)
from habitmart.sources.snapshots import SnapshotTables, candidate_snapshots, discover_backups, discover_exports, newest_first_key


def consecutive_pairs(files: DataFrame) -> DataFrame:
    """(owner_id, older_file_id, newer_file_id, place) of consecutive files by mtime, then path.

    ``place`` is the newer file's number among its owner's files.
    """
    w = Window.partitionBy("owner_id").orderBy("modification_time", "path")
    return files.select(
        "owner_id", F.lag("file_id").over(w).alias("older_file_id"), F.col("file_id").alias("newer_file_id"),
        F.row_number().over(w).alias("place"),
    ).where(F.col("older_file_id").isNotNull())


def paired_files(pairs: DataFrame) -> DataFrame:
    """(owner_id, file_id, place, older_file_id, newer_file_id): each file of ``pairs`` once, with those next to it."""
    as_newer = pairs.select("owner_id", F.col("newer_file_id").alias("file_id"), "place", "older_file_id")
    as_older = pairs.select("owner_id", F.col("older_file_id").alias("file_id"), (F.col("place") - 1).alias("place"), "newer_file_id")
    return as_newer.unionByName(as_older, allowMissingColumns=True).groupBy("owner_id", "file_id", "place").agg(
        F.max("older_file_id").alias("older_file_id"), F.max("newer_file_id").alias("newer_file_id"))


def backup_diff(tables: SnapshotTables) -> DataFrame:
    """Repetitions added and removed between each owner's consecutive backups.

    Equal repetitions of an owner are put in the order of their files, so each is dealt out once
    and compared with its neighbours only.
    """
    reps = tables.backup_repetitions
    with_reps = discover_backups(tables.snapshot_files).join(reps.select("file_id").distinct(), "file_id", "left_semi")
    files = paired_files(consecutive_pairs(with_reps))
    keys = ["habit", "timestamp", "value"]
    # The repetitions are streamed past the files, which are few, without being sorted.
    found = reps.select("file_id", *keys).join(files.hint("shuffle_hash"), "file_id")

    equal = Window.partitionBy("owner_id", *keys).orderBy("place")
    file, older, newer = F.col("file_id"), F.col("older_file_id"), F.col("newer_file_id")

    def missing(beside: Column, neighbour: Column) -> Column:
        # A copy in the same file stands in for this one.
        return neighbour.isNotNull() & ~beside.eqNullSafe(neighbour) & ~beside.eqNullSafe(file)

    def change(older_file: Column, newer_file: Column, name: str) -> Column:
        return F.struct(older_file.alias("older_file_id"), newer_file.alias("newer_file_id"), F.lit(name).alias("change"))

    added = F.when(missing(F.lag("file_id").over(equal), older), change(older, file, "added"))
    removed = F.when(missing(F.lead("file_id").over(equal), newer), change(file, newer, "removed"))
    changes = found.select("owner_id", *keys, F.array_compact(F.array(added, removed)).alias("changes"))
    return changes.select("owner_id", *keys, F.inline("changes")).select(
        "owner_id", "older_file_id", "newer_file_id", *keys, "change")


def habit_renames(tables: SnapshotTables) -> DataFrame:
    """Habit ids whose name differs between consecutive backups (NULL differs from text)."""
    habits = tables.backup_habits.select("file_id", "id", "name")
    with_habits = discover_backups(tables.snapshot_files).join(habits.select("file_id"), "file_id", "left_semi")
    pairs = consecutive_pairs(with_habits)
    old = habits.withColumnRenamed("file_id", "older_file_id").withColumnRenamed("name", "old_name")
    new = habits.withColumnRenamed("file_id", "newer_file_id").withColumnRenamed("name", "new_name")
    return pairs.join(old, "older_file_id").join(new, ["newer_file_id", "id"]).where(
        ~F.col("old_name").eqNullSafe(F.col("new_name"))
    ).select("owner_id", "id", "newer_file_id", "old_name", "new_name")


def export_coverage_gaps(tables: SnapshotTables) -> DataFrame:
    """Runs of days between an owner's first and last covered day that no export covers."""
    cand = discover_exports(tables.snapshot_files).select("file_id")
    covered = day_columns(first_sheet(tables.export_rows)).join(cand, "file_id", "left_semi").select("owner_id", "date").distinct()
    w = Window.partitionBy("owner_id").orderBy("date")
    nxt = covered.withColumn("next_date", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        "owner_id", F.date_add("date", 1).alias("gap_start"), F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("bigint").alias("gap_days"),
    )


def dated_columns(tables: SnapshotTables, sheet_no: int = 0) -> DataFrame:
    """(file_id, position, date): the columns of each candidate export that stand for a real day.

    Sheets without a device column have none.  Headers are parsed once for each file, not for
    each cell.
    """
    files = discover_exports(tables.snapshot_files).select("file_id")
    usable = (F.col("sheet_no") == sheet_no) & has_header(F.col("cells"), DEVICE_HEADER)
    return day_columns(tables.export_rows.where(usable)).join(files, "file_id", "left_semi").select("file_id", "position", "date")


def deciding_columns(tables: SnapshotTables, columns: DataFrame) -> DataFrame:
    """Those of the dated ``columns`` of exports whose day no newer export covers, with their ``owner_id``."""
    # A file's place among its owner's exports is much smaller than what decides it.
    by_age = Window.partitionBy("owner_id").orderBy(newest_first_key())
    files = discover_exports(tables.snapshot_files).select("file_id", "owner_id", F.row_number().over(by_age).alias("age_rank"))
    newest = Window.partitionBy("owner_id", "date")  # as many rows as files that cover the day
    return columns.join(files, "file_id").withColumn("best", F.max("age_rank").over(newest)).where(F.col("best") == F.col("age_rank"))


def day_deciders(tables: SnapshotTables, sheet_no: int = 0) -> DataFrame:
    """(file_id, owner_id, days): the day columns of each export that no newer export covers.

    ``days`` maps each such column's position to its date.
    """
    deciding = deciding_columns(tables, dated_columns(tables, sheet_no))
    return deciding.groupBy("file_id", "owner_id").agg(F.map_from_entries(F.collect_list(F.struct("position", "date"))).alias("days"))


def deciding_cells(tables: SnapshotTables, sheet_no: int = 0, nothing: str = "0s") -> DataFrame:
    """The filled cells of all days, each from the newest export that covers the day.

    Blank cells and those that say ``nothing``, which are most of a sheet, are left out.
    """
    # The sheets are the large side: they are dealt out and streamed, never held or broadcast, and
    # leave behind their headers and empty cells first.
    cells = F.col("cells")
    placed = F.transform(cells, lambda c, i: F.struct((i + 1).cast("bigint").alias("position"), c["cell"].alias("cell")))
    filled = F.filter(placed, lambda c: c["cell"] != nothing)
    sheet = tables.export_rows.where(F.col("sheet_no") == sheet_no).select(
        "file_id", app_cell(cells).alias("aplikacja"), device_cell(cells).alias("urzadzenie"), filled.alias("filled"))
    rows = sheet.join(day_deciders(tables, sheet_no).hint("shuffle_hash"), "file_id")
    dated = F.transform("filled", lambda c: F.struct(F.try_element_at("days", c["position"]).alias("date"), c["cell"].alias("cell")))
    days = rows.select("owner_id", "aplikacja", "urzadzenie", "file_id", F.explode(F.filter(dated, lambda c: c["date"].isNotNull())).alias("day"))
    return days.select("owner_id", "day.date", "aplikacja", "urzadzenie", "file_id", "day.cell")


def usage_history(tables: SnapshotTables) -> DataFrame:
    """Usage history where the newest export covering a day decides that day."""
    minutes = with_minutes(deciding_cells(tables).withColumnRenamed("cell", "duration_raw"))
    return minutes.where(F.col("usage_minutes") > 0).select("owner_id", "date", "aplikacja", "urzadzenie", "usage_minutes", "file_id")


def covered_day_minutes(tables: SnapshotTables, start: dt.date, end: dt.date) -> DataFrame:
    """Minutes of every day in ``[start, end)`` that some export covers, 0 without usage.

    These are the daily sums of :func:`usage_history`.  Each column of a sheet is summed up where it
    is read, so one number is dealt out for it instead of its cells.
    """
    cells = explode_cells(first_sheet(tables.export_rows), "file_id").where((F.col("position") > 1) & (F.col("cell") != "0s"))
    minutes = with_minutes(cells.select("file_id", "position", F.col("cell").alias("duration_raw"))).where(F.col("usage_minutes") > 0)
    sums = minutes.groupBy("file_id", "position").agg(exact_minutes_sum(F.col("usage_minutes")).alias("usage_minutes"))
    dated = dated_columns(tables).where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    deciding = deciding_columns(tables, dated.join(sums, ["file_id", "position"], "left"))
    return deciding.groupBy("owner_id", "date").agg(F.coalesce(exact_minutes_sum(F.col("usage_minutes")), F.lit(0.0)).alias("usage_minutes"))


#: The sheet of an export that holds how often each app was opened.
UNLOCKS_SHEET = 1


def _whole_number(cell: Column) -> Column:
    """A cell of ASCII digits only as a number; NULL for any other cell or a number too large."""
    return F.when(cell.rlike("^[0-9]+\\z"), cell.try_cast("bigint"))


def fact_unlocks(tables: SnapshotTables) -> DataFrame:
    """How often each app was opened per day, by the newest export that counts the day's unlocks."""
    counted = deciding_cells(tables, UNLOCKS_SHEET, "0").withColumn("unlocks", _whole_number(F.col("cell")))
    return counted.where(F.col("unlocks") > 0).select("owner_id", "date", "aplikacja", "urzadzenie", "unlocks")


def unreadable_unlocks(tables: SnapshotTables) -> DataFrame:
    """Day cells of the candidates' unlock sheets that hold something else than a whole number."""
    files = discover_exports(tables.snapshot_files).select("file_id")
    usable = (F.col("sheet_no") == UNLOCKS_SHEET) & has_header(F.col("cells"), DEVICE_HEADER)
    cells = explode_cells(tables.export_rows.where(usable).join(files, "file_id", "left_semi"), "owner_id", "file_id")
    wrong = is_day_cell(F.col("position"), F.col("header")) & F.col("cell").isNotNull() & _whole_number(F.col("cell")).isNull()
    return cells.where(wrong).groupBy("owner_id", "file_id", "header", "cell").agg(F.count(F.lit(1)).alias("n_cells"))


def snapshot_cleanup(tables: SnapshotTables, start: dt.date, end: dt.date) -> DataFrame:
    """Which candidate files hold nothing that the owner's newer files of the same kind don't hold.

    A backup holds logged days of habits, an export holds days; only days in ``[start, end)``
    count.  A file in which nothing was found is never deletable, since it may just be unreadable.

    The days are kept as the bits of a number for every 64 days, so the daily entries shrink to a
    few numbers for each habit where they are read.
    """
    by_age = Window.partitionBy("owner_id", "source").orderBy(newest_first_key())
    files = candidate_snapshots(tables.snapshot_files).withColumn("age_rank", F.row_number().over(by_age))
    known = tables.backup_habits.select("file_id", F.col("id").alias("habit"))
    logged = tables.backup_repetitions.select("file_id", "habit", epoch_ms_to_date(F.col("timestamp")).alias("date"))
    covered = dated_columns(tables).select("file_id", F.lit(None).cast("bigint").alias("habit"), "date")

    def days_held(found: DataFrame) -> DataFrame:
        return found.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).groupBy(
            "file_id", "habit", day_span(F.col("date")).alias("span")).agg(F.bit_or(day_bit(F.col("date"))).alias("days"))

    held = days_held(logged).join(known, ["file_id", "habit"], "left_semi").unionByName(days_held(covered))
    # One group for each habit and span, with at most as many members as the owner has files.
    newer = Window.partitionBy("owner_id", "source", "habit", "span").orderBy(F.desc("age_rank")).rowsBetween(Window.unboundedPreceding, -1)
    held = held.join(files.select("file_id", "owner_id", "source", "age_rank"), "file_id").withColumn(
        "later", F.coalesce(F.bit_or("days").over(newer), F.lit(0).cast("bigint")))
    counts = held.groupBy("file_id").agg(
        F.sum(F.bit_count("days")).alias("items"), F.sum(F.bit_count(F.col("days").bitwiseAND(F.bitwise_not("later")))).alias("last"))
    n_items, n_last = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("items", "last"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "owner_id", "source", "length", n_items.alias("n_items"), n_last.alias("n_last"),
        ((n_items > 0) & (n_last == 0)).alias("deletable"))
