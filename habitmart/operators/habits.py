"""Habit history: chosen backups, active habits, the repetition join, labels and values.

The only shuffle on the main path is the join of repetitions to habits.  Habit ids are
local to one backup file, so ``file_id`` is always part of the join key; rows of different
files never join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmart.functions import epoch_ms_to_date, monday_of
from habitmart.functions.names import with_name_key
from habitmart.sources.snapshots import HABITS_SOURCE, SnapshotTables, of_chosen_files

YES_NO_LABEL = "Tak/Nie"
MEASURABLE_LABEL = "Mierzalny"
DEFAULT_DIVIDER = 1000.0

HABIT_COLUMNS = ["owner_id", "file_id", "id", "name", "type", "unit", "archived"]
REPETITION_COLUMNS = ["owner_id", "file_id", "habit", "timestamp", "value"]


def in_chosen_backups(frame: DataFrame, tables: SnapshotTables) -> DataFrame:
    """Rows of ``frame`` that belong to an owner's chosen backup file."""
    return of_chosen_files(frame, tables.snapshot_files, HABITS_SOURCE)


def scan_backup_habits(tables: SnapshotTables) -> DataFrame:
    """The ``habits`` table of every chosen backup, archived habits included."""
    return in_chosen_backups(tables.backup_habits, tables).select(*HABIT_COLUMNS)


def scan_backup_repetitions(tables: SnapshotTables) -> DataFrame:
    """The ``repetitions`` table of every chosen backup, duplicates and orphans included."""
    return in_chosen_backups(tables.backup_repetitions, tables).select(*REPETITION_COLUMNS)


def filter_active_habits(habits: DataFrame) -> DataFrame:
    """Habits with ``archived = 0``; archived, unknown and NULL flags are dropped."""
    return habits.where(F.col("archived") == 0)


def join_habit_repetitions(habits: DataFrame, repetitions: DataFrame) -> DataFrame:
    """Inner join of repetitions to their habit within the same file.

    Orphans, NULL habit ids and never-logged habits vanish; duplicate repetitions stay.
    """
    h = habits.select(
        "file_id", F.col("id").alias("habit"), "owner_id", "name", "type", "unit", "archived"
    )
    r = repetitions.select("file_id", "habit", "timestamp", "value")
    # Repetitions are many and pass by the few habits of their files, without being sorted.
    return r.join(h.hint("shuffle_hash"), ["file_id", "habit"], "inner").select(
        "owner_id", "file_id", "habit", "name", "type", "unit", "archived", "timestamp", "value"
    )


def type_label(habit_type) -> "F.Column":
    """``Tak/Nie`` for type 0; ``Mierzalny`` for anything else, NULL included."""
    return F.when(habit_type == 0, F.lit(YES_NO_LABEL)).otherwise(F.lit(MEASURABLE_LABEL))


def check_divider(divider: float) -> float:
    if divider == 0:
        raise ValueError("divider must not be zero")
    return float(divider)


def result_value(habit_type, value, divider: float = DEFAULT_DIVIDER) -> "F.Column":
    """Yes/no values unchanged, measurable amounts divided, anything else 0.0."""
    divider = check_divider(divider)
    return (
        F.when(habit_type == 0, value.cast("double"))
        .when(habit_type == 1, value.cast("double") / F.lit(divider))
        .otherwise(F.lit(0.0))
    )


def label_habit_type(habits: DataFrame) -> DataFrame:
    return habits.select("file_id", "id", "type", type_label(F.col("type")).alias("type_label"))


def scale_habit_value(joined: DataFrame, divider: float = DEFAULT_DIVIDER) -> DataFrame:
    return joined.select(
        "file_id", "habit", "timestamp", "type", "value",
        result_value(F.col("type"), F.col("value"), divider).alias("result_value"),
    )


def raw_habit_history(active_joined: DataFrame) -> DataFrame:
    """Project joined rows onto the raw habit history (staged extract) schema."""
    return active_joined.select(
        "owner_id",
        F.col("name").alias("habit_name"),
        epoch_ms_to_date(F.col("timestamp")).alias("date"),
        F.col("type").alias("habit_type"),
        F.nullif(F.col("unit"), F.lit("")).alias("habit_unit"),
        F.col("value").cast("double").alias("habit_value"),
    )


def ingest_habits(tables: SnapshotTables) -> DataFrame:
    """Logged entries of active habits in each owner's newest backup (raw habit history)."""
    habits = filter_active_habits(scan_backup_habits(tables))
    return raw_habit_history(join_habit_repetitions(habits, scan_backup_repetitions(tables)))


def fact_habits(raw_history: DataFrame, divider: float = DEFAULT_DIVIDER) -> DataFrame:
    """One labelled, scaled fact row per raw history row."""
    t = F.col("habit_type")
    return raw_history.select(
        "owner_id",
        "date",
        "habit_name",
        type_label(t).alias("type_label"),
        "habit_unit",
        result_value(t, F.col("habit_value"), divider).alias("result_value"),
    )


def habit_goal_attainment(tables: SnapshotTables, start: dt.date, end: dt.date, divider: float = DEFAULT_DIVIDER) -> DataFrame:
    """For each active habit and week, from its first to its last entry: was the goal reached?

    A day is done if one of its entries has a positive result that also reaches the target
    amount, where a measurable habit has one.  The goal is the habit's frequency on a week;
    without a usable frequency there is none.  Only days in ``[start, end)`` count.
    """
    goal = ["name", "type", "freq_num", "freq_den", "target_value"]
    habits = filter_active_habits(in_chosen_backups(tables.backup_habits, tables)).select("owner_id", "file_id", F.col("id").alias("habit"), *goal)
    entries = scan_backup_repetitions(tables).select("file_id", "habit", epoch_ms_to_date(F.col("timestamp")).alias("date"), "value")
    entries = entries.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).join(habits, ["file_id", "habit"])
    result = result_value(F.col("type"), F.col("value"), divider)
    reaches = F.when(F.col("type") == 1, result >= F.coalesce("target_value", result)).otherwise(True)
    keys = ["owner_id", F.col("habit").alias("id"), "name", "freq_num", "freq_den"]
    weeks = entries.groupBy(*keys, monday_of(F.col("date")).alias("logged")).agg(
        F.count_distinct(F.when((result > 0) & reaches, F.col("date"))).alias("done"))

    # Each week with entries also gives the empty weeks before the next one that has some.
    following = F.lead("logged").over(Window.partitionBy("owner_id", "id").orderBy("logged"))
    last = F.coalesce(F.date_sub(following, 7), F.col("logged"))
    filled = weeks.withColumn("last", last).select("*", F.explode(F.sequence("logged", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    done = F.when(F.col("week_start") == F.col("logged"), F.col("done")).otherwise(F.lit(0).cast("long"))
    goal_days = F.try_divide(7.0 * F.col("freq_num"), F.col("freq_den"))
    return filled.select("owner_id", "id", "name", "week_start", done.alias("done_days"), goal_days.alias("goal_days"), (done >= goal_days).alias("met"))


def habit_survival(tables: SnapshotTables, start: dt.date, end: dt.date, divider: float = DEFAULT_DIVIDER) -> DataFrame:
    """How long habits are kept up before their owners archive them: a Kaplan-Meier curve per habit name.

    A habit lives from its first to its last done day in ``[start, end)``.  Habits that aren't
    archived are still kept, so they count as at risk up to their lifetime and never as given up.
    """
    told = F.col("archived").isin(0, 1)
    habits = in_chosen_backups(tables.backup_habits, tables).where(told).dropDuplicates(["file_id", "id"])
    keyed = with_name_key(habits.select("file_id", F.col("id").alias("habit"), "name", "type", "archived"), "name", "habit_key")
    entries = tables.backup_repetitions.select("file_id", "habit", epoch_ms_to_date(F.col("timestamp")).alias("date"), "value")
    done = entries.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).join(keyed, ["file_id", "habit"]).where(
        result_value(F.col("type"), F.col("value"), divider) > 0)
    lifetimes = done.groupBy("file_id", "habit", "habit_key", "archived").agg(
        (F.date_diff(F.max("date"), F.min("date")) + 1).cast("bigint").alias("days"))

    # From here on there is at most one row for each name and lifetime.
    ends = lifetimes.groupBy("habit_key", "days").agg(F.count(F.lit(1)).alias("ended"), F.sum("archived").alias("given_up"))
    name = Window.partitionBy("habit_key")
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(name.orderBy(F.desc("days"))))
    survival = F.product(1 - F.col("given_up") / F.col("at_risk")).over(name.orderBy("days"))
    return at_risk.where(F.col("given_up") > 0).select("habit_key", "days", "at_risk", "given_up", survival.alias("survival"))
