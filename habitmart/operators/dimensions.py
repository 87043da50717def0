"""Dimensions of the mart that are made from the facts and from the history of backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmart.functions.names import with_name_key
from habitmart.sources.snapshots import SnapshotTables, discover_backups


def dim_app(fact_usage: DataFrame) -> DataFrame:
    """Every spelling of an app with the one name that stands for all of them.

    The name is the spelling with the most facts, on a tie the first in byte order.  Facts are
    counted by spelling first, so the choice among spellings sees few rows.
    """
    spellings = fact_usage.where(F.col("aplikacja").isNotNull()).groupBy("aplikacja").agg(F.count(F.lit(1)).alias("entries"))
    keyed = with_name_key(spellings, "aplikacja", "app_key")
    best = F.min(F.struct((-F.col("entries")).alias("fewest"), "aplikacja")).over(Window.partitionBy("app_key"))
    return keyed.select("aplikacja", "app_key", best["aplikacja"].alias("app_name"), "entries")


#: What makes another version of a habit when it changes.
HABIT_ATTRIBUTES = ("name", "type", "unit", "archived", "freq_num", "freq_den", "target_value")


def dim_habit(tables: SnapshotTables) -> DataFrame:
    """Each habit's versions: runs of consecutive backups in which none of its attributes changes.

    A version holds from its first backup until the owner's next backup after its last one.  A
    backup without the habit ends the version, so one that comes back has a new one.
    """
    owner = Window.partitionBy("owner_id").orderBy("modification_time", "path")
    decoded = discover_backups(tables.snapshot_files).join(tables.backup_habits.select("file_id"), "file_id", "left_semi")
    backups = decoded.select("owner_id", "file_id", F.row_number().over(owner).alias("place"), "modification_time",
                             F.lead("modification_time").over(owner).alias("next_time"))
    habits = tables.backup_habits.select("file_id", "id", *HABIT_ATTRIBUTES).dropDuplicates(["file_id", "id"])
    seen = backups.join(habits, "file_id").withColumn("attributes", F.struct(*HABIT_ATTRIBUTES))

    habit = Window.partitionBy("owner_id", "id").orderBy("place")
    goes_on = (F.lag("place").over(habit) == F.col("place") - 1) & F.lag("attributes").over(habit).eqNullSafe(F.col("attributes"))
    starts = seen.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    versions = starts.withColumn("version", F.sum("starts").over(habit))
    return versions.groupBy("owner_id", "id", "version").agg(
        F.first("attributes").alias("a"), F.min("modification_time").alias("valid_from"), F.max_by("next_time", "place").alias("valid_to"),
    ).select("owner_id", "id", "version", *(F.col(f"a.{name}").alias(name) for name in HABIT_ATTRIBUTES), "valid_from", "valid_to")
