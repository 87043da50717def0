"""The usage history of all exports, kept up to date as new exports arrive.

Exports of one owner overlap, and the newest one that covers a day decides that day.  An owner's
history depends on that owner's exports only.  So a merge compares the listed exports with those
merged before, reads all exports of the owners for whom they differ, and replaces just their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from habitmart.operators.history import usage_history
from habitmart.plans.owner_table import BUCKETS, OwnerTable
from habitmart.schemas import USAGE_HISTORY_SCHEMA
from habitmart.sources.snapshots import SnapshotTables, discover_exports

EXPORT_LIST = StructType([StructField("owner_id", LongType()), StructField("file_id", LongType())])


class UsageHistory:
    """The history table under ``root`` and the lists of exports found there and merged into it."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.listed = OwnerTable(spark, f"{root.rstrip('/')}/listed_exports", EXPORT_LIST, buckets)
        self.merged = OwnerTable(spark, f"{root.rstrip('/')}/merged_exports", EXPORT_LIST, buckets)
        self.rows = OwnerTable(spark, f"{root.rstrip('/')}/usage_history", USAGE_HISTORY_SCHEMA, buckets)

    def read(self) -> DataFrame:
        return self.rows.read()

    def merge(self, tables: SnapshotTables) -> list[int]:
        """Take in what is new in ``tables``; return the owner buckets that were written."""
        self.listed.replace(discover_exports(tables.snapshot_files))
        now = self.listed.read()
        if not self.merged.written():
            touched = self.rows.replace(usage_history(tables))
        else:
            before = self.merged.read()
            changed = now.join(before, ["owner_id", "file_id"], "left_anti").unionByName(before.join(now, ["owner_id", "file_id"], "left_anti"))
            owners = changed.select("owner_id").distinct()
            theirs = tables.only_files(now.join(owners, "owner_id", "left_semi"))
            touched = self.rows.replace(usage_history(theirs), owners)
        self.merged.replace(now)  # last, so a merge that stopped early is done again
        return touched

    def remove(self, owners: DataFrame) -> None:
        """Take all rows of ``owners`` out of every stored file; a merge with their exports adds them again."""
        for table in (self.rows, self.merged, self.listed):
            table.remove(owners)
