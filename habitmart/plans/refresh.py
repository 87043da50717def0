"""Incremental refresh of the mart: rebuild only owners whose newest snapshot changed.

The facts are stored by owner bucket (:class:`OwnerTable`).  A manifest records each owner's
chosen file per source and the mart parameters it was built with.  A refresh:

1. chooses the newest snapshots of the current listing and compares them with the manifest;
2. reads the content of changed owners' newly chosen files and replaces those owners' rows;
   buckets without a changed owner aren't touched;
3. stores the new manifest last, so a refresh that stopped early does the same work again.

Changed mart parameters (divider or calendar bounds) rebuild every owner.  The result equals a
full build because each owner's rows depend only on that owner's chosen file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.plans.calendar import dim_calendar
from habitmart.plans.mart import CALENDAR_TABLE, FACT_HABITS_TABLE, FACT_USAGE_TABLE, MartParams
from habitmart.plans.owner_table import BUCKETS, OwnerTable
from habitmart.plans.store import MartStore
from habitmart.schemas import FACT_HABITS_SCHEMA, FACT_USAGE_SCHEMA, MANIFEST_SCHEMA
from habitmart.sources.snapshots import HABITS_SOURCE, USAGE_SOURCE, SnapshotTables, candidate_snapshots, latest_snapshot

MANIFEST_TABLE = "snapshot_manifest"


class RefreshedMart:
    """A mart under ``root`` that refreshes bring up to date."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.store = MartStore(spark, f"{root.rstrip('/')}/calendar")
        self.compared = OwnerTable(spark, f"{root.rstrip('/')}/compared", MANIFEST_SCHEMA, buckets)
        self.manifest = OwnerTable(spark, f"{root.rstrip('/')}/{MANIFEST_TABLE}", MANIFEST_SCHEMA, buckets)
        self.facts = {
            USAGE_SOURCE: OwnerTable(spark, f"{root.rstrip('/')}/{FACT_USAGE_TABLE}", FACT_USAGE_SCHEMA, buckets),
            HABITS_SOURCE: OwnerTable(spark, f"{root.rstrip('/')}/{FACT_HABITS_TABLE}", FACT_HABITS_SCHEMA, buckets),
        }

    def read(self, name: str) -> DataFrame:
        by_owner = {FACT_USAGE_TABLE: self.facts[USAGE_SOURCE], FACT_HABITS_TABLE: self.facts[HABITS_SOURCE], MANIFEST_TABLE: self.manifest}
        return by_owner[name].read() if name in by_owner else self.store.read(name)

    def remove(self, owners: DataFrame) -> None:
        """Take all rows of ``owners`` out of every stored file; a refresh with their snapshots adds them again."""
        for table in (*self.facts.values(), self.manifest, self.compared):
            table.remove(owners)

    def refresh(self, tables: SnapshotTables, params: MartParams = MartParams()) -> DataFrame:
        """Bring the mart up to date with ``tables``; return the manifest.

        Returned columns: ``owner_id, source, file_id, action`` with action ``kept`` (chosen
        file unchanged, rows reused) or ``rebuilt``.
        """
        fingerprint = f"divider={params.divider!r};start={params.start.isoformat()};end={params.end.isoformat()}"
        before = self.manifest.read() if self.manifest.written() else None
        if before is not None and not before.where(F.col("params") != fingerprint).isEmpty():
            before = None
        chosen = latest_snapshot(candidate_snapshots(tables.snapshot_files)).select("owner_id", "source", "file_id")
        known = chosen.limit(0) if before is None else before.select("owner_id", "source", "file_id")
        # The owners that have lost all their files stand here without one until the end.
        compared = chosen.join(known.withColumnRenamed("file_id", "known"), ["owner_id", "source"], "full_outer").select(
            "owner_id", "source", "file_id", F.when(F.col("file_id") == F.col("known"), "kept").otherwise("rebuilt").alias("action"))
        self.compared.replace(compared.withColumn("params", F.lit(fingerprint)))
        status = self.compared.read()

        facts_of = {
            USAGE_SOURCE: lambda t: usage_ops.fact_usage(usage_ops.ingest_usage(t)),
            HABITS_SOURCE: lambda t: habit_ops.fact_habits(habit_ops.ingest_habits(t), params.divider),
        }
        for source, table in self.facts.items():
            changed = status.where((F.col("source") == source) & (F.col("action") == "rebuilt"))
            table.replace(facts_of[source](tables.only_files(changed)), None if before is None else changed)
        if before is None:
            self.store.replace(CALENDAR_TABLE, dim_calendar(self.spark, params.start, params.end))
        self.manifest.replace(status.where(F.col("file_id").isNotNull()))
        return self.manifest.read().select("owner_id", "source", "file_id", "action")
