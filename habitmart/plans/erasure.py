"""A whole mart that can forget an owner.

Everything here that holds rows of owners is an :class:`OwnerTable`, which keeps no earlier
version, and nothing is staged elsewhere.  So taking an owner out of these tables takes them out of
every stored file.  Only the number of an erased owner stays, in a list of its own, to keep the
owner out when their snapshots, which aren't touched, are seen again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitmart.operators import dimensions
from habitmart.plans.mart import FACT_HABITS_TABLE, FACT_USAGE_TABLE, MartParams
from habitmart.plans.owner_table import BUCKETS, OwnerTable
from habitmart.plans.refresh import RefreshedMart
from habitmart.plans.usage_history import UsageHistory
from habitmart.schemas import DIM_APP_SCHEMA, DIM_HABIT_SCHEMA
from habitmart.sources.snapshots import SnapshotTables


class ErasableMart:
    """Facts, dimensions and usage history under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        root = root.rstrip("/")
        self.spark = spark
        self.facts = RefreshedMart(spark, f"{root}/mart", buckets)
        self.history = UsageHistory(spark, f"{root}/history", buckets)
        self.habits = OwnerTable(spark, f"{root}/dim_habit", DIM_HABIT_SCHEMA, buckets)
        self.apps = OwnerTable(spark, f"{root}/dim_app", DIM_APP_SCHEMA, buckets, key="aplikacja")
        self.erased = OwnerTable(spark, f"{root}/erased_owners", DIM_HABIT_SCHEMA[:1], buckets)

    def tables(self) -> dict[str, DataFrame]:
        return {
            FACT_USAGE_TABLE: self.facts.read(FACT_USAGE_TABLE),
            FACT_HABITS_TABLE: self.facts.read(FACT_HABITS_TABLE),
            "dim_app": self.apps.read(),
            "dim_habit": self.habits.read(),
            "usage_history": self.history.read(),
        }

    def refresh(self, tables: SnapshotTables, params: MartParams = MartParams()) -> None:
        """Bring all tables up to date with ``tables``, without the owners erased before."""
        allowed = tables.without_owners(self.erased.read())
        self.facts.refresh(allowed, params)
        self.history.merge(allowed)
        self.habits.replace(dimensions.dim_habit(allowed))
        self._count_apps()

    def _count_apps(self) -> None:
        self.apps.replace(dimensions.dim_app(self.facts.read(FACT_USAGE_TABLE)))

    def erase(self, owner_id: int) -> DataFrame:
        """Erase an owner for good; (table_name, rows_erased, rows_left).

        The owner is listed as erased first.  An erasure that stopped early can be repeated, and
        repeating one that didn't changes nothing.
        """
        before = {name: rows.count() for name, rows in self.tables().items()}
        owner = self.spark.createDataFrame([(owner_id,)], self.erased.schema)
        self.erased.replace(owner, owner)
        for held in (self.facts, self.history, self.habits):
            held.remove(owner)
        self._count_apps()
        left = {name: rows.count() for name, rows in self.tables().items()}
        return self.spark.createDataFrame([(name, before[name] - n, n) for name, n in left.items()],
                                          "table_name string, rows_erased bigint, rows_left bigint")
