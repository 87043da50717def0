"""Tables stored by hash bucket of the owner, so that a change touches only its owners' buckets.

Each bucket has two Parquet folders, its sides.  A small file says which side of each bucket holds
the table's rows.  Replacing the rows of some owners writes the buckets that hold them anew, once,
to their other side; then the small file is replaced and the old side is emptied, so no earlier
version of any row is kept.  The files of all other buckets stay as they are.  Whoever opens the
table after a crash finishes a replacement that was written to its end.

A table has one writer at a time.  Its number of buckets is part of its folder's name and should
be such that a bucket holds about a gigabyte; it stays the same as long as the table lives.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from habitmart.plans.store import read_pointer, write_pointer

BUCKETS = 16
BUCKET = "owner_bucket"
SIDE = "side"


class OwnerTable:
    """Rows with an ``owner_id``, or another ``key``, which is never null."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, buckets: int = BUCKETS, key: str = "owner_id"):
        self.spark = spark
        self.schema = schema
        self.buckets = buckets
        self.key = key
        self.folder = f"{root.rstrip('/')}/{buckets}-buckets"
        self._pointer = f"{self.folder}-sides"
        self._stored = StructType([*schema.fields]).add(BUCKET, IntegerType()).add(SIDE, IntegerType())
        self._finish()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def written(self) -> bool:
        """Whether anything was ever stored, be it no rows."""
        return read_pointer(self.spark, self._pointer) is not None

    def _state(self) -> dict[str, list[int]]:
        """The side of each bucket that holds its rows; during a replacement also the ``next`` sides or the ``stale`` buckets."""
        return json.loads(read_pointer(self.spark, self._pointer) or json.dumps({"sides": [0] * self.buckets}))

    def _bucketed(self) -> DataFrame:
        sides = self._state()["sides"]
        if not self.written():
            return self.spark.createDataFrame([], self._stored)
        # A row without an owner only says that its bucket was written.
        return self.spark.read.schema(self._stored).parquet(self.folder).where(
            (F.col(SIDE) == _of_bucket(sides)) & F.col(self.key).isNotNull())

    def read(self) -> DataFrame:
        return self._bucketed().select(*self.schema.names)

    def of_owners(self, owners: DataFrame) -> DataFrame:
        """The rows of some owners; only their buckets are read."""
        rows = self._bucketed().where(F.col(BUCKET).isin(self._touched(owners)))
        return rows.join(F.broadcast(owners.select(self.key).distinct()), self.key, "left_semi").select(*self.schema.names)

    def _touched(self, owners: DataFrame) -> list[int]:
        return sorted(r[0] for r in owners.select(self.bucket()).distinct().collect())  # bucket numbers, not owners

    def replace(self, rows: DataFrame, owners: DataFrame | None = None) -> list[int]:
        """Make ``rows`` all rows of ``owners``, or of everyone; return the buckets written."""
        if owners is None:
            touched = list(range(self.buckets))
        else:
            touched = self._touched(owners)
            # Owners are one number each, so they go to the rows, which stay in place.
            others = self._bucketed().where(F.col(BUCKET).isin(touched)).join(F.broadcast(owners.select(self.key).distinct()), self.key, "left_anti")
            rows = others.select(*self.schema.names).unionByName(rows.select(*self.schema.names))
        self._swap(rows, touched)
        return touched

    def remove(self, owners: DataFrame) -> None:
        """Take all rows of ``owners`` out of every stored file."""
        self.replace(self.spark.createDataFrame([], self.schema), owners)

    def compact(self) -> None:
        """Write every bucket anew, in files of even size."""
        self._swap(self.read(), list(range(self.buckets)))

    def _marks(self, touched: list[int]) -> DataFrame:
        return self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").coalesce(1)

    def _write(self, bucketed: DataFrame, sides: list[int]) -> None:
        """Replace one side of each bucket that ``bucketed`` has rows of."""
        bucketed.withColumn(SIDE, _of_bucket(sides)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(BUCKET, SIDE).parquet(self.folder)

    def _swap(self, rows: DataFrame, touched: list[int]) -> None:
        if touched:
            sides = self._state()["sides"]
            swapped = [1 - side if b in touched else side for b, side in enumerate(sides)]
            bucketed = rows.select(*self.schema.names, self.bucket().alias(BUCKET)).unionByName(self._marks(touched), allowMissingColumns=True)
            self._write(bucketed.hint("rebalance", BUCKET), swapped)
            write_pointer(self.spark, self._pointer, json.dumps({"sides": sides, "next": swapped}))
            self._finish()

    def _finish(self) -> None:
        state = self._state()
        if "next" in state:
            stale = [b for b, (old, new) in enumerate(zip(state["sides"], state["next"])) if old != new]
            state = {"sides": state["next"], "stale": stale}
            write_pointer(self.spark, self._pointer, json.dumps(state))
        if "stale" in state:
            empty = self.spark.createDataFrame([], self.schema).unionByName(self._marks(state["stale"]), allowMissingColumns=True)
            self._write(empty, [1 - side for side in state["sides"]])
            write_pointer(self.spark, self._pointer, json.dumps({"sides": state["sides"]}))


def _of_bucket(sides: list[int]) -> Column:
    return F.element_at(F.array(*map(F.lit, sides)), F.col(BUCKET) + 1)
