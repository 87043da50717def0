"""Structured Streaming jobs that keep the facts current as snapshot files arrive.

Listing rows (the ``snapshot_files`` schema) arrive as files in a landing folder, in any order;
the decoded content of each file lands in the content tables before its listing row.  A handler
takes a function that opens those tables and calls it in every batch, so it sees content added
since the stream started; tables opened beforehand do where nothing is added.

Each micro-batch is handled in ``foreachBatch``.  State and results are tables by owner bucket
(:class:`OwnerTable`), and a batch replaces the rows of just the owners whom its files concern.
Files that the owner's newest one beats change nothing, so a batch replayed after a crash, or an
older file that comes late, leaves the tables as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType, TimestampType

from habitmart.functions import exact_minutes_sum
from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.plans.owner_table import BUCKETS, OwnerTable
from habitmart.schemas import FACT_HABITS_SCHEMA, FACT_USAGE_SCHEMA
from habitmart.sources.snapshots import SnapshotTables, discover_backups, discover_exports, newest_first_key

#: The content tables, or a function that opens them as they are when it is called.
Content = SnapshotTables | Callable[[], SnapshotTables]

NEWEST_SCHEMA = (StructType().add("owner_id", LongType()).add("file_id", LongType())
                 .add("modification_time", TimestampType()).add("path", StringType()))


def listing_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Arriving listing rows: Parquet files dropped into ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop (restartable)."""
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _opened(content: Content) -> SnapshotTables:
    return content() if callable(content) else content


class FactUpsert:
    """``foreachBatch`` handler: newer snapshots replace all of their owner's fact rows."""

    def __init__(self, spark: SparkSession, root: str, discover: Callable[[DataFrame], DataFrame],
                 facts_of: Callable[[SnapshotTables], DataFrame], content: Content, fact_schema: StructType,
                 buckets: int = BUCKETS):
        self.discover = discover
        self.facts_of = facts_of
        self.content = content
        self.facts = OwnerTable(spark, f"{root}/facts", fact_schema, buckets)
        self.newest = OwnerTable(spark, f"{root}/newest", NEWEST_SCHEMA, buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a few listing rows, used several times
        arrived = self.discover(batch).groupBy("owner_id").agg(F.max(newest_first_key()).alias("k"))
        current = self.newest.of_owners(arrived).select("owner_id", newest_first_key().alias("current"))
        newer = arrived.join(current, "owner_id", "left").where(F.col("current").isNull() | (F.col("k") > F.col("current")))
        newer = newer.select("owner_id", "k.file_id", "k.modification_time", "k.path").persist()
        # Their rows are read before ``newest`` is replaced, which comes last: a crash between
        # the two repeats the first.
        facts = self.facts_of(_listed(_opened(self.content), batch).only_files(newer))
        self.facts.replace(facts, newer)
        self.newest.replace(newer, newer)
        newer.unpersist()
        batch.unpersist()

    def current_facts(self) -> DataFrame:
        return self.facts.read()

    def compact(self) -> None:
        """Even out the files of the facts after many small batches."""
        self.facts.compact()


def _listed(content: SnapshotTables, batch: DataFrame) -> SnapshotTables:
    """The content seen through the arriving listing rows."""
    return SnapshotTables(batch, content.backup_habits, content.backup_repetitions, content.export_rows)


def usage_upsert(spark: SparkSession, root: str, content: Content) -> FactUpsert:
    return FactUpsert(
        spark, root, discover_exports,
        lambda t: usage_ops.fact_usage(usage_ops.ingest_usage(t)), content, FACT_USAGE_SCHEMA,
    )


def habit_upsert(spark: SparkSession, root: str, content: Content, divider: float = habit_ops.DEFAULT_DIVIDER) -> FactUpsert:
    return FactUpsert(
        spark, root, discover_backups,
        lambda t: habit_ops.fact_habits(habit_ops.ingest_habits(t), divider), content, FACT_HABITS_SCHEMA,
    )


# -- daily totals decided by the newest export covering each day ---------------------------
ORDER_KEY = (StructType().add("modification_time", TimestampType()).add("path", StringType())
             .add("file_id", LongType()))
DAY_SCHEMA = (StructType().add("owner_id", LongType()).add("date", DateType()).add("k", ORDER_KEY)
              .add("total", DoubleType()).add("n_rows", LongType()))


class DailyTotals:
    """``foreachBatch`` handler keeping per-day totals of the newest export covering each day."""

    def __init__(self, spark: SparkSession, root: str, content: Content, buckets: int = BUCKETS):
        self.content = content
        self.days = OwnerTable(spark, f"{root}/days", DAY_SCHEMA, buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = discover_exports(batch).select("owner_id", "file_id", newest_first_key().alias("k"))
        sheet = usage_ops.first_sheet(_listed(_opened(self.content), batch).only_files(arrived).export_rows).where(
            usage_ops.has_header(F.col("cells"), usage_ops.DEVICE_HEADER))
        headers = usage_ops.header_rows(sheet).persist()  # about one row per arriving file, looked at twice
        covered = usage_ops.day_columns(headers).select("file_id", "position", "date")
        cells = usage_ops.unpivot_usage(sheet).where(F.col("duration_raw") != "0s")  # most of a sheet is left here
        minutes = usage_ops.with_minutes(cells).where(F.col("usage_minutes") > 0)
        columns = minutes.groupBy("file_id", "position").agg(
            exact_minutes_sum(F.col("usage_minutes")).alias("total"), F.count(F.lit(1)).alias("n_rows"))
        days = covered.join(columns, ["file_id", "position"], "left").groupBy("file_id", "date").agg(
            F.coalesce(exact_minutes_sum(F.col("total")), F.lit(0.0)).alias("total"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
        known = self.days.of_owners(arrived).unionByName(days.join(arrived, "file_id").select(*DAY_SCHEMA.names))
        best = known.groupBy("owner_id", "date").agg(F.max_by(F.struct("k", "total", "n_rows"), "k").alias("b"))
        self.days.replace(best.select("owner_id", "date", "b.*"), arrived)
        headers.unpersist()
        batch.unpersist()

    def current_totals(self) -> DataFrame:
        """(owner_id, date, total_minutes) of days whose deciding export has usage rows."""
        return self.days.read().where(F.col("n_rows") > 0).select("owner_id", "date", F.col("total").alias("total_minutes"))
