"""Takes newly arrived raw backups and exports into the mart, from file bytes to facts.

Arrived files join the listing unless they are in it already, so taking them in again changes
nothing.  Each owner's newest files are chosen from both; only arrived files that are chosen are
decoded, on the executors, and written once.  One that can't be decoded stays chosen and gives
no facts; it is published with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.plans.mart import FACT_HABITS_TABLE, FACT_USAGE_TABLE, MartParams
from habitmart.plans.store import MartStore
from habitmart.sources import decoders
from habitmart.sources.snapshots import HABITS_SOURCE, USAGE_SOURCE, SnapshotTables, candidate_snapshots, latest_snapshot

UNDECODED_TABLE = "undecoded_files"


def take_in(spark: SparkSession, tables: SnapshotTables, arrived: DataFrame, store: MartStore,
            params: MartParams = MartParams()) -> DataFrame:
    """Publish both fact tables with the ``arrived`` files (listing columns and ``content``).

    Returns a row per chosen file: ``owner_id``, ``source``, ``file_id``, ``arrived``,
    ``fact_rows``, ``first_date`` and ``last_date``.
    """
    names = tables.snapshot_files.columns
    new = arrived.dropDuplicates(["file_id"]).join(tables.snapshot_files.select("file_id"), "file_id", "left_anti")
    listing = tables.snapshot_files.unionByName(new.select(*names))
    run = store.new_run()
    run.write("chosen_files", latest_snapshot(candidate_snapshots(listing)).select("owner_id", "source", "file_id"))
    chosen = spark.read.parquet(run.tables["chosen_files"])

    files = new.join(chosen.select("file_id"), "file_id", "left_semi")
    decoded = {}
    for source, decode in ((HABITS_SOURCE, decoders.decode_backups), (USAGE_SOURCE, decoders.decode_exports)):
        path = f"{run.folder}/decoded_{source}"  # read several times, decoded once
        decode(files.where(F.col("source") == source)).write.parquet(path)
        decoded[source] = spark.read.parquet(path)
    backups, exports = decoded[HABITS_SOURCE], decoded[USAGE_SOURCE]
    whole = SnapshotTables(
        listing.join(chosen.select("file_id"), "file_id", "left_semi").select(*names),
        tables.backup_habits.unionByName(decoders.backup_habits(backups)),
        tables.backup_repetitions.unionByName(decoders.backup_repetitions(backups)),
        tables.export_rows.unionByName(decoders.export_rows(exports)),
    )
    run.write(FACT_USAGE_TABLE, usage_ops.fact_usage(usage_ops.ingest_usage(whole)))
    run.write(FACT_HABITS_TABLE, habit_ops.fact_habits(habit_ops.ingest_habits(whole), params.divider))
    problems = backups.select("file_id", "error").unionByName(exports.select("file_id", "error")).where("error IS NOT NULL")
    run.write(UNDECODED_TABLE, chosen.join(problems, "file_id").select("owner_id", "source", "file_id", F.col("error").alias("reason")))
    store.publish(run)

    mart = store.current()
    facts = [mart.read(name).select("owner_id", F.lit(source).alias("source"), "date")
             for source, name in ((HABITS_SOURCE, FACT_HABITS_TABLE), (USAGE_SOURCE, FACT_USAGE_TABLE))]
    volumes = facts[0].unionByName(facts[1]).groupBy("owner_id", "source").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    ids = arrived.select("file_id").distinct().withColumn("arrived", F.lit(True))
    return mart.read("chosen_files").join(ids, "file_id", "left").join(volumes, ["owner_id", "source"], "left").select(
        "owner_id", "source", "file_id", F.coalesce("arrived", F.lit(False)).alias("arrived"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "first_date", "last_date")
