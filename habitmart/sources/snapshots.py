"""Snapshot listings and their decoded content.

Every owner keeps a folder of habit-tracker backups (``source = 'habits'``) and a folder
of screen-time exports (``source = 'usage'``).  The listing (``snapshot_files``) holds one
row per file; ``backup_habits``, ``backup_repetitions`` and ``export_rows`` hold the
decoded content of every readable file.  Only each owner's newest candidate feeds the mart.

Choosing the newest file is a grouped ``max`` over ``(modification_time, path)`` structs:
a hash aggregate with map-side partial aggregation, so an owner with thousands of daily
backups never forms a large sort group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_TABLES = ("snapshot_files", "backup_habits", "backup_repetitions", "export_rows")

HABITS_SOURCE = "habits"
USAGE_SOURCE = "usage"


@dataclass(frozen=True)
class SnapshotTables:
    """The listing and the decoded content of all snapshot files."""

    snapshot_files: DataFrame
    backup_habits: DataFrame
    backup_repetitions: DataFrame
    export_rows: DataFrame

    def restrict_files(self, files: DataFrame) -> "SnapshotTables":
        """The same tables seen through a subset of the listing (e.g. an earlier state).

        The files are one number each, so they go to the content, which stays in place.
        """
        ids = F.broadcast(files.select("file_id"))
        return SnapshotTables(
            snapshot_files=files,
            backup_habits=self.backup_habits.join(ids, "file_id", "left_semi"),
            backup_repetitions=self.backup_repetitions.join(ids, "file_id", "left_semi"),
            export_rows=self.export_rows.join(ids, "file_id", "left_semi"),
        )

    def without_owners(self, owners: DataFrame) -> "SnapshotTables":
        """The same tables as if ``owners`` had never taken part; the content stays in place."""
        return SnapshotTables(*(t.join(F.broadcast(owners.select("owner_id")), "owner_id", "left_anti") for t in (
            self.snapshot_files, self.backup_habits, self.backup_repetitions, self.export_rows,
        )))

    def only_files(self, files: DataFrame) -> "SnapshotTables":
        """The same tables with only the files named in ``files``, for jobs on a few of them.

        Content is appended as files arrive, so the range of their ids is passed on to the
        scans, which skip what lies outside it.
        """
        low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
        near = F.col("file_id").between(low, high)
        return SnapshotTables(*(t.where(near) for t in (
            self.snapshot_files, self.backup_habits, self.backup_repetitions, self.export_rows,
        ))).restrict_files(self.snapshot_files.where(near).join(files.select("file_id"), "file_id", "left_semi"))


def read_snapshot_tables(spark: SparkSession, base_dir: str) -> SnapshotTables:
    """Read the four snapshot tables stored as ``<base_dir>/<name>.parquet``."""
    base = base_dir.rstrip("/")
    frames = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in SNAPSHOT_TABLES}
    return SnapshotTables(**frames)


def _plain_name(rel_path: Column) -> Column:
    """A file directly in the source folder, not hidden (``.``) or a resource fork/metadata (``_``)."""
    return ~rel_path.contains("/") & ~rel_path.startswith("_") & ~rel_path.startswith(".")


CANDIDATE_COLUMNS = ["owner_id", "file_id", "path", "modification_time", "length"]


def discover_backups(snapshot_files: DataFrame) -> DataFrame:
    """Candidate habit backups: ``*.db`` (case-sensitive) directly in the folder, non-empty."""
    rel = F.col("rel_path")
    return snapshot_files.where(
        (F.col("source") == HABITS_SOURCE) & _plain_name(rel) & rel.endswith(".db")
        & (F.col("length") > 0)
    ).select(*CANDIDATE_COLUMNS)


def discover_exports(snapshot_files: DataFrame) -> DataFrame:
    """Candidate usage exports: ``StayFree Export*`` with any extension, non-empty."""
    rel = F.col("rel_path")
    return snapshot_files.where(
        (F.col("source") == USAGE_SOURCE) & _plain_name(rel) & rel.startswith("StayFree Export")
        & (F.col("length") > 0)
    ).select(*CANDIDATE_COLUMNS)


def candidate_snapshots(snapshot_files: DataFrame) -> DataFrame:
    """Both kinds of candidate, with their ``source``."""
    return discover_backups(snapshot_files).withColumn("source", F.lit(HABITS_SOURCE)).unionByName(
        discover_exports(snapshot_files).withColumn("source", F.lit(USAGE_SOURCE))
    )


def newest_first_key() -> Column:
    """Order of candidates: greatest ``modification_time``, ties to the greatest path (bytes)."""
    return F.struct("modification_time", "path", "file_id")


def latest_snapshot(candidates: DataFrame, keys: tuple[str, ...] = ("owner_id", "source")) -> DataFrame:
    """Each owner's chosen file per source: newest by mtime, then greatest path.

    A chosen file without decoded content stays chosen; no older file replaces it.
    """
    best = candidates.groupBy(*keys).agg(F.max(newest_first_key()).alias("best"))
    return best.select(
        *keys,
        F.col("best.file_id").alias("file_id"),
        F.col("best.path").alias("path"),
        F.col("best.modification_time").alias("modification_time"),
    )


def chosen_files(snapshot_files: DataFrame, source: str) -> DataFrame:
    """``(owner_id, file_id)`` of each owner's chosen file of one source."""
    cands = discover_backups(snapshot_files) if source == HABITS_SOURCE else discover_exports(snapshot_files)
    best = cands.groupBy("owner_id").agg(F.max(newest_first_key()).alias("best"))
    return best.select("owner_id", F.col("best.file_id").alias("file_id"))


def of_chosen_files(content: DataFrame, snapshot_files: DataFrame, source: str) -> DataFrame:
    """Rows of a content table that belong to an owner's chosen file of one source.

    The chosen files are one number for each owner, so they go to the content, which stays in place.
    """
    return content.join(F.broadcast(chosen_files(snapshot_files, source).select("file_id")), "file_id", "left_semi")
