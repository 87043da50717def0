"""One job from snapshot tables to the published mart.

Steps, in order: choose each owner's newest snapshots, stage the habit and usage extracts
(Parquet, or CSV as a plain-text hand-off), write the three mart tables and the quarantine
list of chosen files that cannot feed the mart, and publish them together with the
row-count audit.  A failure in any step publishes nothing, so readers keep the previous
complete mart; running the job again publishes what an uninterrupted run would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from habitmart.operators.quality import quarantine_unreadable_snapshots
from habitmart.plans import ingest
from habitmart.plans.mart import MartParams, build_mart
from habitmart.plans.store import MartStore
from habitmart.sources.snapshots import SnapshotTables

QUARANTINE_TABLE = "quarantine"


def snapshots_to_mart(spark: SparkSession, tables: SnapshotTables, root: str,
                      params: MartParams = MartParams(), staging_format: str = "parquet",
                      stop_after: int | None = None) -> DataFrame:
    """Ingest both sources, build and publish the mart under ``root``; return the audit.

    Staged extracts go to a fresh folder per attempt under ``root/staged``; the mart lives in
    ``root/mart`` (a :class:`MartStore`).  ``stop_after`` stops the build after that many
    mart tables, before publishing (for restart drills).
    """
    attempt = uuid.uuid4().hex[:12]
    staged = f"{root.rstrip('/')}/staged/{attempt}"
    habits = ingest.ingest_habits(spark, tables, f"{staged}/raw_habits", staging_format)
    usage = ingest.ingest_usage(spark, tables, f"{staged}/raw_usage", staging_format)
    store = MartStore(spark, f"{root.rstrip('/')}/mart")
    return build_mart(
        spark, usage.extract, habits.extract, store, params, stop_after,
        extra={QUARANTINE_TABLE: quarantine_unreadable_snapshots(tables)},
    )


def mart_store(spark: SparkSession, root: str) -> MartStore:
    """The mart written by :func:`snapshots_to_mart` under ``root``."""
    return MartStore(spark, f"{root.rstrip('/')}/mart")
