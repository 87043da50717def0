"""Ingest jobs: newest snapshots to staged extracts, with the counts they report.

``ingest_habits`` and ``ingest_usage`` write the staged extract (Parquet by default, CSV
as a plain-text hand-off) and return it read back, which also cuts the lineage between the
ingest and the mart build.  Counts are collected with observations on the write itself, so
reporting costs no second pass over the data; they are written to ``<staged path>_report``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from habitmart.operators import habits as habit_ops
from habitmart.operators import usage as usage_ops
from habitmart.plans.staging import read_staged, stage
from habitmart.sources.snapshots import SnapshotTables


@dataclass
class IngestResult:
    extract: DataFrame
    counts: dict


def _reported(spark: SparkSession, counts: dict, staged_path: str) -> dict:
    """``counts``, also written beside the extract as a table (measure, row_count)."""
    rows = spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "measure string, row_count bigint")
    rows.coalesce(1).write.parquet(f"{staged_path}_report")
    return counts


def ingest_habits(spark: SparkSession, tables: SnapshotTables, staged_path: str,
                  fmt: str = "parquet") -> IngestResult:
    """Newest backup per owner -> active habits joined to repetitions -> staged extract."""
    obs = Observation("habit_extract")
    extract = habit_ops.ingest_habits(tables).observe(
        obs,
        F.count(F.lit(1)).alias("extracted_rows"),
    )
    stage(extract, staged_path, fmt)
    return IngestResult(read_staged(spark, staged_path, "habits", fmt), _reported(spark, dict(obs.get), staged_path))


def ingest_usage(spark: SparkSession, tables: SnapshotTables, staged_path: str,
                 fmt: str = "parquet") -> IngestResult:
    """Newest export per owner -> unpivot -> positive minutes -> staged extract.

    Reports rows before and after the positive filter from one pass over the cells.
    """
    before = Observation("usage_before")
    after = Observation("usage_after")
    cells = usage_ops.with_minutes(usage_ops.unpivot_usage(usage_ops.chosen_first_sheet(tables)))
    cells = cells.observe(before, F.count(F.lit(1)).alias("rows_before"))
    kept = usage_ops.positive_usage(cells).observe(after, F.count(F.lit(1)).alias("rows_after"))
    stage(kept, staged_path, fmt)
    counts = _reported(spark, {**before.get, **after.get}, staged_path)
    return IngestResult(read_staged(spark, staged_path, "usage", fmt), counts)
