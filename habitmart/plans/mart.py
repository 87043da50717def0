"""The star schema: ``fact_stayfree``, ``fact_habits`` and ``dim_calendar``.

``build_mart`` writes the three tables as one run of a :class:`MartStore` and publishes them
at once, which also removes the obsolete ``master_table``.  If the job stops midway, readers
still see the previous complete mart; running it again publishes the same tables an
uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.operators.habits import DEFAULT_DIVIDER, check_divider, fact_habits
from habitmart.operators.usage import fact_usage
from habitmart.plans.calendar import DEFAULT_END, DEFAULT_START, dim_calendar
from habitmart.plans.store import MartStore
from habitmart.schemas import AUDIT_SCHEMA

FACT_USAGE_TABLE = "fact_stayfree"
FACT_HABITS_TABLE = "fact_habits"
CALENDAR_TABLE = "dim_calendar"
LEGACY_TABLE = "master_table"
MART_TABLES = (FACT_USAGE_TABLE, FACT_HABITS_TABLE, CALENDAR_TABLE)


@dataclass(frozen=True)
class MartParams:
    """Parameters of the mart: value divider and calendar bounds (end exclusive)."""

    divider: float = DEFAULT_DIVIDER
    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END

    def __post_init__(self):
        check_divider(self.divider)


class StopRequested(RuntimeError):
    """Raised by ``build_mart`` when asked to stop after some tables (used to rehearse restarts)."""


def mart_frames(spark: SparkSession, raw_usage: DataFrame, raw_habits: DataFrame,
                params: MartParams = MartParams()) -> dict[str, DataFrame]:
    """The three mart tables as lazy DataFrames, in build order."""
    return {
        FACT_USAGE_TABLE: fact_usage(raw_usage),
        FACT_HABITS_TABLE: fact_habits(raw_habits, params.divider),
        CALENDAR_TABLE: dim_calendar(spark, params.start, params.end),
    }


#: The published row-count audit.
AUDIT_TABLE = "row_count_audit"


def audit_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The row-count audit: one row per mart table (three rows, built on the driver)."""
    return spark.createDataFrame([(name, int(counts[name])) for name in MART_TABLES], AUDIT_SCHEMA)


def build_mart(spark: SparkSession, raw_usage: DataFrame, raw_habits: DataFrame, store: MartStore,
               params: MartParams = MartParams(), stop_after: int | None = None,
               extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write, clean up, publish; return the audit ``(table_name, row_count)``, itself published.

    ``extra`` tables (such as the quarantine list) are published together with the mart,
    outside the audit.  ``stop_after`` stops the job after
    that many mart tables are written, before publishing.
    """
    check_divider(params.divider)
    run = store.new_run()
    counts: dict[str, int] = {}
    for i, (name, frame) in enumerate(mart_frames(spark, raw_usage, raw_habits, params).items()):
        if stop_after is not None and i >= stop_after:
            raise StopRequested(f"stopped after {i} of {len(MART_TABLES)} tables")
        counts[name] = run.write(name, frame)
    for name, frame in (extra or {}).items():
        run.write(name, frame)
    audit = audit_frame(spark, counts)
    run.write(AUDIT_TABLE, audit)
    store.publish(run, drop=(LEGACY_TABLE,))
    return audit


def mart_row_counts(fact_usage_rows: DataFrame, fact_habit_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Row counts of the three mart tables as a distributed aggregate, no threshold."""
    def count_of(frame: DataFrame, name: str) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return count_of(fact_usage_rows, FACT_USAGE_TABLE).unionByName(
        count_of(fact_habit_rows, FACT_HABITS_TABLE)
    ).unionByName(count_of(calendar, CALENDAR_TABLE))
