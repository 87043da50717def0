"""The calendar dimension and the half-open date series behind it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.functions.calendar import calendar_columns

DEFAULT_START = dt.date(2018, 1, 1)
DEFAULT_END = dt.date(2027, 1, 1)


def date_series(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day ``start <= datum < end``; equal or reversed bounds give no rows."""
    n_days = max(0, (end - start).days)
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("datum")
    )


def dim_calendar(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Calendar attributes of every day of the series; Polish weekday names."""
    d = F.col("datum")
    return date_series(spark, start, end).select(d.alias("date"), *calendar_columns(d))
