"""Staged extracts: the raw habit history and raw usage written between ingest and mart.

CSV staging mirrors a plain-text hand-off: UTF-8 with a header, quotes doubled inside
quoted fields, white space kept, and read back with the declared schema (never inferred).
Only an empty string changes: it comes back NULL.  Parquet staging is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitmart.schemas import RAW_HABITS_SCHEMA, RAW_USAGE_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(frame: DataFrame, path: str) -> None:
    frame.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def stage(frame: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt == "csv":
        write_csv(frame, path)
    elif fmt == "parquet":
        frame.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown staging format {fmt!r}")


def read_staged(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    schema = RAW_USAGE_SCHEMA if kind == "usage" else RAW_HABITS_SCHEMA
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
