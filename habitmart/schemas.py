"""Declared schemas of the extracts and mart tables (all columns nullable)."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_HABITS_SCHEMA = StructType([
    StructField("owner_id", LongType()),
    StructField("habit_name", StringType()),
    StructField("date", DateType()),
    StructField("habit_type", LongType()),
    StructField("habit_unit", StringType()),
    StructField("habit_value", DoubleType()),
])

RAW_USAGE_SCHEMA = StructType([
    StructField("owner_id", LongType()),
    StructField("date", DateType()),
    StructField("aplikacja", StringType()),
    StructField("urzadzenie", StringType()),
    StructField("usage_minutes", DoubleType()),
])

FACT_USAGE_SCHEMA = RAW_USAGE_SCHEMA

#: Usage facts and the export that decided their day.
USAGE_HISTORY_SCHEMA = StructType([*FACT_USAGE_SCHEMA.fields, StructField("file_id", LongType())])

FACT_HABITS_SCHEMA = StructType([
    StructField("owner_id", LongType()),
    StructField("date", DateType()),
    StructField("habit_name", StringType()),
    StructField("type_label", StringType()),
    StructField("habit_unit", StringType()),
    StructField("result_value", DoubleType()),
])

#: Each owner's chosen files, and whether the last refresh kept or rebuilt their rows.
MANIFEST_SCHEMA = StructType([
    StructField("owner_id", LongType()),
    StructField("source", StringType()),
    StructField("file_id", LongType()),
    StructField("action", StringType()),
    StructField("params", StringType()),
])

DIM_APP_SCHEMA = StructType([
    StructField("aplikacja", StringType()),
    StructField("app_key", StringType()),
    StructField("app_name", StringType()),
    StructField("entries", LongType()),
])

DIM_HABIT_SCHEMA = StructType([
    StructField("owner_id", LongType()),
    StructField("id", LongType()),
    StructField("version", LongType()),
    StructField("name", StringType()),
    StructField("type", LongType()),
    StructField("unit", StringType()),
    StructField("archived", LongType()),
    StructField("freq_num", LongType()),
    StructField("freq_den", LongType()),
    StructField("target_value", DoubleType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
])

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
])
