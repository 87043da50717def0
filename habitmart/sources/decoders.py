"""Decode raw snapshot files on the executors into the content tables.

Files are read with Spark's ``binaryFile`` source (path, mtime, length, bytes) and decoded
in ``mapInArrow``: each task opens its own files, so thousands of backups decode in
parallel and no file passes through the driver.

* Habit-tracker backups are SQLite databases.  Each file is opened in memory with the
  standard library (``sqlite3`` ``deserialize``); a file saved in WAL mode is switched to the
  rollback journal in the in-memory copy so it opens.  SQLite types are per value, so every
  value is coerced to the declared column type (NULL when it does not fit).
* Screen-time exports saved as CSV are split into sheet rows of ``(header, cell)`` pairs,
  blank cells NULL, exactly like decoded spreadsheets.  Legacy ``.xls`` / ``.xlsx`` decoding
  needs a spreadsheet library and is not provided here.

A file that cannot be decoded yields no content rows; the quarantine report lists it.
"""

from __future__ import annotations

import csv
import io
import re
import sqlite3
import sys
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HABIT_COLUMNS = [
    ("id", "bigint"), ("name", "string"), ("type", "bigint"), ("unit", "string"),
    ("archived", "bigint"), ("position", "bigint"), ("freq_num", "bigint"), ("freq_den", "bigint"),
    ("target_value", "double"), ("description", "string"), ("uuid", "string"),
]
REPETITION_COLUMNS = [("habit", "bigint"), ("timestamp", "bigint"), ("value", "bigint")]

_ARROW = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
_OWNER_DIR = re.compile(r"owner_id=(\d+)")


def _struct(columns) -> pa.StructType:
    return pa.struct([(name, _ARROW[kind]) for name, kind in columns])


BACKUP_ARROW_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("owner_id", pa.int64()),
    ("habits", pa.list_(_struct(HABIT_COLUMNS))),
    ("repetitions", pa.list_(_struct(REPETITION_COLUMNS))),
    ("error", pa.string()),
])
BACKUP_SPARK_SCHEMA = (
    "file_id bigint, owner_id bigint, "
    f"habits array<struct<{', '.join(f'{n}: {k}' for n, k in HABIT_COLUMNS)}>>, "
    f"repetitions array<struct<{', '.join(f'{n}: {k}' for n, k in REPETITION_COLUMNS)}>>, "
    "error string"
)
EXPORT_SPARK_SCHEMA = (
    "file_id bigint, owner_id bigint, sheet_no bigint, row_no bigint, "
    "cells array<struct<header: string, cell: string>>"
)


def read_snapshot_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Listing and bytes of the files under ``path`` (a folder or glob) for one source.

    ``owner_id`` comes from an ``owner_id=<n>`` folder in the path; ``file_id`` is a stable
    64-bit hash of the path.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file_path = F.col("path")
    return raw.select(
        F.xxhash64(file_path).alias("file_id"),
        F.regexp_extract(file_path, _OWNER_DIR.pattern, 1).try_cast("bigint").alias("owner_id"),
        F.lit(source).alias("source"),
        file_path.alias("path"),
        F.regexp_extract(file_path, "([^/]+)$", 1).alias("rel_path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


# -- SQLite backups -------------------------------------------------------------------------
def _coerce(value, kind: str):
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else (
            value.decode("utf-8", "replace") if isinstance(value, bytes) else str(value))
    if kind == "double":
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, float):
        return int(value) if value.is_integer() else None
    if isinstance(value, str):
        try:
            return int(value.strip())
        except ValueError:
            return None
    return None


def _read_table(con: sqlite3.Connection, table: str, columns) -> list[dict]:
    present = {row[1].lower(): row[1] for row in con.execute(f"PRAGMA table_info({table})")}
    if not present:
        raise ValueError(f"no table {table}")
    select = ", ".join(f'"{present[n]}"' if n in present else "NULL" for n, _ in columns)
    out = []
    for values in con.execute(f"SELECT {select} FROM {table}"):
        out.append({n: _coerce(v, k) for (n, k), v in zip(columns, values)})
    return out


def decode_sqlite(content: bytes) -> tuple[list[dict], list[dict]]:
    """``habits`` and ``repetitions`` rows of one SQLite database held in memory."""
    if not content:
        raise ValueError("no content")
    data = bytearray(content)
    if data[:16] != b"SQLite format 3\x00" or len(data) < 100:
        raise ValueError("no SQLite database")
    page_bytes, pages = int.from_bytes(data[16:18], "big"), int.from_bytes(data[28:32], "big")
    if data[24:28] == data[92:96] and pages * (65536 if page_bytes == 1 else page_bytes) > len(data):
        raise ValueError("cut short")
    if (data[18], data[19]) == (2, 2):
        data[18], data[19] = 1, 1           # WAL file: open the main file in rollback mode
    con = sqlite3.connect(":memory:")
    try:
        con.deserialize(bytes(data))
        return _read_table(con, "habits", HABIT_COLUMNS), _read_table(con, "repetitions", REPETITION_COLUMNS)
    finally:
        con.close()


def _decode_backup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Each file is passed on by itself, so only one is held decoded.
    for batch in batches:
        for row in range(len(batch)):
            file_id, owner_id, content = (column[row].as_py() for column in batch.columns)
            try:
                habits, reps = decode_sqlite(content or b"")
                error = None
            except (sqlite3.Error, ValueError, OverflowError) as exc:
                habits, reps, error = [], [], f"{type(exc).__name__}: {exc}"
            yield pa.RecordBatch.from_pydict(
                {"file_id": [file_id], "owner_id": [owner_id], "habits": [habits], "repetitions": [reps], "error": [error]},
                schema=BACKUP_ARROW_SCHEMA)


def decode_backups(files: DataFrame) -> DataFrame:
    """One row per backup file: decoded ``habits`` and ``repetitions`` arrays, or an error."""
    return files.select("file_id", "owner_id", "content").mapInArrow(_decode_backup_batches, BACKUP_SPARK_SCHEMA)


def backup_habits(decoded: DataFrame) -> DataFrame:
    """The ``backup_habits`` table from :func:`decode_backups` output."""
    return decoded.select("file_id", "owner_id", F.explode("habits").alias("h")).select(
        "file_id", "owner_id", *[F.col(f"h.{n}").alias(n) for n, _ in HABIT_COLUMNS])


def backup_repetitions(decoded: DataFrame) -> DataFrame:
    """The ``backup_repetitions`` table from :func:`decode_backups` output."""
    return decoded.select("file_id", "owner_id", F.explode("repetitions").alias("r")).select(
        "file_id", "owner_id", *[F.col(f"r.{n}").alias(n) for n, _ in REPETITION_COLUMNS])


# -- CSV exports -----------------------------------------------------------------------------
_SHEET = pa.list_(pa.list_(pa.struct([("header", pa.string()), ("cell", pa.string())])))
EXPORT_ARROW_SCHEMA = pa.schema([("file_id", pa.int64()), ("owner_id", pa.int64()), ("sheet", _SHEET), ("error", pa.string())])
EXPORT_SPARK_SCHEMA = "file_id bigint, owner_id bigint, sheet array<array<struct<header: string, cell: string>>>, error string"


def _csv_lines(text: str) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    try:
        return list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error as problem:
        if "unexpected end" in str(problem):  # the file stops inside a quoted cell
            raise
        return list(csv.reader(io.StringIO(text, newline="")))


def decode_csv_sheet(content: bytes) -> list[list[dict]]:
    """Data rows of a CSV export as lists of ``{header, cell}``; blank header or cell -> NULL.

    Empty lines are skipped; cells missing at the end of a line are NULL.
    """
    if not content:
        raise ValueError("no content")
    lines = [line for line in _csv_lines(content.decode("utf-8-sig")) if line]
    headers = [h or None for h in lines[0]] if lines else []
    return [[{"header": h, "cell": c or None} for h, c in zip_longest(headers, line[: len(headers)])] for line in lines[1:]]


def _decode_export_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            file_id, owner_id, content = (column[row].as_py() for column in batch.columns)
            try:
                sheet, error = decode_csv_sheet(content), None
            except (ValueError, csv.Error) as problem:
                sheet, error = [], f"{type(problem).__name__}: {problem}"
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in zip((file_id, owner_id, sheet, error), EXPORT_ARROW_SCHEMA)],
                schema=EXPORT_ARROW_SCHEMA)


def decode_exports(files: DataFrame) -> DataFrame:
    """One row per CSV file: its decoded sheet, or an error."""
    return files.select("file_id", "owner_id", "content").mapInArrow(_decode_export_batches, EXPORT_SPARK_SCHEMA)


def export_rows(decoded: DataFrame) -> DataFrame:
    """The ``export_rows`` table from :func:`decode_exports` output (sheet 0, 1-based row numbers)."""
    return decoded.select("file_id", "owner_id", F.posexplode("sheet").alias("at", "cells")).select(
        "file_id", "owner_id", F.lit(0).cast("long").alias("sheet_no"), (F.col("at") + 1).cast("long").alias("row_no"), "cells")


def decode_csv_exports(files: DataFrame) -> DataFrame:
    """The ``export_rows`` table of the files that are named as CSV."""
    return export_rows(decode_exports(files.where(F.lower(F.col("path")).endswith(".csv"))))
