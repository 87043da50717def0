"""Screen-time sheets: headers, the total column, the unpivot and the usage extract.

A decoded export is stored as one row per sheet row, with ``cells`` an array of
``(header, cell)`` structs, so each file keeps its own day columns and no plan has
thousands of columns.  Reshaping is a generator (``posexplode``) on each row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmart.functions import duration_minutes, polish_header_date
from habitmart.sources.snapshots import USAGE_SOURCE, SnapshotTables, of_chosen_files

# Column headers of the usage sheet that are not days.
DEVICE_HEADER = "Urządzenie"
TOTAL_HEADER = "Zużycie łącznie"
APP_COLUMN = "aplikacja"
DEVICE_COLUMN = "urządzenie"

USAGE_COLUMNS = ["owner_id", "date", "aplikacja", "urzadzenie", "usage_minutes"]


def first_sheet(export_rows: DataFrame) -> DataFrame:
    return export_rows.where(F.col("sheet_no") == 0)


def chosen_first_sheet(tables: SnapshotTables) -> DataFrame:
    """Sheet 0 rows of each owner's chosen export."""
    return of_chosen_files(first_sheet(tables.export_rows), tables.snapshot_files, USAGE_SOURCE)


def has_header(cells: Column, header: str) -> Column:
    return F.coalesce(F.array_contains(cells["header"], header), F.lit(False))


def app_cell(cells: Column) -> Column:
    return F.get(cells, 0)["cell"]


def device_cell(cells: Column) -> Column:
    return F.get(F.filter(cells, lambda c: c["header"] == F.lit(DEVICE_HEADER)), 0)["cell"]


def is_day_cell(position: Column, header: Column) -> Column:
    """Every cell but the app (position 1), the device and the row total."""
    return (
        (position > 1)
        & ~header.eqNullSafe(F.lit(DEVICE_HEADER))
        & ~header.eqNullSafe(F.lit(TOTAL_HEADER))
    )


def explode_cells(rows: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per cell with its 1-based ``position``, ``header`` and ``cell``."""
    exploded = rows.select(*keep, F.posexplode("cells").alias("pos0", "c"))
    return exploded.select(
        *[k for k in exploded.columns if k not in ("pos0", "c")],
        (F.col("pos0") + 1).cast("bigint").alias("position"),
        F.col("c.header").alias("header"),
        F.col("c.cell").alias("cell"),
    )


def scan_usage_exports(sheet_rows: DataFrame) -> DataFrame:
    """Cells of sheet rows with their own headers."""
    return explode_cells(sheet_rows, "owner_id", "file_id", "row_no")


def of_lowest_rows(sheet_rows: DataFrame, **values: Column) -> DataFrame:
    """One row per file with its owner and the ``values`` of its lowest row.

    All rows of a sheet share headers, so this is where to look at them.  The values are computed
    before rows are grouped; the smaller they are, the less is sorted and dealt out.  The lowest
    is row 1 in nearly every sheet; its number is passed on only for sheets that begin elsewhere.
    """
    begins = sheet_rows.groupBy("file_id").agg(F.min("row_no").alias("first_row"))
    elsewhere = F.broadcast(begins.where(F.col("first_row") != 1))
    lowest = sheet_rows.join(elsewhere, "file_id", "left").where(F.col("row_no") == F.coalesce("first_row", F.lit(1)))
    small = lowest.select("file_id", "owner_id", "row_no", *(value.alias(name) for name, value in values.items()))
    return small.groupBy("file_id").agg(*(F.min_by(name, "row_no").alias(name) for name in ("owner_id", *values)))


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """The distinct headers of each sheet as sheet rows without cell texts, numbered like the lowest row that has them.

    All rows of a sheet share headers, so this is about one row per file.  Functions that look at
    the lowest rows then need not read the sheets again.
    """
    headers = sheet_rows.select("file_id", "owner_id", "row_no", F.col("cells.header").alias("headers"))
    found = headers.groupBy("file_id", "owner_id", "headers").agg(F.min("row_no").alias("row_no"))
    return found.select("file_id", "owner_id", "row_no", F.transform("headers", lambda h: F.struct(h.alias("header"))).alias("cells"))


def sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """One header row per file: the lowest row's cells."""
    return of_lowest_rows(sheet_rows, cells=F.col("cells"))


def header_columns(sheet_rows: DataFrame) -> DataFrame:
    """(file_id, owner_id, position, header): the columns of each sheet."""
    headers = of_lowest_rows(sheet_rows, headers=F.col("cells.header"))
    columns = headers.select("file_id", "owner_id", F.posexplode("headers").alias("pos0", "header"))
    return columns.select("file_id", "owner_id", (F.col("pos0") + 1).cast("bigint").alias("position"), "header")


def day_columns(sheet_rows: DataFrame) -> DataFrame:
    """(file_id, owner_id, position, date): the columns of each sheet that stand for a real day."""
    dates = F.transform(F.col("cells.header"), lambda h, i: F.when(is_day_cell(i + 1, h), polish_header_date(h)))
    columns = of_lowest_rows(sheet_rows, dates=dates).select("file_id", "owner_id", F.posexplode("dates").alias("pos0", "date"))
    return columns.where(F.col("date").isNotNull()).select(
        "file_id", "owner_id", (F.col("pos0") + 1).cast("bigint").alias("position"), "date")


def normalize_headers(sheet_rows: DataFrame) -> DataFrame:
    """Mart name of each column: app by position, device by exact header, others as is."""
    cols = header_columns(sheet_rows)
    name = (
        F.when(F.col("position") == 1, F.lit(APP_COLUMN))
        .when(F.col("header") == F.lit(DEVICE_HEADER), F.lit(DEVICE_COLUMN))
        .otherwise(F.col("header"))
    )
    return cols.select("file_id", "position", "header", name.alias("column_name"))


def drop_total_column(cells: DataFrame) -> DataFrame:
    """Exploded cells without the row-total column; rows and positions are kept."""
    return cells.where(~F.col("header").eqNullSafe(F.lit(TOTAL_HEADER)))


def unpivot_usage(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet row and day cell, blanks included (R rows x D days).

    Sheets without a device column give no rows.
    """
    cells = F.col("cells")
    with_ids = sheet_rows.where(has_header(cells, DEVICE_HEADER)).select(
        "owner_id", "file_id", "row_no",
        app_cell(cells).alias("aplikacja"),
        device_cell(cells).alias("urzadzenie"),
        "cells",
    )
    exploded = explode_cells(with_ids, "owner_id", "file_id", "row_no", "aplikacja", "urzadzenie")
    return exploded.where(is_day_cell(F.col("position"), F.col("header"))).select(
        "owner_id", "file_id", "row_no", "position", "aplikacja", "urzadzenie",
        F.col("header").alias("raw_date"), F.col("cell").alias("duration_raw"),
    )


def _computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """``frame`` with a column that comes out of a generator.

    A filter on it then isn't moved below, where the value would be computed a second time, and
    for rows that other filters drop.
    """
    return frame.select("*", F.explode(F.array(value)).alias(name))


def with_minutes(unpivoted: DataFrame) -> DataFrame:
    return _computed_once(unpivoted, "usage_minutes", duration_minutes(F.col("duration_raw")))


def usage_cells(unpivoted: DataFrame) -> DataFrame:
    """Unpivoted cells with their parsed date and minutes (before the positive filter)."""
    return with_minutes(unpivoted).withColumn("date", polish_header_date(F.col("raw_date")))


def positive_usage(cells_with_minutes: DataFrame) -> DataFrame:
    """Cells with usage; only their dates are parsed, most cells being empty."""
    kept = cells_with_minutes.where(F.col("usage_minutes") > 0)
    return _computed_once(kept, "date", polish_header_date(F.col("raw_date"))).select(*USAGE_COLUMNS)


def ingest_usage(tables: SnapshotTables) -> DataFrame:
    """Positive daily minutes per app and device from each owner's newest export."""
    cells = unpivot_usage(chosen_first_sheet(tables))
    return positive_usage(with_minutes(cells.where(F.col("duration_raw") != "0s")))  # most of a sheet is left here


def fact_usage(raw_usage: DataFrame) -> DataFrame:
    """The usage fact: exactly the raw rows, no aggregation or de-duplication."""
    return raw_usage.select(*USAGE_COLUMNS)
