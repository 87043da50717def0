"""DuckDB reference SQL for the data-quality reports (see ``quality.py``)."""

from habitmart.plans.mart_sql import MART_CTE
from habitmart.sources.snapshots_sql import (
    CANDIDATES_CTE,
    DEVICE,
    SHEET0_HEADERS_CTE,
    TOTAL,
    day_cell_sql,
    epoch_date_sql,
    seconds_sql,
)

_DAY_LAMBDA = f"lambda x, i: {day_cell_sql('i', 'x.header')}"

_LAYOUT_CTE = f"""
per_row AS (
    SELECT file_id, owner_id, sheet_no, row_no,
           sheet_no = 0 AND len(list_filter(cells, lambda x: x.header = {DEVICE})) > 0 AS dev,
           sheet_no = 0 AND len(list_filter(cells, lambda x: x.header = {TOTAL})) > 0 AS tot,
           CAST(len(list_filter(cells, {_DAY_LAMBDA})) AS BIGINT) AS n_day
    FROM export_rows
),
layout AS (
    SELECT file_id, any_value(owner_id) AS owner_id,
           coalesce(bool_or(dev), false) AS has_device, coalesce(bool_or(tot), false) AS has_total,
           coalesce(arg_min(n_day, row_no) FILTER (WHERE sheet_no = 0), 0) AS n_day_columns,
           coalesce(bool_or(sheet_no = 0 AND n_day > 0), false) AS has_day,
           count(*) FILTER (WHERE sheet_no = 0) AS n_rows,
           count(DISTINCT sheet_no) AS n_sheets
    FROM per_row GROUP BY file_id
)"""

VALIDATE_EXPORTS_SQL = f"""
WITH {_LAYOUT_CTE}
SELECT file_id, owner_id, has_device, has_total, n_day_columns, n_rows, n_sheets FROM layout
"""

QUARANTINE_UNREADABLE_SNAPSHOTS_SQL = f"""
WITH {CANDIDATES_CTE}, {_LAYOUT_CTE},
flagged AS (
    SELECT c.owner_id, c.source, c.file_id, c.path,
      CASE
        WHEN c.source = 'habits' AND c.file_id NOT IN (SELECT file_id FROM backup_habits) THEN 'no_content'
        WHEN c.source = 'usage' AND l.file_id IS NULL THEN 'no_content'
        WHEN c.source = 'usage' AND NOT l.has_device THEN 'no_device_column'
        WHEN c.source = 'usage' AND NOT l.has_day THEN 'no_day_columns'
      END AS reason
    FROM chosen c LEFT JOIN layout l ON c.file_id = l.file_id
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

ORPHAN_REPETITIONS_SQL = """
SELECT r.file_id, any_value(r.owner_id) AS owner_id, r.habit, count(*) AS n_rows,
       min(r."timestamp") AS first_timestamp, max(r."timestamp") AS last_timestamp
FROM backup_repetitions r
WHERE r.habit IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM backup_habits h WHERE h.file_id = r.file_id AND h.id = r.habit)
GROUP BY r.file_id, r.habit
"""

BACKUP_QUALITY_REPORT_SQL = f"""
WITH hs AS (
    SELECT file_id, any_value(owner_id) AS owner_id, count(*) AS n_habits,
           count(*) FILTER (WHERE type IS NULL OR type NOT IN (0, 1)) AS n_bad_type,
           count(*) FILTER (WHERE archived IS NULL) AS n_null_archived,
           count(*) FILTER (WHERE archived = 1) AS n_archived
    FROM backup_habits GROUP BY file_id
),
rs AS (
    SELECT r.file_id, any_value(r.owner_id) AS owner_id, count(*) AS n_repetitions,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM backup_habits h WHERE h.file_id = r.file_id AND h.id = r.habit)) AS n_orphans,
           count(*) FILTER (WHERE r."timestamp" IS NULL) AS n_null_timestamp,
           count(*) FILTER (WHERE {epoch_date_sql('r."timestamp"')} < DATE '2018-01-01'
                               OR {epoch_date_sql('r."timestamp"')} >= DATE '2027-01-01') AS n_outside_calendar
    FROM backup_repetitions r GROUP BY r.file_id
),
ds AS (
    SELECT file_id, count(*) AS n_distinct FROM (
        SELECT DISTINCT file_id, habit, "timestamp", value FROM backup_repetitions) GROUP BY file_id
)
SELECT coalesce(hs.file_id, rs.file_id) AS file_id, coalesce(hs.owner_id, rs.owner_id) AS owner_id,
       coalesce(n_habits, 0) AS n_habits, coalesce(n_bad_type, 0) AS n_bad_type,
       coalesce(n_null_archived, 0) AS n_null_archived, coalesce(n_archived, 0) AS n_archived,
       coalesce(n_repetitions, 0) AS n_repetitions, coalesce(n_orphans, 0) AS n_orphans,
       coalesce(n_null_timestamp, 0) AS n_null_timestamp,
       coalesce(n_repetitions - ds.n_distinct, 0) AS n_duplicates,
       coalesce(n_outside_calendar, 0) AS n_outside_calendar
FROM hs FULL JOIN rs ON hs.file_id = rs.file_id LEFT JOIN ds ON ds.file_id = rs.file_id
"""

DUPLICATE_SHEET_ROWS_SQL = """
SELECT file_id, min(row_no) AS first_row_no, any_value(owner_id) AS owner_id,
       any_value(cells[1].cell) AS aplikacja, count(*) AS n_copies
FROM export_rows WHERE sheet_no = 0
GROUP BY file_id, cells HAVING count(*) >= 2
"""

TOTAL_COLUMN_CHECK_SQL = f"""
WITH r AS (
    SELECT file_id, row_no,
           {seconds_sql(f"list_filter(cells, lambda x: x.header = {TOTAL})[1].cell")} AS total_seconds,
           coalesce(list_sum(list_transform(list_filter(cells, {_DAY_LAMBDA}),
                                            lambda x: {seconds_sql('x.cell')})), 0) AS day_seconds
    FROM export_rows
    WHERE sheet_no = 0 AND len(list_filter(cells, lambda x: x.header = {TOTAL})) > 0
)
SELECT file_id, row_no, total_seconds, CAST(day_seconds AS BIGINT) AS day_seconds,
       total_seconds = day_seconds AS matches
FROM r
"""

DAY_HEADER_PARSE_STATS_SQL = f"""
WITH {SHEET0_HEADERS_CTE},
days AS (SELECT * FROM headers0 WHERE {day_cell_sql('position', 'header')}),
files AS (SELECT DISTINCT file_id FROM export_rows WHERE sheet_no = 0)
SELECT f.file_id,
       count(d.file_id) AS n_headers, count(d.date) AS n_valid,
       count(*) FILTER (WHERE d.jan) AS n_january_fallback,
       count(d.file_id) - count(d.date) AS n_invalid,
       min(d.date) AS first_date, max(d.date) AS last_date
FROM files f LEFT JOIN days d ON f.file_id = d.file_id
GROUP BY f.file_id
"""

SNAPSHOT_TIME_ANOMALIES_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_HEADERS_CTE},
content AS (
    SELECT file_id, max(d) AS content_date FROM (
        SELECT file_id, {epoch_date_sql('"timestamp"')} AS d FROM backup_repetitions
        UNION ALL
        SELECT file_id, date AS d FROM headers0 WHERE {day_cell_sql('position', 'header')}
    ) WHERE d < DATE '2027-01-01' GROUP BY file_id
),
files AS (
    SELECT file_id, owner_id, source, CAST(timezone('UTC', modification_time) AS DATE) AS mtime_date
    FROM candidates
)
SELECT f.file_id, f.owner_id, f.source, f.mtime_date, c.content_date,
       CAST(c.content_date - f.mtime_date AS BIGINT) AS days_ahead
FROM files f JOIN content c ON f.file_id = c.file_id
WHERE c.content_date > f.mtime_date
"""

OUT_OF_CALENDAR_FACTS_SQL = f"""
WITH {MART_CTE},
per AS (
    SELECT 'fact_stayfree' AS table_name, owner_id,
           count(*) FILTER (WHERE date IS NULL) AS n_null_date,
           count(*) FILTER (WHERE date < DATE '2018-01-01') AS n_before,
           count(*) FILTER (WHERE date >= DATE '2027-01-01') AS n_after
    FROM fact_usage GROUP BY owner_id
    UNION ALL
    SELECT 'fact_habits', owner_id,
           count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE date < DATE '2018-01-01'),
           count(*) FILTER (WHERE date >= DATE '2027-01-01')
    FROM fact_habits GROUP BY owner_id
)
SELECT * FROM per WHERE n_null_date + n_before + n_after > 0
"""
