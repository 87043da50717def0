"""DuckDB reference SQL for the usage steps (see ``usage.py``)."""

from habitmart.sources.snapshots_sql import (
    CANDIDATES_CTE,
    DEVICE,
    SHEET0_CELLS_CTE,
    SHEET0_HEADERS_CTE,
    TOTAL,
    day_cell_sql,
    iso_date_sql,
    iso_text_sql,
    january_fallback_sql,
    minutes_sql,
    tokens_sql,
)

_CHOSEN_EXPORT = "file_id IN (SELECT file_id FROM chosen WHERE source = 'usage')"

SCAN_USAGE_EXPORTS_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_CELLS_CTE}
SELECT owner_id, file_id, row_no, position, header, cell FROM cells0 WHERE {_CHOSEN_EXPORT}
"""

NORMALIZE_HEADERS_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_HEADERS_CTE}
SELECT file_id, position, header,
       CASE WHEN position = 1 THEN 'aplikacja' WHEN header = {DEVICE} THEN 'urządzenie' ELSE header END
         AS column_name
FROM headers0 WHERE {_CHOSEN_EXPORT}
"""

DROP_TOTAL_COLUMN_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_CELLS_CTE}
SELECT owner_id, file_id, row_no, position, header, cell FROM cells0
WHERE {_CHOSEN_EXPORT} AND header IS DISTINCT FROM {TOTAL}
"""

def usage_ctes(export_filter: str = _CHOSEN_EXPORT) -> str:
    """Unpivoted cells, parsed dates and minutes of the exports that pass ``export_filter``."""
    return f"""
unpivoted AS (
    SELECT e.owner_id, e.file_id, e.row_no, CAST(u.position AS BIGINT) AS position,
           e.cells[1].cell AS aplikacja,
           list_filter(e.cells, lambda x: x.header = {DEVICE})[1].cell AS urzadzenie,
           u.c.header AS raw_date, u.c.cell AS duration_raw
    FROM export_rows e, unnest(e.cells) WITH ORDINALITY AS u(c, position)
    WHERE e.sheet_no = 0 AND {export_filter.replace('file_id', 'e.file_id', 1)}
      AND len(list_filter(e.cells, lambda x: x.header = {DEVICE})) > 0
      AND {day_cell_sql('u.position', 'u.c.header')}
),
usage_tok AS (
    SELECT *, {tokens_sql('raw_date')} AS tok, {minutes_sql('duration_raw')} AS usage_minutes FROM unpivoted
),
usage_iso AS (
    SELECT *, {iso_text_sql('raw_date', 'tok')} AS iso_text, {january_fallback_sql('tok')} AS jan FROM usage_tok
),
usage_cells AS (
    SELECT *, {iso_date_sql('iso_text')} AS date FROM usage_iso
),
raw_usage AS (
    SELECT owner_id, date, aplikacja, urzadzenie, usage_minutes FROM usage_cells WHERE usage_minutes > 0
)"""


USAGE_CTES = usage_ctes()

UNPIVOT_CTE = f"{CANDIDATES_CTE},\n{USAGE_CTES}"

UNPIVOT_USAGE_SQL = f"""
WITH {UNPIVOT_CTE}
SELECT owner_id, file_id, row_no, position, aplikacja, urzadzenie, raw_date, duration_raw FROM unpivoted
"""

INGEST_USAGE_SQL = f"WITH {UNPIVOT_CTE}\nSELECT * FROM raw_usage"

# The usage extract after a CSV round trip: only empty strings come back as NULL.
STAGED_CSV_ROUNDTRIP_SQL = f"""
WITH {UNPIVOT_CTE}
SELECT owner_id, date, nullif(aplikacja, '') AS aplikacja, nullif(urzadzenie, '') AS urzadzenie, usage_minutes
FROM raw_usage
"""

NORMALIZE_DURATIONS_SQL = f"""
WITH {SHEET0_CELLS_CTE}
SELECT file_id, row_no, position, cell, {minutes_sql('cell')} AS minutes
FROM cells0 WHERE {day_cell_sql('position', 'header')}
"""

NORMALIZE_POLISH_DATES_SQL = f"""
WITH {SHEET0_HEADERS_CTE}
SELECT file_id, position, header, iso_text, date
FROM headers0 WHERE {day_cell_sql('position', 'header')}
"""

USAGE_REDUCTION_STATS_SQL = f"""
WITH {UNPIVOT_CTE}
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE usage_minutes > 0) AS rows_after,
       CASE WHEN count(*) > 0 THEN 1 - (count(*) FILTER (WHERE usage_minutes > 0)) / count(*) END
         AS reduction_ratio,
       count(*) FILTER (WHERE usage_minutes > 0 AND date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE usage_minutes > 0 AND jan)
         AS january_fallback_rows
FROM usage_cells
"""
