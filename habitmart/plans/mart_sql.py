"""DuckDB reference SQL for the mart tables and their audit (see ``mart.py``)."""

from habitmart.operators.habits_sql import HABIT_CTES
from habitmart.operators.usage_sql import UNPIVOT_CTE, USAGE_CTES, usage_ctes
from habitmart.sources.snapshots_sql import CANDIDATES_CTE

DATE_SERIES_SQL = """
SELECT CAST(d AS DATE) AS datum
FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
"""

CALENDAR_CTE = """
calendar AS (
    SELECT CAST(d AS DATE) AS date, year(d) AS rok, quarter(d) AS kwartal, month(d) AS miesiac,
           monthname(d) AS nazwa_miesiaca, day(d) AS dzien, dayofweek(d) AS dzien_tygodnia_num,
           ['Niedziela', 'Poniedziałek', 'Wtorek', 'Środa', 'Czwartek', 'Piątek', 'Sobota'][dayofweek(d) + 1]
             AS dzien_tygodnia
    FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
)"""

DIM_CALENDAR_SQL = f"WITH {CALENDAR_CTE}\nSELECT * FROM calendar"

# Both facts and the calendar, for queries that read the mart.
MART_CTE = f"""
{CANDIDATES_CTE},
{USAGE_CTES},
{HABIT_CTES},
fact_usage AS (SELECT * FROM raw_usage),
{CALENDAR_CTE}"""

FACT_USAGE_SQL = f"WITH {UNPIVOT_CTE}\nSELECT * FROM raw_usage"

_AUDIT = """
SELECT 'fact_stayfree' AS table_name, (SELECT count(*) FROM fact_usage) AS row_count
UNION ALL SELECT 'fact_habits', (SELECT count(*) FROM fact_habits)
UNION ALL SELECT 'dim_calendar', (SELECT count(*) FROM calendar)
"""

BUILD_MART_SQL = f"WITH {MART_CTE}\n{_AUDIT}"
MART_ROW_COUNTS_SQL = BUILD_MART_SQL

# One choice of files per month, each from scratch.
MART_AUDIT_HISTORY_SQL = f"""
WITH {CANDIDATES_CTE},
{usage_ctes('TRUE')},
builds AS (
    SELECT unnest(generate_series(date_trunc('month', min(modification_time)) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(modification_time)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS b FROM candidates
),
used AS (
    SELECT b, owner_id, source, arg_max(file_id, (modification_time, path)) AS file_id
    FROM builds JOIN candidates ON modification_time < b GROUP BY b, owner_id, source
),
file_rows AS (
    SELECT file_id, 'fact_stayfree' AS table_name, count(*) AS n FROM usage_cells WHERE usage_minutes > 0 GROUP BY file_id
    UNION ALL
    SELECT r.file_id, 'fact_habits', count(*) FROM backup_repetitions r
    JOIN backup_habits h ON r.file_id = h.file_id AND r.habit = h.id AND h.archived = 0 GROUP BY r.file_id
),
counts AS (SELECT b, table_name, sum(n) AS n, count(*) AS owners FROM used JOIN file_rows USING (file_id) GROUP BY b, table_name),
audit AS (
    SELECT CAST(b AS DATE) AS build_date, table_name, coalesce(n, 0)::BIGINT AS row_count, coalesce(owners, 0) AS n_owners
    FROM builds CROSS JOIN (VALUES ('fact_stayfree'), ('fact_habits')) t(table_name) LEFT JOIN counts USING (b, table_name)
)
SELECT *, row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY build_date) AS change FROM audit
"""
