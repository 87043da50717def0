"""DuckDB reference SQL for the habit steps (see ``habits.py``)."""

from habitmart.sources.snapshots_sql import CANDIDATES_CTE, epoch_date_sql, name_key_sql

_CHOSEN_BACKUP = "file_id IN (SELECT file_id FROM chosen WHERE source = 'habits')"

SCAN_BACKUP_HABITS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, file_id, id, name, type, unit, archived FROM backup_habits WHERE {_CHOSEN_BACKUP}
"""

SCAN_BACKUP_REPETITIONS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, file_id, habit, "timestamp", value FROM backup_repetitions WHERE {_CHOSEN_BACKUP}
"""

FILTER_ACTIVE_HABITS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, file_id, id, name, type, unit FROM backup_habits
WHERE {_CHOSEN_BACKUP} AND archived = 0
"""

JOIN_HABIT_REPETITIONS_SQL = """
SELECT h.owner_id, r.file_id, r.habit, h.name, h.type, h.unit, h.archived, r."timestamp", r.value
FROM backup_repetitions r JOIN backup_habits h ON r.file_id = h.file_id AND r.habit = h.id
"""

EPOCH_MS_TO_DATE_SQL = f"""
SELECT file_id, habit, "timestamp", {epoch_date_sql('"timestamp"')} AS date FROM backup_repetitions
"""

LABEL_HABIT_TYPE_SQL = """
SELECT file_id, id, type, CASE WHEN type = 0 THEN 'Tak/Nie' ELSE 'Mierzalny' END AS type_label
FROM backup_habits
"""

SCALE_HABIT_VALUE_SQL = """
SELECT r.file_id, r.habit, r."timestamp", h.type, r.value,
       CASE WHEN h.type = 0 THEN CAST(r.value AS DOUBLE)
            WHEN h.type = 1 THEN r.value / 1000.0::DOUBLE ELSE 0.0 END AS result_value
FROM backup_repetitions r JOIN backup_habits h ON r.file_id = h.file_id AND r.habit = h.id
"""

HABIT_CTES = f"""
raw_habits AS (
    SELECT h.owner_id, h.name AS habit_name, {epoch_date_sql('r."timestamp"')} AS date,
           h.type AS habit_type, nullif(h.unit, '') AS habit_unit, CAST(r.value AS DOUBLE) AS habit_value
    FROM backup_repetitions r
    JOIN (SELECT * FROM backup_habits WHERE {_CHOSEN_BACKUP} AND archived = 0) h
      ON r.file_id = h.file_id AND r.habit = h.id
),
fact_habits AS (
    SELECT owner_id, date, habit_name,
           CASE WHEN habit_type = 0 THEN 'Tak/Nie' ELSE 'Mierzalny' END AS type_label, habit_unit,
           CASE WHEN habit_type = 0 THEN habit_value WHEN habit_type = 1 THEN habit_value / 1000.0::DOUBLE
                ELSE 0.0 END AS result_value
    FROM raw_habits
)"""

RAW_HABITS_CTE = f"{CANDIDATES_CTE},\n{HABIT_CTES}"

INGEST_HABITS_SQL = f"WITH {RAW_HABITS_CTE}\nSELECT * FROM raw_habits"

FACT_HABITS_SQL = f"WITH {RAW_HABITS_CTE}\nSELECT * FROM fact_habits"

HABIT_EXTRACT_COUNT_SQL = f"""
WITH {RAW_HABITS_CTE}
SELECT count(*) AS extracted_rows, count(DISTINCT owner_id) AS owners FROM raw_habits
"""

HABIT_GOAL_ATTAINMENT_SQL = f"""
WITH {CANDIDATES_CTE},
entries AS (
    SELECT h.*, {epoch_date_sql('r."timestamp"')} AS date,
           CASE WHEN h.type = 0 THEN CAST(r.value AS DOUBLE) WHEN h.type = 1 THEN r.value / 1000.0::DOUBLE ELSE 0.0 END AS result_value
    FROM backup_repetitions r
    JOIN (SELECT * FROM backup_habits WHERE {_CHOSEN_BACKUP} AND archived = 0) h ON r.file_id = h.file_id AND r.habit = h.id
),
logged AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS monday FROM entries WHERE date >= DATE '2018-01-01' AND date < DATE '2027-01-01'),
grid AS (
    SELECT owner_id, id, any_value(name) AS name, 7.0::DOUBLE * any_value(freq_num) / nullif(any_value(freq_den), 0) AS goal_days,
           unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS week_start
    FROM logged GROUP BY owner_id, id
),
done AS (
    SELECT owner_id, id, monday AS week_start, count(DISTINCT date) AS n FROM logged
    WHERE result_value > 0 AND (type IS DISTINCT FROM 1 OR target_value IS NULL OR result_value >= target_value) GROUP BY ALL
)
SELECT owner_id, id, name, week_start, coalesce(n, 0) AS done_days, goal_days, coalesce(n, 0) >= goal_days AS met
FROM grid LEFT JOIN done USING (owner_id, id, week_start)
"""

# At each time a habit was given up, all habits are counted that lived at least as long.
HABIT_SURVIVAL_SQL = f"""
WITH {CANDIDATES_CTE},
entries AS (
    SELECT h.file_id, h.id, {name_key_sql('h.name')} AS habit_key, h.archived, {epoch_date_sql('r."timestamp"')} AS date
    FROM backup_repetitions r JOIN backup_habits h ON r.file_id = h.file_id AND r.habit = h.id
    WHERE h.{_CHOSEN_BACKUP} AND h.archived IN (0, 1) AND h.name IS NOT NULL AND h.type IN (0, 1) AND r.value > 0
),
lives AS (
    SELECT file_id, id, habit_key, archived, max(date) - min(date) + 1 AS days FROM entries
    WHERE date >= DATE '2018-01-01' AND date < DATE '2027-01-01' GROUP BY ALL
),
steps AS (
    SELECT habit_key, days, count(*) AS given_up,
           (SELECT count(*) FROM lives l WHERE l.habit_key = g.habit_key AND l.days >= g.days) AS at_risk
    FROM lives g WHERE archived = 1 GROUP BY habit_key, days
)
SELECT habit_key, days, at_risk, given_up, product(1 - given_up / at_risk) OVER (PARTITION BY habit_key ORDER BY days) AS survival FROM steps
"""
