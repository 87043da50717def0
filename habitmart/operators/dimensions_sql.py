"""DuckDB reference SQL for the dimensions (see ``dimensions.py``)."""

from habitmart.plans.mart_sql import MART_CTE
from habitmart.sources.snapshots_sql import CANDIDATES_CTE, name_key_sql

DIM_APP_SQL = f"""
WITH {MART_CTE},
spellings AS (
    SELECT aplikacja, {name_key_sql('aplikacja')} AS app_key, count(*) AS entries
    FROM fact_usage WHERE aplikacja IS NOT NULL GROUP BY aplikacja
)
SELECT aplikacja, app_key, first_value(aplikacja) OVER (PARTITION BY app_key ORDER BY entries DESC, aplikacja) AS app_name, entries
FROM spellings
"""

_ATTRIBUTES = "name, type, unit, archived, freq_num, freq_den, target_value"

# A version starts where the owner's backup before doesn't hold an equal row of the habit.
DIM_HABIT_SQL = f"""
WITH {CANDIDATES_CTE},
backups AS (
    SELECT owner_id, file_id, modification_time, row_number() OVER w AS place, lead(modification_time) OVER w AS next_time
    FROM candidates WHERE source = 'habits' AND file_id IN (SELECT file_id FROM backup_habits)
    WINDOW w AS (PARTITION BY owner_id ORDER BY modification_time, path)
),
seen AS (SELECT DISTINCT b.*, h.id, {_ATTRIBUTES} FROM backups b JOIN backup_habits h USING (file_id)),
marked AS (
    SELECT s.*, NOT EXISTS (
        SELECT 1 FROM seen p WHERE p.owner_id = s.owner_id AND p.id = s.id AND p.place = s.place - 1
          AND (p.name, p.type, p.unit, p.archived, p.freq_num, p.freq_den, p.target_value)
              IS NOT DISTINCT FROM (s.name, s.type, s.unit, s.archived, s.freq_num, s.freq_den, s.target_value)) AS starts
    FROM seen s
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY owner_id, id ORDER BY place)::BIGINT AS version FROM marked)
SELECT owner_id, id, version, {_ATTRIBUTES}, min(modification_time) AS valid_from, arg_max_null(next_time, place) AS valid_to
FROM numbered GROUP BY owner_id, id, version, {_ATTRIBUTES}
"""
