"""DuckDB reference SQL for the analyses (see ``analysis.py`` and ``history.py``).

These restate each analysis the direct way: habit-by-day grids are expanded in full and
medians and runs use plain window functions, so they check the aggregated statistics the
Spark code computes without building those grids.
"""

from habitmart.operators.usage_sql import usage_ctes
from habitmart.plans.mart_sql import MART_CTE
from habitmart.sources.snapshots_sql import CANDIDATES_CTE, SHEET0_HEADERS_CTE, day_cell_sql, epoch_date_sql, name_key_sql

_EXACT = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


def _exact_sum(col: str) -> str:
    return _EXACT.format(c=col)


TIMELINE_CTE = f"""{MART_CTE},
tl_usage AS (
    SELECT owner_id, date, sum(CAST(usage_minutes AS DECIMAL(18,2))) AS m FROM fact_usage
    WHERE date >= DATE '2018-01-01' AND date < DATE '2027-01-01' GROUP BY owner_id, date
),
tl_habits AS (
    SELECT owner_id, date, count(*) AS n FROM fact_habits
    WHERE date >= DATE '2018-01-01' AND date < DATE '2027-01-01' GROUP BY owner_id, date
),
tl_span AS (
    SELECT owner_id, min(date) AS lo, max(date) AS hi
    FROM (SELECT owner_id, date FROM tl_usage UNION ALL SELECT owner_id, date FROM tl_habits)
    GROUP BY owner_id
),
tl_days AS (
    SELECT owner_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM tl_span
),
timeline AS (
    SELECT d.owner_id, d.date, CAST(coalesce(u.m, 0) AS DOUBLE) AS usage_minutes,
           coalesce(h.n, 0) AS habit_entries, coalesce(u.m, 0) > 0 AS has_usage
    FROM tl_days d LEFT JOIN tl_usage u USING (owner_id, date) LEFT JOIN tl_habits h USING (owner_id, date)
),
usage_days AS (SELECT owner_id, date, usage_minutes AS y FROM timeline WHERE has_usage),
habit_names AS (SELECT DISTINCT owner_id, habit_name FROM fact_habits),
habit_day_x AS (
    SELECT owner_id, habit_name, date, coalesce(sum(result_value), 0) AS x
    FROM fact_habits WHERE date IS NOT NULL GROUP BY owner_id, habit_name, date
),
done_days AS (
    SELECT DISTINCT owner_id, habit_name, date FROM fact_habits WHERE result_value > 0 AND date IS NOT NULL
)"""

USAGE_BY_CALENDAR_SQL = f"""
WITH {MART_CTE}
SELECT f.owner_id, c.rok, c.miesiac, f.aplikacja, {_exact_sum('f.usage_minutes')} AS total_minutes,
       count(*) AS n_entries
FROM fact_usage f JOIN calendar c ON f.date = c.date
GROUP BY f.owner_id, c.rok, c.miesiac, f.aplikacja
"""

OWNER_MONTH_OVERVIEW_SQL = f"""
WITH {MART_CTE},
per_app AS (
    SELECT f.owner_id, c.rok, c.miesiac, f.aplikacja, sum(CAST(f.usage_minutes AS DECIMAL(18,2))) AS t
    FROM fact_usage f JOIN calendar c ON f.date = c.date
    GROUP BY f.owner_id, c.rok, c.miesiac, f.aplikacja
),
u AS (
    SELECT owner_id, rok, miesiac, CAST(sum(t) AS DOUBLE) AS total_minutes, count(aplikacja) AS n_apps
    FROM per_app GROUP BY owner_id, rok, miesiac
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id, rok, miesiac ORDER BY t DESC, aplikacja ASC) AS rn
    FROM per_app WHERE aplikacja IS NOT NULL
),
h AS (
    SELECT d.owner_id, c.rok, c.miesiac, count(*) AS done_habit_days
    FROM (SELECT DISTINCT owner_id, habit_name, date FROM fact_habits
          WHERE result_value > 0 AND date IS NOT NULL) d
    JOIN calendar c ON d.date = c.date
    GROUP BY d.owner_id, c.rok, c.miesiac
),
m AS (
    SELECT coalesce(u.owner_id, h.owner_id) AS owner_id, coalesce(u.rok, h.rok) AS rok,
           coalesce(u.miesiac, h.miesiac) AS miesiac,
           coalesce(u.total_minutes, 0.0) AS total_minutes, coalesce(u.n_apps, 0) AS n_apps,
           coalesce(h.done_habit_days, 0) AS done_habit_days
    FROM u FULL OUTER JOIN h ON u.owner_id = h.owner_id AND u.rok = h.rok AND u.miesiac = h.miesiac
)
SELECT m.*, r.aplikacja AS top_app, CAST(r.t AS DOUBLE) AS top_app_minutes
FROM m LEFT JOIN ranked r ON r.owner_id = m.owner_id AND r.rok = m.rok AND r.miesiac = m.miesiac AND r.rn = 1
"""

DAILY_TIMELINE_SQL = f"WITH {TIMELINE_CTE}\nSELECT * FROM timeline"


def _pearson_sql(days: str, n_name: str) -> str:
    """Pearson r per owner and habit over every (habit, day) cell of ``days`` (owner_id, date, y)."""
    return f"""
grid AS (
    SELECT n.owner_id, n.habit_name, d.date, d.y, coalesce(x.x, 0) AS x
    FROM habit_names n
    LEFT JOIN {days} d ON d.owner_id = n.owner_id
    LEFT JOIN habit_day_x x ON x.owner_id = n.owner_id AND x.habit_name IS NOT DISTINCT FROM n.habit_name
                           AND x.date = d.date
)
SELECT owner_id, habit_name, count(date) AS {n_name},
       CASE WHEN count(date) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM grid GROUP BY owner_id, habit_name
"""


HABIT_USAGE_CORRELATION_SQL = f"WITH {TIMELINE_CTE},\n{_pearson_sql('usage_days', 'n_days')}"

LAGGED_HABIT_USAGE_CORRELATION_SQL = f"""
WITH {TIMELINE_CTE},
pairs AS (
    SELECT a.owner_id, a.date, b.y FROM usage_days a
    JOIN usage_days b ON b.owner_id = a.owner_id AND b.date = a.date + 1
),
{_pearson_sql('pairs', 'n_pairs')}"""

HABIT_EFFECT_ACROSS_OWNERS_SQL = f"""
WITH {TIMELINE_CTE},
keyed AS (SELECT owner_id, date, result_value, {name_key_sql('habit_name')} AS habit_key FROM fact_habits WHERE habit_name IS NOT NULL),
grid AS (
    SELECT k.owner_id, k.habit_key, d.y, EXISTS (
        SELECT 1 FROM keyed x WHERE x.owner_id = k.owner_id AND x.habit_key = k.habit_key AND x.date = d.date AND x.result_value > 0) AS done
    FROM (SELECT DISTINCT owner_id, habit_key FROM keyed) k JOIN usage_days d USING (owner_id)
),
effects AS (SELECT habit_key, avg(y) FILTER (WHERE done) - avg(y) FILTER (WHERE NOT done) AS diff FROM grid GROUP BY owner_id, habit_key)
SELECT habit_key, count(diff) AS n_owners, avg(diff) AS mean_diff, stddev_samp(diff) / sqrt(count(diff)) AS std_error
FROM effects GROUP BY habit_key HAVING count(diff) > 0
"""

HABIT_EFFECT_ON_USAGE_SQL = f"""
WITH {TIMELINE_CTE},
grid AS (
    SELECT n.owner_id, n.habit_name, d.date, d.y, dd.date IS NOT NULL AS is_done
    FROM habit_names n
    LEFT JOIN usage_days d ON d.owner_id = n.owner_id
    LEFT JOIN done_days dd ON dd.owner_id = n.owner_id AND dd.habit_name IS NOT DISTINCT FROM n.habit_name
                          AND dd.date = d.date
),
agg AS (
    SELECT owner_id, habit_name,
           count(date) FILTER (WHERE is_done) AS n_done, count(date) FILTER (WHERE NOT is_done) AS n_not,
           avg(y) FILTER (WHERE is_done) AS mean_done, avg(y) FILTER (WHERE NOT is_done) AS mean_not
    FROM grid GROUP BY owner_id, habit_name
)
SELECT owner_id, habit_name, n_done, n_not, mean_done, mean_not, mean_done - mean_not AS diff FROM agg
"""

HABIT_USAGE_BY_WEEKDAY_SQL = f"""
WITH {TIMELINE_CTE},
grid AS (
    SELECT n.owner_id, n.habit_name, d.date, d.y, dayofweek(d.date) AS wd, dd.date IS NOT NULL AS is_done
    FROM habit_names n
    JOIN usage_days d ON d.owner_id = n.owner_id
    LEFT JOIN done_days dd ON dd.owner_id = n.owner_id AND dd.habit_name IS NOT DISTINCT FROM n.habit_name
                          AND dd.date = d.date
),
agg AS (
    SELECT owner_id, habit_name, wd,
           count(date) FILTER (WHERE is_done) AS n_done, count(date) FILTER (WHERE NOT is_done) AS n_not,
           avg(y) FILTER (WHERE is_done) AS mean_done, avg(y) FILTER (WHERE NOT is_done) AS mean_not
    FROM grid GROUP BY owner_id, habit_name, wd
)
SELECT owner_id, habit_name, wd AS dzien_tygodnia_num,
       ['Niedziela', 'Poniedziałek', 'Wtorek', 'Środa', 'Czwartek', 'Piątek', 'Sobota'][wd + 1] AS dzien_tygodnia,
       n_done, n_not, mean_done, mean_not, mean_done - mean_not AS diff
FROM agg
"""

DAILY_USAGE_PER_OWNER_SQL = f"""
WITH {MART_CTE}
SELECT owner_id, date, {_exact_sum('usage_minutes')} AS total_minutes,
       count(DISTINCT aplikacja) AS n_apps, count(DISTINCT urzadzenie) AS n_devices
FROM fact_usage WHERE date IS NOT NULL GROUP BY owner_id, date
"""

TOP_APPS_PER_OWNER_SQL = f"""
WITH {MART_CTE},
per_app AS (
    SELECT owner_id, aplikacja, sum(CAST(usage_minutes AS DECIMAL(18,2))) AS t
    FROM fact_usage GROUP BY owner_id, aplikacja
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY t DESC, aplikacja ASC) AS rank FROM per_app
)
SELECT owner_id, rank, aplikacja, CAST(t AS DOUBLE) AS total_minutes FROM ranked WHERE rank <= 5
"""

WEEKDAY_USAGE_PROFILE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT owner_id, dayofweek(date) AS dzien_tygodnia_num,
       ['Niedziela', 'Poniedziałek', 'Wtorek', 'Środa', 'Czwartek', 'Piątek', 'Sobota'][dayofweek(date) + 1]
         AS dzien_tygodnia,
       count(*) AS n_days, avg(usage_minutes) AS avg_minutes
FROM timeline GROUP BY owner_id, dayofweek(date)
"""

DEVICE_SHARE_SQL = f"""
WITH {MART_CTE},
per_device AS (
    SELECT owner_id, urzadzenie, sum(CAST(usage_minutes AS DECIMAL(18,2))) AS t
    FROM fact_usage GROUP BY owner_id, urzadzenie
)
SELECT owner_id, urzadzenie, CAST(t AS DOUBLE) AS total_minutes,
       CAST(t AS DOUBLE) / sum(CAST(t AS DOUBLE)) OVER (PARTITION BY owner_id) AS share
FROM per_device
"""

APP_REACH_SQL = f"""
WITH {MART_CTE}
SELECT aplikacja, count(DISTINCT owner_id) AS n_owners, {_exact_sum('usage_minutes')} AS total_minutes
FROM fact_usage GROUP BY aplikacja
"""

MONTHLY_HABIT_SUMMARY_SQL = f"""
WITH {MART_CTE}
SELECT owner_id, habit_name, year(date) AS year, month(date) AS month, count(*) AS n_entries,
       count(DISTINCT date) AS n_days, sum(result_value) AS total_value
FROM fact_habits WHERE date IS NOT NULL GROUP BY owner_id, habit_name, year(date), month(date)
"""

HABIT_STREAKS_SQL = f"""
WITH {MART_CTE},
done AS (
    SELECT DISTINCT owner_id, habit_name, date FROM fact_habits WHERE result_value > 0 AND date IS NOT NULL
),
marked AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY owner_id, habit_name ORDER BY date) AS INTEGER) AS grp
    FROM done
),
runs AS (
    SELECT owner_id, habit_name, min(date) AS s, max(date) AS e, count(*) AS len
    FROM marked GROUP BY owner_id, habit_name, grp
),
longest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, habit_name ORDER BY len DESC, s ASC) AS rn
                   FROM runs) WHERE rn = 1
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, habit_name ORDER BY e DESC) AS rn
                   FROM runs) WHERE rn = 1
)
SELECT l.owner_id, l.habit_name, l.len AS longest_streak, l.s AS longest_start, l.e AS longest_end,
       t.len AS current_streak, t.e AS last_done
FROM longest l JOIN latest t ON t.owner_id = l.owner_id AND t.habit_name IS NOT DISTINCT FROM l.habit_name
"""

HABIT_COMPLETION_RATE_SQL = f"""
WITH {MART_CTE},
s AS (
    SELECT owner_id, habit_name, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT CASE WHEN result_value > 0 THEN date END) AS done_days
    FROM fact_habits WHERE date IS NOT NULL GROUP BY owner_id, habit_name
)
SELECT owner_id, habit_name, first_date, last_date, (last_date - first_date) + 1 AS span_days, done_days,
       done_days / ((last_date - first_date) + 1) AS rate
FROM s
"""

MEASURABLE_HABIT_STATS_SQL = f"""
WITH {MART_CTE}
SELECT owner_id, habit_name, habit_unit, count(*) AS n, min(result_value) AS min_value,
       max(result_value) AS max_value, avg(result_value) AS mean_value,
       quantile_cont(result_value, 0.5) AS median_value
FROM fact_habits WHERE type_label = 'Mierzalny' AND result_value IS NOT NULL
GROUP BY owner_id, habit_name, habit_unit
"""

ROLLING_7DAY_USAGE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT owner_id, date, usage_minutes AS minutes,
       count(*) OVER w AS n_days, avg(usage_minutes) OVER w AS avg_7d
FROM timeline
WINDOW w AS (PARTITION BY owner_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

USAGE_WEEK_OVER_WEEK_SQL = f"""
WITH {TIMELINE_CTE},
weekly AS (
    SELECT owner_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
           {_exact_sum('usage_minutes')} AS total_minutes
    FROM timeline GROUP BY owner_id, date_trunc('week', date)
)
SELECT w.owner_id, w.week_start, w.total_minutes, p.total_minutes AS prev_minutes,
       w.total_minutes - p.total_minutes AS change
FROM weekly w LEFT JOIN weekly p ON p.owner_id = w.owner_id AND p.week_start = w.week_start - 7
"""

USAGE_ANOMALY_DAYS_SQL = f"""
WITH {TIMELINE_CTE},
med AS (SELECT owner_id, quantile_cont(usage_minutes, 0.5) AS median FROM timeline GROUP BY owner_id),
dev AS (SELECT t.*, m.median, abs(t.usage_minutes - m.median) AS d FROM timeline t JOIN med m USING (owner_id)),
mad AS (SELECT owner_id, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY owner_id)
SELECT dev.owner_id, dev.date, dev.usage_minutes AS minutes, dev.median, mad.mad
FROM dev JOIN mad USING (owner_id)
WHERE dev.usage_minutes > dev.median + 3 * mad.mad AND dev.usage_minutes > 0
"""

OWNER_ACTIVITY_SUMMARY_SQL = f"""
WITH {MART_CTE},
owners AS (SELECT DISTINCT owner_id FROM snapshot_files),
counts AS (
    SELECT owner_id, count(*) FILTER (WHERE source = 'habits') AS n_backups,
           count(*) FILTER (WHERE source = 'usage') AS n_exports
    FROM candidates GROUP BY owner_id
),
latest AS (
    SELECT owner_id, max(modification_time) FILTER (WHERE source = 'habits') AS latest_backup,
           max(modification_time) FILTER (WHERE source = 'usage') AS latest_export
    FROM chosen GROUP BY owner_id
),
hab AS (SELECT owner_id, count(*) AS habit_rows FROM fact_habits GROUP BY owner_id),
use AS (
    SELECT owner_id, count(*) AS usage_rows, {_exact_sum('usage_minutes')} AS total_minutes
    FROM fact_usage GROUP BY owner_id
)
SELECT o.owner_id, coalesce(c.n_backups, 0) AS n_backups, coalesce(c.n_exports, 0) AS n_exports,
       l.latest_backup, l.latest_export, coalesce(h.habit_rows, 0) AS habit_rows,
       coalesce(u.usage_rows, 0) AS usage_rows, coalesce(u.total_minutes, 0.0) AS total_minutes
FROM owners o LEFT JOIN counts c USING (owner_id) LEFT JOIN latest l USING (owner_id)
LEFT JOIN hab h USING (owner_id) LEFT JOIN use u USING (owner_id)
"""

# -- history across all snapshots ------------------------------------------------------------
_BACKUP_PAIRS = """
pairs AS (
    SELECT owner_id, older_file_id, newer_file_id FROM (
        SELECT owner_id, lag(file_id) OVER (PARTITION BY owner_id ORDER BY modification_time, path) AS older_file_id,
               file_id AS newer_file_id
        FROM candidates WHERE source = 'habits' AND file_id IN (SELECT file_id FROM {content}))
    WHERE older_file_id IS NOT NULL
)"""

BACKUP_DIFF_SQL = f"""
WITH {CANDIDATES_CTE},
{_BACKUP_PAIRS.format(content='backup_repetitions')},
triples AS (SELECT DISTINCT file_id, habit, "timestamp", value FROM backup_repetitions),
added AS (
    SELECT p.owner_id, p.older_file_id, p.newer_file_id, n.habit, n."timestamp", n.value, 'added' AS change
    FROM pairs p JOIN triples n ON n.file_id = p.newer_file_id
    WHERE NOT EXISTS (SELECT 1 FROM triples o WHERE o.file_id = p.older_file_id
                      AND o.habit IS NOT DISTINCT FROM n.habit AND o."timestamp" IS NOT DISTINCT FROM n."timestamp"
                      AND o.value IS NOT DISTINCT FROM n.value)
),
removed AS (
    SELECT p.owner_id, p.older_file_id, p.newer_file_id, o.habit, o."timestamp", o.value, 'removed' AS change
    FROM pairs p JOIN triples o ON o.file_id = p.older_file_id
    WHERE NOT EXISTS (SELECT 1 FROM triples n WHERE n.file_id = p.newer_file_id
                      AND o.habit IS NOT DISTINCT FROM n.habit AND o."timestamp" IS NOT DISTINCT FROM n."timestamp"
                      AND o.value IS NOT DISTINCT FROM n.value)
)
SELECT * FROM added UNION ALL SELECT * FROM removed
"""

HABIT_RENAMES_SQL = f"""
WITH {CANDIDATES_CTE},
{_BACKUP_PAIRS.format(content='backup_habits')}
SELECT p.owner_id, o.id, p.newer_file_id, o.name AS old_name, n.name AS new_name
FROM pairs p JOIN backup_habits o ON o.file_id = p.older_file_id
JOIN backup_habits n ON n.file_id = p.newer_file_id AND n.id = o.id
WHERE o.name IS DISTINCT FROM n.name
"""

EXPORT_COVERAGE_GAPS_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_HEADERS_CTE},
covered AS (
    SELECT DISTINCT h.owner_id, h.date FROM headers0 h
    WHERE h.file_id IN (SELECT file_id FROM candidates WHERE source = 'usage')
      AND h.position > 1 AND h.header IS DISTINCT FROM 'Urządzenie' AND h.header IS DISTINCT FROM 'Zużycie łącznie'
      AND h.date IS NOT NULL
),
nxt AS (SELECT owner_id, date, lead(date) OVER (PARTITION BY owner_id ORDER BY date) AS next_date FROM covered)
SELECT owner_id, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date) - 1 AS gap_days
FROM nxt WHERE next_date - date > 1
"""

_CANDIDATE_EXPORT = "file_id IN (SELECT file_id FROM candidates WHERE source = 'usage')"

USAGE_HISTORY_UPSERT_SQL = f"""
WITH {CANDIDATES_CTE},
{usage_ctes(_CANDIDATE_EXPORT)},
decider AS (
    SELECT owner_id, date, file_id FROM (
        SELECT c.owner_id, x.date, c.file_id,
               row_number() OVER (PARTITION BY c.owner_id, x.date ORDER BY c.modification_time DESC, c.path DESC) AS rn
        FROM (SELECT DISTINCT file_id, date FROM usage_cells WHERE date IS NOT NULL) x
        JOIN candidates c ON c.file_id = x.file_id)
    WHERE rn = 1
)
SELECT u.owner_id, u.date, u.aplikacja, u.urzadzenie, u.usage_minutes, u.file_id
FROM usage_cells u JOIN decider d ON d.owner_id = u.owner_id AND d.date = u.date AND d.file_id = u.file_id
WHERE u.usage_minutes > 0
"""

# The second sheets' day columns, each with its file.
_UNLOCK_COLUMNS = f"""
{SHEET0_HEADERS_CTE.replace('sheet_no = 0', 'sheet_no = 1')},
day_columns AS (
    SELECT c.owner_id, h.file_id, h.position, h.date, (c.modification_time, c.path) AS age FROM headers0 h JOIN candidates c USING (file_id)
    WHERE {day_cell_sql('h.position', 'h.header')} AND h.date IS NOT NULL
      AND h.file_id IN (SELECT file_id FROM headers0 WHERE header = 'Urządzenie')
)"""

FACT_UNLOCKS_SQL = f"""
WITH {CANDIDATES_CTE}, {_UNLOCK_COLUMNS},
decider AS (SELECT owner_id, date, arg_max(file_id, age) AS file_id FROM day_columns GROUP BY owner_id, date),
day_cells AS (
    SELECT d.owner_id, d.date, e.cells[1].cell AS aplikacja, [c.cell FOR c IN e.cells IF c.header = 'Urządzenie'][1] AS urzadzenie,
           e.cells[d.position].cell AS cell
    FROM day_columns d JOIN decider USING (owner_id, date, file_id) JOIN export_rows e ON e.file_id = d.file_id AND e.sheet_no = 1
)
SELECT owner_id, date, aplikacja, urzadzenie, try_cast(cell AS BIGINT) AS unlocks
FROM day_cells WHERE regexp_full_match(cell, '[0-9]+') AND try_cast(cell AS BIGINT) > 0
"""

# Each item of each file, with a search for a newer file that holds it too.
SNAPSHOT_CLEANUP_SQL = f"""
WITH {CANDIDATES_CTE}, {SHEET0_HEADERS_CTE},
items AS (
    SELECT DISTINCT r.file_id, r.habit, {epoch_date_sql('r."timestamp"')} AS date
    FROM backup_repetitions r JOIN backup_habits h ON r.file_id = h.file_id AND r.habit = h.id
    UNION ALL
    SELECT DISTINCT file_id, NULL, date FROM headers0
    WHERE {day_cell_sql('position', 'header')} AND file_id IN (SELECT file_id FROM headers0 WHERE header = 'Urządzenie')
),
held AS (
    SELECT c.owner_id, c.source, i.*, (c.modification_time, c.path) AS age FROM items i JOIN candidates c USING (file_id)
    WHERE i.date >= DATE '2018-01-01' AND i.date < DATE '2027-01-01'
),
newest AS (SELECT owner_id, source, habit, date, max(age) AS age FROM held GROUP BY ALL),
counts AS (
    SELECT h.file_id, count(*) AS n_items, count(*) FILTER (WHERE h.age = n.age) AS n_last
    FROM held h JOIN newest n ON (h.owner_id, h.source, h.date) = (n.owner_id, n.source, n.date) AND h.habit IS NOT DISTINCT FROM n.habit
    GROUP BY h.file_id
)
SELECT file_id, owner_id, source, "length", coalesce(n_items, 0) AS n_items, coalesce(n_last, 0) AS n_last,
       coalesce(n_items > 0 AND n_last = 0, false) AS deletable
FROM candidates LEFT JOIN counts USING (file_id)
"""
