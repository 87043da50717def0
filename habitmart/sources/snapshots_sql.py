"""DuckDB reference SQL for snapshot discovery and choice, and shared SQL snippets.

The tables are DuckDB views named ``snapshot_files``, ``backup_habits``,
``backup_repetitions`` and ``export_rows``.  The snippets restate the rules of the Spark
code in plain SQL so the two can be compared row for row.
"""

CANDIDATES_CTE = """
candidates AS (
    SELECT owner_id, file_id, path, modification_time, "length", source
    FROM snapshot_files
    WHERE position('/' IN rel_path) = 0
      AND NOT starts_with(rel_path, '_') AND NOT starts_with(rel_path, '.')
      AND "length" > 0
      AND ((source = 'habits' AND ends_with(rel_path, '.db'))
        OR (source = 'usage' AND starts_with(rel_path, 'StayFree Export')))
),
chosen AS (
    SELECT owner_id, source, file_id, path, modification_time FROM (
        SELECT *, row_number() OVER (
            PARTITION BY owner_id, source ORDER BY modification_time DESC, path DESC) AS rn
        FROM candidates)
    WHERE rn = 1
)"""

DISCOVER_BACKUPS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, file_id, path, modification_time, "length" FROM candidates WHERE source = 'habits'
"""

DISCOVER_EXPORTS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, file_id, path, modification_time, "length" FROM candidates WHERE source = 'usage'
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT owner_id, source, file_id, path, modification_time FROM chosen
"""


def name_key_sql(name: str) -> str:
    """NFC, lower case, runs of white space as one space, none at the ends."""
    return f"trim(regexp_replace(lower(nfc_normalize({name})), '[\\s\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


def epoch_date_sql(ms: str) -> str:
    """UTC date of epoch milliseconds, seconds truncated toward zero."""
    return f"(DATE '1970-01-01' + CAST(floor(({ms} - {ms} % 1000) / 86400000.0) AS INTEGER))"


def minutes_sql(text: str) -> str:
    """Minutes of a duration text: first digit run before h, m and s."""
    h, m, s = (
        f"coalesce(try_cast(regexp_extract(lower({text}), '([0-9]+){u}', 1) AS DOUBLE), 0)"
        for u in "hms"
    )
    return f"coalesce(round({h} * 60 + {m} + {s} / 60, 2), 0.0)"


def seconds_sql(text: str) -> str:
    h, m, s = (
        f"coalesce(try_cast(regexp_extract(lower({text}), '([0-9]+){u}', 1) AS BIGINT), 0)"
        for u in "hms"
    )
    return f"({h} * 3600 + {m} * 60 + {s})"


_WS = r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_MONTHS = ["stycznia", "lutego", "marca", "kwietnia", "maja", "czerwca", "lipca", "sierpnia",
           "września", "października", "listopada", "grudnia"]


def tokens_sql(header: str) -> str:
    return f"regexp_extract_all({header}, '[^{_WS}]+')"


def iso_text_sql(header: str, tok: str) -> str:
    """ISO text of a day header whose token list is the expression ``tok``."""
    month_case = " ".join(f"WHEN '{name}' THEN '{i:02d}'" for i, name in enumerate(_MONTHS, 1))
    day = f"{tok}[1]"
    return (
        f"(CASE WHEN len({tok}) < 3 THEN {header} ELSE {tok}[3] || '-' || "
        f"(CASE lower({tok}[2]) {month_case} ELSE '01' END) || '-' || "
        f"(CASE WHEN length({day}) >= 2 THEN {day} ELSE lpad({day}, 2, '0') END) END)"
    )


def iso_date_sql(iso: str) -> str:
    """DATE of ISO text when it is dddd-dd-dd and a real date, else NULL."""
    return f"(CASE WHEN regexp_full_match({iso}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({iso} AS DATE) END)"


def january_fallback_sql(tok: str) -> str:
    names = ", ".join(f"'{n}'" for n in _MONTHS)
    return f"coalesce(len({tok}) >= 3 AND lower({tok}[2]) NOT IN ({names}), false)"


DEVICE = "'Urządzenie'"
TOTAL = "'Zużycie łącznie'"


def day_cell_sql(position: str, header: str) -> str:
    return (f"({position} > 1 AND {header} IS DISTINCT FROM {DEVICE} "
            f"AND {header} IS DISTINCT FROM {TOTAL})")


# Sheet-0 cells of every export, with 1-based positions.
SHEET0_CELLS_CTE = """
cells0 AS (
    SELECT e.owner_id, e.file_id, e.row_no, CAST(u.position AS BIGINT) AS position,
           u.c.header AS header, u.c.cell AS cell
    FROM export_rows e, unnest(e.cells) WITH ORDINALITY AS u(c, position)
    WHERE e.sheet_no = 0
)"""

# One header list per sheet-0 export (all rows share headers), with parsed day dates.
SHEET0_HEADERS_CTE = """
headers0_raw AS (
    SELECT file_id, owner_id, CAST(u.position AS BIGINT) AS position, u.c.header AS header
    FROM (SELECT file_id, arg_min(owner_id, row_no) AS owner_id, arg_min(cells, row_no) AS cells
          FROM export_rows WHERE sheet_no = 0 GROUP BY file_id) f,
         unnest(f.cells) WITH ORDINALITY AS u(c, position)
),
headers0_tok AS (
    SELECT *, """ + tokens_sql("header") + """ AS tok FROM headers0_raw
),
headers0_iso AS (
    SELECT file_id, owner_id, position, header, """ + iso_text_sql("header", "tok") + """ AS iso_text,
           """ + january_fallback_sql("tok") + """ AS jan
    FROM headers0_tok
),
headers0 AS (
    SELECT *, """ + iso_date_sql("iso_text") + """ AS date FROM headers0_iso
)"""
