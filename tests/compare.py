"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("snapshot_files", "backup_habits", "backup_repetitions", "export_rows")


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int,)):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "__float__"):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _tolerant_equal(a: list, b: list, rel: float) -> bool:
    """Rows equal up to a relative float tolerance, matched after sorting on exact columns first."""
    if len(a) != len(b):
        return False
    width = len(a[0]) if a else 0
    floaty = {i for i in range(width) for r in a + b if isinstance(r[i], float)}

    def key(row):
        exact = tuple(x for i, x in enumerate(row) if i not in floaty)
        approx = tuple(round(x, 3) if isinstance(x, float) else x for i, x in enumerate(row) if i in floaty)
        return _key(exact) + _key(approx)

    return all(
        all(_close(x, y, rel) for x, y in zip(ra, rb))
        for ra, rb in zip(sorted(a, key=key), sorted(b, key=key))
    )


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, sf_dir: str, sql: str, max_show: int = 5, rel: float = 1e-9):
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_key)
    if a == b or _tolerant_equal(a, b, rel):
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:max_show]
    only_d = list((cb - ca).elements())[:max_show]
    return (f"rows spark={len(a)} duckdb={len(b)}; only in spark: {only_s}; "
            f"only in duckdb: {only_d}")
