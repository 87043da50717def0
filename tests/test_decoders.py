"""Raw-file decoders: SQLite backups and CSV exports built by the test itself."""

import os
import sqlite3

from habitmart.sources.decoders import (
    backup_habits,
    backup_repetitions,
    decode_backups,
    decode_csv_exports,
    read_snapshot_files,
)


def _write_backup(path, wal=False):
    # Made-up habit database for the test, with per-value typing quirks.
    con = sqlite3.connect(path)
    if wal:
        con.execute("PRAGMA journal_mode=WAL")
    con.execute("CREATE TABLE Habits (id INTEGER PRIMARY KEY, name TEXT, type INTEGER, unit TEXT, archived INTEGER,"
                " position INTEGER, freq_num INTEGER, freq_den INTEGER, target_value REAL, description TEXT, uuid TEXT)")
    con.execute("CREATE TABLE Repetitions (id INTEGER PRIMARY KEY, habit INTEGER, timestamp INTEGER, value INTEGER)")
    con.executemany("INSERT INTO Habits VALUES (?,?,?,?,?,?,?,?,?,?,?)", [
        (1, "Bieganie", 0, "", 0, 0, 3, 7, 0.0, None, "a" * 32),
        (2, "Woda", 1, "ml", None, 1, 1, 1, 2000.0, "x" * 5000, "b" * 32),
        (3, "Czytanie ", "1", None, 1, 2, 1, 1, None, "", "c" * 32),   # type stored as text
    ])
    con.executemany("INSERT INTO Repetitions (habit, timestamp, value) VALUES (?,?,?)", [
        (1, 1704067200000, 2), (2, 1704067200000, 1500), (9, 1704153600000, 2),   # 9 is an orphan
        (1, None, None), (2, 1704153600000, "junk"),
    ])
    con.commit()
    if wal:
        con.execute("PRAGMA wal_checkpoint(TRUNCATE)")
    con.close()


def test_sqlite_backups_decode_on_executors(spark, tmp_path):
    owner = tmp_path / "owner_id=42" / "backups"
    owner.mkdir(parents=True)
    _write_backup(str(owner / "Loop 2024.db"))
    _write_backup(str(owner / "Loop wal.db"), wal=True)
    (owner / "broken.db").write_bytes(b"not a database at all")
    files = read_snapshot_files(spark, str(tmp_path), "habits")
    decoded = decode_backups(files).cache()
    errors = {os.path.basename(p): e for p, e in decoded.join(files.select("file_id", "path"), "file_id")
              .select("path", "error").collect()}
    assert errors["Loop 2024.db"] is None and errors["Loop wal.db"] is None
    assert errors["broken.db"] is not None
    habits = backup_habits(decoded)
    assert habits.count() == 6 and {r.owner_id for r in habits.collect()} == {42}
    by_id = {r.id: r for r in habits.collect()}
    assert by_id[3].type == 1 and by_id[3].name == "Czytanie " and by_id[2].archived is None
    reps = backup_repetitions(decoded).collect()
    assert len(reps) == 10
    assert sorted((r.habit, r.value) for r in reps if r.timestamp == 1704153600000) == [(2, None), (2, None), (9, 2), (9, 2)]


def test_csv_exports_decode_to_sheet_rows(spark, tmp_path):
    folder = tmp_path / "owner_id=7" / "exports"
    folder.mkdir(parents=True)
    # Made-up export for the test: a quoted app name with a comma, a blank cell, a blank header.
    text = ('Aplikacja,Urządzenie,Zużycie łącznie,5 września 2024,6 września 2024,\n'
            '"Mapy, offline",Telefon,1h,45m,15m,x\n'
            'YouTube,Telefon,,,2h 5s,\n')
    (folder / "StayFree Export 2024.csv").write_bytes(text.encode("utf-8-sig"))
    files = read_snapshot_files(spark, str(tmp_path), "usage")
    rows = sorted(decode_csv_exports(files).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [1, 2] and {r.sheet_no for r in rows} == {0}
    first = [(c.header, c.cell) for c in rows[0].cells]
    assert first[0] == ("Aplikacja", "Mapy, offline") and first[-1] == (None, "x")
    second = [(c.header, c.cell) for c in rows[1].cells]
    assert second[2] == ("Zużycie łącznie", None) and second[4] == ("6 września 2024", "2h 5s")
