"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from habitmart.functions import (
    duration_minutes,
    duration_seconds,
    epoch_ms_to_date,
    is_january_fallback,
    polish_header_date,
    polish_header_iso_text,
)
from habitmart.functions.calendar import monday_of, weekday_number


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize("text,minutes,seconds", [
    ("1h 20m 5s", 80.08, 4805),
    ("45s", 0.75, 45),
    ("0s", 0.0, 0),
    ("2h", 120.0, 7200),
    (None, 0.0, 0),
    ("", 0.0, 0),
    ("15", 0.0, 0),            # bare number: no unit
    ("01:20:05", 0.0, 0),
    ("20 min", 0.0, 0),        # space before the unit
    ("1.5h", 300.0, 18000),    # digits right before h are "5"
    ("—", 0.0, 0),
    ("n/a", 0.0, 0),
    ("5M 2H", 125.0, 7500),    # upper-case units are read after lower-casing
    ("1h 1h 30m", 90.0, 5400),  # the first run of each unit counts
])
def test_durations(spark, text, minutes, seconds):
    got_m = _one(spark, [(text,)], "t string", duration_minutes(F.col("t")))[0]
    got_s = _one(spark, [(text,)], "t string", duration_seconds(F.col("t")))[0]
    assert got_m == pytest.approx(minutes)
    assert got_s == seconds


@pytest.mark.parametrize("header,iso,date,jan", [
    ("5 września 2024", "2024-09-05", dt.date(2024, 9, 5), False),
    ("5 WRZEŚNIA 2024", "2024-09-05", dt.date(2024, 9, 5), False),
    ("15 stycznia 2025 r.", "2025-01-15", dt.date(2025, 1, 15), False),
    ("5 września 2024", "2024-09-05", dt.date(2024, 9, 5), False),
    ("5 wrzesień 2024", "2024-01-05", dt.date(2024, 1, 5), True),   # nominative: January guess
    ("2024-09-05", "2024-09-05", dt.date(2024, 9, 5), False),       # one token: kept as is
    ("31 lutego 2024", "2024-02-31", None, False),                   # not a real date
    ("Średnia dzienna", "Średnia dzienna", None, False),
    (None, None, None, False),
])
def test_polish_headers(spark, header, iso, date, jan):
    h = F.col("h")
    row = spark.createDataFrame([(header,)], "h string").select(
        polish_header_iso_text(h), polish_header_date(h), is_january_fallback(h)).first()
    assert tuple(row) == (iso, date, jan)


@pytest.mark.parametrize("ms,date", [
    (1704067199999, dt.date(2023, 12, 31)),
    (1704067200000, dt.date(2024, 1, 1)),
    (0, dt.date(1970, 1, 1)),
    (-1, dt.date(1970, 1, 1)),        # seconds truncate toward zero
    (-1000, dt.date(1969, 12, 31)),
    (None, None),
])
def test_epoch_ms_to_date(spark, ms, date):
    assert _one(spark, [(ms,)], "ms bigint", epoch_ms_to_date(F.col("ms"))) == [date]


def test_epoch_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert _one(spark, [(1704067199999,)], "ms bigint", epoch_ms_to_date(F.col("ms"))) == [dt.date(2023, 12, 31)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_weekday_and_monday(spark):
    days = [dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 9, 7)]  # Sunday, Monday, Saturday
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(weekday_number(F.col("d")), monday_of(F.col("d"))).collect()]
    assert got == [(0, dt.date(2024, 8, 26)), (1, dt.date(2024, 9, 2)), (6, dt.date(2024, 9, 2))]
