"""Monthly overview and weekday habit comparison on small hand-built facts.

The rows include ties, unnamed apps and habits, repeated rows, a zero-minute day and dates
outside the calendar; the expected values are worked out by hand.
"""

import datetime as dt

from habitmart.operators import analysis
from habitmart.plans.calendar import dim_calendar
from habitmart.schemas import FACT_HABITS_SCHEMA, FACT_USAGE_SCHEMA

D = dt.date


def _facts(spark, usage_rows, habit_rows):
    usage = spark.createDataFrame(usage_rows, FACT_USAGE_SCHEMA)
    habits = spark.createDataFrame(
        [(o, d, n, "Tak/Nie", None, v) for o, d, n, v in habit_rows], FACT_HABITS_SCHEMA)
    return usage, habits


def test_owner_month_overview(spark):
    usage, habits = _facts(spark, [
        (1, D(2024, 1, 5), "b", "Telefon", 10.0),
        (1, D(2024, 1, 6), "a", "Tablet", 4.0),
        (1, D(2024, 1, 7), "a", "Telefon", 6.0),
        (1, D(2024, 1, 7), None, "Telefon", 30.0),
        (1, D(2023, 12, 31), "c", "Telefon", 99.0),
        (1, None, "c", "Telefon", 5.0),
        (2, D(2024, 2, 1), "x", "Telefon", 0.1),
        (2, D(2024, 2, 2), "x", "Telefon", 0.2),
    ], [
        (1, D(2024, 1, 5), "Run", 1.0),
        (1, D(2024, 1, 5), "Run", 1.0),
        (1, D(2024, 1, 5), None, 2.0),
        (1, D(2024, 1, 6), "Run", 0.0),
        (1, D(2024, 2, 10), "Read", 3.0),
        (2, D(2024, 3, 5), "Run", 1.0),
    ])
    start, end = D(2024, 1, 1), D(2024, 3, 1)
    out = analysis.owner_month_overview(usage, habits, dim_calendar(spark, start, end))
    assert out.columns == ["owner_id", "rok", "miesiac", "total_minutes", "n_apps", "done_habit_days",
                           "top_app", "top_app_minutes"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (1, 2024, 1, 50.0, 2, 2, "a", 10.0),
        (1, 2024, 2, 0.0, 0, 1, None, None),
        (2, 2024, 2, 0.3, 1, 0, "x", 0.3),
    ]


def test_habit_usage_by_weekday(spark):
    usage, habits = _facts(spark, [
        (1, D(2024, 1, 1), "a", "Telefon", 10.0),
        (1, D(2024, 1, 2), "a", "Telefon", 5.0),
        (1, D(2024, 1, 3), "a", "Telefon", 0.0),
        (1, D(2024, 1, 8), "a", "Telefon", 20.0),
    ], [
        (1, D(2024, 1, 1), "Run", 1.0),
        (1, D(2024, 1, 8), "Run", 0.0),
        (1, D(2024, 1, 2), "Read", 1.0),
        (1, D(2024, 1, 2), "Read", 1.0),
        (1, D(2024, 1, 3), "Read", 1.0),
    ])
    timeline = analysis.daily_timeline(usage, habits, D(2024, 1, 1), D(2024, 2, 1))
    got = sorted(tuple(r) for r in analysis.habit_usage_by_weekday(timeline, habits).collect())
    assert got == [
        (1, "Read", 1, "Poniedziałek", 0, 2, None, 15.0, None),
        (1, "Read", 2, "Wtorek", 1, 0, 5.0, None, None),
        (1, "Run", 1, "Poniedziałek", 1, 1, 10.0, 20.0, -10.0),
        (1, "Run", 2, "Wtorek", 0, 1, None, 5.0, None),
    ]


def _correlations(spark, habit_rows, minutes):
    days = [(1, D(2024, 1, 1) + dt.timedelta(i), float(m), 0, m > 0) for i, m in enumerate(minutes)]
    timeline = spark.createDataFrame(days, "owner_id long, date date, usage_minutes double, habit_entries long, has_usage boolean")
    _, habits = _facts(spark, [], habit_rows)
    return {r.habit_name: r.r for r in analysis.habit_usage_correlation(timeline, habits).collect()}


def test_correlation_of_constant_and_of_large_amounts(spark):
    first = D(2024, 1, 1)
    found = _correlations(spark, [
        (1, first, "sums", 0.1), (1, first, "sums", 0.2), (1, first + dt.timedelta(1), "sums", 0.3), (1, first + dt.timedelta(2), "sums", 0.3),
        *[(1, first + dt.timedelta(i), "large", 1e9 + i + 1) for i in range(3)],
        (1, first + dt.timedelta(2), "last day", 1.0),
    ], [10, 20, 30])
    assert found["sums"] is None  # the same amount every day
    assert abs(found["large"] - 1.0) < 1e-6
    assert abs(found["last day"] - 3**0.5 / 2) < 1e-9  # 0, 0, 1 against 10, 20, 30


def test_one_junk_duration_stops_no_total(spark):
    usage, _ = _facts(spark, [(1, D(2024, 1, 1), "a", "x", 6e30), (1, D(2024, 1, 1), "a", "x", 1.0),
                              (2, D(2024, 1, 1), "a", "x", 0.1), (2, D(2024, 1, 1), "b", "x", 0.2), (2, D(2024, 1, 1), "b", "y", 135000000.0)], [])
    assert {r.owner_id: r.total_minutes for r in analysis.daily_usage_per_owner(usage).collect()} == {1: 6e30, 2: 135000000.3}
    shares = {(r.owner_id, r.urzadzenie): r.share for r in analysis.device_share(usage).collect()}
    assert abs(shares[2, "x"] / (0.3 / 135000000.3) - 1) < 1e-12
