"""Calendar attributes of a date, as published in the ``dim_calendar`` dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polish weekday names, Sunday (0) to Saturday (6).
POLISH_WEEKDAYS = [
    "Niedziela", "Poniedziałek", "Wtorek", "Środa", "Czwartek", "Piątek", "Sobota",
]

# English month names, January to December.
ENGLISH_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def weekday_number(date: Column) -> Column:
    """Sunday 0 ... Saturday 6 (BIGINT)."""
    return (F.dayofweek(date) - 1).cast("bigint")


def weekday_name_pl(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in POLISH_WEEKDAYS]), F.dayofweek(date))


def month_name_en(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in ENGLISH_MONTHS]), F.month(date))


def calendar_columns(date: Column) -> list[Column]:
    """The calendar dimension's attribute columns, in published order."""
    return [
        F.year(date).cast("bigint").alias("rok"),
        F.quarter(date).cast("bigint").alias("kwartal"),
        F.month(date).cast("bigint").alias("miesiac"),
        month_name_en(date).alias("nazwa_miesiaca"),
        F.dayofmonth(date).cast("bigint").alias("dzien"),
        weekday_number(date).alias("dzien_tygodnia_num"),
        weekday_name_pl(date).alias("dzien_tygodnia"),
    ]


def monday_of(date: Column) -> Column:
    """The Monday starting the week of ``date``."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + 5, F.lit(7)))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def day_span(date: Column) -> Column:
    """The number of the 64 days that ``date`` lies in."""
    return F.floor(F.unix_date(date) / 64)


def day_bit(date: Column) -> Column:
    """``date`` as one bit of its span; ``bit_or`` makes a set of days of such bits."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.unix_date(date), F.lit(64)))
