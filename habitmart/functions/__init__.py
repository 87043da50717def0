"""Column expressions built from Spark built-ins only (no Python UDFs)."""

from habitmart.functions.calendar import calendar_columns, monday_of, utc_date_of_timestamp
from habitmart.functions.dates import (
    epoch_ms_to_date,
    header_tokens,
    is_january_fallback,
    polish_header_date,
    polish_header_iso_text,
)
from habitmart.functions.durations import (
    duration_minutes,
    duration_seconds,
    exact_minutes_sum,
)

__all__ = [
    "calendar_columns",
    "duration_minutes",
    "duration_seconds",
    "epoch_ms_to_date",
    "exact_minutes_sum",
    "header_tokens",
    "is_january_fallback",
    "monday_of",
    "polish_header_date",
    "polish_header_iso_text",
    "utc_date_of_timestamp",
]
