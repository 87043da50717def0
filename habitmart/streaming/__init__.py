"""Structured Streaming jobs that keep facts current as snapshot files arrive."""

from habitmart.streaming.upserts import (
    DailyTotals,
    FactUpsert,
    habit_upsert,
    listing_stream,
    run_stream,
    usage_upsert,
)

__all__ = ["DailyTotals", "FactUpsert", "habit_upsert", "listing_stream", "run_stream", "usage_upsert"]
