"""Free-text screen-time durations such as ``1h 20m 5s``.

Each unit is searched independently: the first run of ASCII digits immediately followed by
``h``, ``m`` or ``s`` in the lower-cased text.  Missing units count as 0, so ``20 min``
(space before the unit) is 0 minutes, ``1.5h`` is 5 hours and ``500ms`` is 500 minutes.
Everything is a native Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit_amount(lowered: Column, unit: str, as_type: str) -> Column:
    digits = F.regexp_extract(lowered, f"([0-9]+){unit}", 1)
    zero = F.lit(0).cast(as_type)
    # Looking for the letter is much cheaper than the search for an amount.
    return F.when(lowered.contains(unit), F.coalesce(digits.try_cast(as_type), zero)).otherwise(zero)


def duration_minutes(text: Column) -> Column:
    """Minutes as h * 60 + m + s / 60, rounded half-up to two decimals; NULL gives 0.0."""
    lowered = F.lower(text)
    h = _unit_amount(lowered, "h", "double")
    m = _unit_amount(lowered, "m", "double")
    s = _unit_amount(lowered, "s", "double")
    # Most cells of a sheet are "0s"; they need no search.
    return F.when(text == "0s", F.lit(0.0)).otherwise(F.coalesce(F.round(h * 60.0 + m + s / 60.0, 2), F.lit(0.0)))


def duration_seconds(text: Column) -> Column:
    """Whole seconds as h * 3600 + m * 60 + s (BIGINT); NULL gives 0."""
    lowered = F.lower(text)
    h = _unit_amount(lowered, "h", "bigint")
    m = _unit_amount(lowered, "m", "bigint")
    s = _unit_amount(lowered, "s", "bigint")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.coalesce(total, F.lit(0).cast("bigint"))


def exact_minutes_sum(minutes: Column) -> Column:
    """Sum of two-decimal minute values without binary floating-point drift, as DOUBLE.

    The values are summed as DECIMAL(28,2).  A junk cell such as ``99999999999999999999999999h``
    doesn't fit; such values are added as doubles, so they neither stop a total nor vanish.
    """
    fits = F.abs(minutes) < 1e26
    exact = F.sum(F.when(fits, minutes).cast("decimal(28,2)")).cast("double")
    beyond = F.sum(F.when(~fits, minutes.cast("double")))
    return F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)
