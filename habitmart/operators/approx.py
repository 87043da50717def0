"""Approximate reports over all owners, built on mergeable sketches.

``percentile_approx`` and the DataSketches HLL sketch (``hll_sketch_agg``) aggregate
partially on every executor and merge small sketches, so a date shared by millions of owners
never forms one large group.  HLL sketches keep exact hash coupons while a group is small
and switch to registers when it grows, so small days are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmart.functions import exact_minutes_sum
from habitmart.operators.analysis import daily_usage_per_owner

QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_minutes_quantiles(fact_usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: owners and approximate p50, p90, p99 of owners' daily minutes.

    With ``accuracy`` A the rank error is at most n / A (0.01 % of owners at the default).
    """
    per_owner = daily_usage_per_owner(fact_usage)
    q = F.percentile_approx("total_minutes", list(QUANTILES), accuracy)
    return per_owner.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_owners"), q.alias("q")
    ).select(
        "date", "n_owners",
        F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99"),
    )


def approx_distinct_apps_per_day(fact_usage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per date: HLL estimate of distinct apps and the exact number of rows.

    ``lg_config_k`` = 14 gives a relative standard error of about 0.8 % on large days.
    """
    sketch = F.hll_sketch_agg(F.col("aplikacja"), lg_config_k)
    return fact_usage.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("approx_apps"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def approx_heavy_hitter_apps(fact_usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Apps holding at least ``min_share`` of all minutes.

    Per-app totals are a hash aggregate with map-side combining, so the answer is exact
    (well inside the allowed error) at the cost of one shuffle of per-app partial sums.  The
    grand total is a scalar subquery over those totals: computed once and inlined as a
    value, with no join.
    """
    per_app = fact_usage.groupBy("aplikacja").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("t"))
    all_t = per_app.select(exact_minutes_sum(F.col("t"))).scalar()
    share = F.try_divide("t", all_t)
    return per_app.where((all_t > 0) & (share >= min_share)).select(
        "aplikacja", F.col("t").alias("total_minutes"), share.alias("share"))
