"""Approximate reports against exact brute force; models against a direct fit."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitmart import jobs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quantiles_within_rank_error(spark, base):
    exact = jobs.daily_usage_per_owner(spark, base).groupBy("date").agg(
        F.sort_array(F.collect_list("total_minutes")).alias("v"))
    got = {r.date: r for r in jobs.approx_daily_minutes_quantiles(spark, base).collect()}
    for row in exact.collect():
        values, out = row.v, got[row.date]
        n = len(values)
        assert out.n_owners == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == out[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (row.date, name)


def test_distinct_apps_within_five_percent(spark, base):
    fact = jobs.ingest_usage(spark, base).where(F.col("date").isNotNull())
    exact = {r.date: (r.n, r.rows) for r in fact.groupBy("date").agg(
        F.count_distinct("aplikacja").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = jobs.approx_distinct_apps_per_day(spark, base).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.date]
        assert abs(r.approx_apps - n) <= 0.05 * n and r.n_rows == rows


def test_heavy_hitters_complete_and_precise(spark, base):
    fact = jobs.ingest_usage(spark, base)
    per_app = {r.aplikacja: r.t for r in fact.groupBy("aplikacja").agg(F.sum("usage_minutes").alias("t")).collect()}
    total = sum(per_app.values())
    got = {r.aplikacja: r for r in jobs.approx_heavy_hitter_apps(spark, base).collect()}
    must = {a for a, t in per_app.items() if t / total >= 0.01}
    assert must <= set(got)
    for app, r in got.items():
        assert per_app[app] / total >= 0.009
        assert r.total_minutes == pytest.approx(per_app[app], rel=1e-3)
        assert r.share == pytest.approx(per_app[app] / total, rel=1e-3)


def test_regression_matches_direct_least_squares(spark, base):
    timeline = jobs.daily_timeline(spark, base).where("has_usage")
    facts = jobs.fact_habits(spark, base)
    got = jobs.habit_usage_regression(spark, base).collect()
    owners = sorted({r.owner_id for r in got})[:5]
    days = {}
    for r in timeline.where(F.col("owner_id").isin(owners)).collect():
        days.setdefault(r.owner_id, {})[r.date] = r.usage_minutes
    done = {}
    for r in facts.where(F.col("owner_id").isin(owners) & (F.col("result_value") > 0)).collect():
        done.setdefault((r.owner_id, r.habit_name), set()).add(r.date)
    names = {}
    for r in facts.where(F.col("owner_id").isin(owners)).select("owner_id", "habit_name").distinct().collect():
        names.setdefault(r.owner_id, []).append(r.habit_name)
    for owner in owners:
        dates = sorted(days.get(owner, {}))
        terms = sorted(names.get(owner, []), key=lambda n: (n is None, n or ""))
        x = np.array([[1.0] + [1.0 if d in done.get((owner, t), set()) else 0.0 for t in terms] for d in dates])
        y = np.array([days[owner][d] for d in dates])
        rows = {r.term: r for r in got if r.owner_id == owner}
        full_rank = len(dates) >= x.shape[1] and np.linalg.matrix_rank(x) == x.shape[1]
        if not full_rank:
            assert all(r.coefficient is None for r in rows.values())
            continue
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        assert rows["(intercept)"].coefficient == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        for t, c in zip(terms, coef[1:]):
            assert rows[t].coefficient == pytest.approx(c, rel=1e-6, abs=1e-6)


def test_clusters_and_forecast_cover_every_owner(spark, base):
    owners = {r.owner_id for r in jobs.daily_timeline(spark, base).select("owner_id").distinct().collect()}
    clusters = jobs.owner_usage_clusters(spark, base).collect()
    assert {r.owner_id for r in clusters} == owners
    assert all(r.cluster is not None for r in clusters)
    forecast = jobs.usage_forecast(spark, base)
    per_owner = {r.owner_id: r.n for r in forecast.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_owner) == owners and set(per_owner.values()) == {7}
    assert forecast.where(F.col("forecast_minutes") < 0).count() == 0


def _timeline(spark, rows):
    return spark.createDataFrame([(o, d, float(y), h, y > 0) for o, d, y, h in rows],
                                 "owner_id long, date date, usage_minutes double, habit_entries long, has_usage boolean")
