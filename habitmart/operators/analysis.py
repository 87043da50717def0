"""Analyses of the mart: screen time by calendar, daily timelines, habits versus usage.

Design notes for scale:

* Facts are reduced to ``(owner_id, date)`` grain before anything is combined, so the
  two facts never multiply each other.
* Per-owner series are bounded by the calendar (a few thousand days), so windows
  partitioned by owner stay small even for the largest owner.
* Correlations and done/not-done means use per-owner sufficient statistics (counts and
  sums over the days a habit was logged plus the owner's day totals) instead of expanding
  every habit over every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmart.functions import exact_minutes_sum, monday_of
from habitmart.functions.calendar import POLISH_WEEKDAYS, day_bit, day_span, weekday_number
from habitmart.functions.names import with_name_key
from habitmart.plans.calendar import DEFAULT_END, DEFAULT_START


def _in_calendar(date: Column, start: dt.date, end: dt.date) -> Column:
    return (date >= F.lit(start)) & (date < F.lit(end))


def _exact_avg(col: Column) -> Column:
    return exact_minutes_sum(col) / F.count(col)


def usage_by_calendar(fact_usage: DataFrame, calendar: DataFrame) -> DataFrame:
    """Minutes and entries per owner, year, month and app, through the calendar."""
    cal = calendar.select("date", "rok", "miesiac")
    return fact_usage.join(cal, "date", "inner").groupBy("owner_id", "rok", "miesiac", "aplikacja").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("total_minutes"),
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
    )


def owner_month_overview(fact_usage: DataFrame, fact_habits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per owner and calendar month: screen time, apps used, done habit-days and the top app.

    Usage is first summed per (owner, month, app) with map-side partial aggregation, so the
    month rows see one value per app however many days and devices fed it.  The top app is
    the smallest (-minutes, app) pair, an ordinary aggregate rather than a ranking window;
    ties go to the app name in byte order and unnamed apps never win.  Done habit-days count
    distinct (habit, day) pairs with a positive result.  Only days inside the calendar count.
    """
    cal = calendar.select("date", "rok", "miesiac")
    month = ["owner_id", "rok", "miesiac"]
    app = F.col("aplikacja")
    per_app = fact_usage.join(cal, "date", "inner").groupBy(*month, "aplikacja").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("t"))
    usage = per_app.groupBy(*month).agg(
        exact_minutes_sum(F.col("t")).alias("total_minutes"),
        F.count(app).cast("bigint").alias("n_apps"),
        F.min(F.when(app.isNotNull(), F.struct((-F.col("t")).alias("neg_t"), app.alias("app")))).alias("top"),
    )
    done = fact_habits.where((F.col("result_value") > 0) & F.col("date").isNotNull()).select(
        "owner_id", "habit_name", "date").distinct()
    habits = done.join(cal, "date", "inner").groupBy(*month).agg(
        F.count(F.lit(1)).cast("bigint").alias("done_habit_days"))
    out = usage.join(habits, month, "full_outer")
    return out.select(
        *month,
        F.coalesce(F.col("total_minutes"), F.lit(0.0)).alias("total_minutes"),
        F.coalesce(F.col("n_apps"), F.lit(0).cast("bigint")).alias("n_apps"),
        F.coalesce(F.col("done_habit_days"), F.lit(0).cast("bigint")).alias("done_habit_days"),
        F.col("top.app").alias("top_app"),
        (-F.col("top.neg_t")).alias("top_app_minutes"),
    )


def daily_usage_totals(fact_usage: DataFrame) -> DataFrame:
    """(owner_id, date) -> exact minutes, for non-NULL dates."""
    return fact_usage.where(F.col("date").isNotNull()).groupBy("owner_id", "date").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("usage_minutes")
    )


def daily_timeline(fact_usage: DataFrame, fact_habits: DataFrame,
                   start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Gap-free daily rows per owner from its first to last in-calendar fact date.

    Both facts are reduced to (owner, date) and full-outer-joined (both sides arrive
    partitioned on that key, so the join adds no shuffle; the days with usage, which are fewer, are
    held, so neither side is sorted).  Gaps are filled by a window per
    owner over those day rows (at most the calendar's length per owner): each day row also
    emits the empty days up to the owner's next day row.  Each fact is read once.
    """
    usage = daily_usage_totals(fact_usage.where(_in_calendar(F.col("date"), start, end)))
    habits = fact_habits.where(_in_calendar(F.col("date"), start, end)).groupBy("owner_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("habit_entries")
    )
    days = usage.hint("shuffle_hash").join(habits, ["owner_id", "date"], "full_outer")
    w = Window.partitionBy("owner_id").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("date"))
    filled = days.withColumn("until", until).select(
        "owner_id", "usage_minutes", "habit_entries", F.col("date").alias("logged"),
        F.explode(F.sequence(F.col("date"), F.col("until"))).alias("date"),
    )
    on_logged_day = F.col("date") == F.col("logged")
    minutes = F.when(on_logged_day, F.coalesce(F.col("usage_minutes"), F.lit(0.0))).otherwise(F.lit(0.0))
    entries = F.when(on_logged_day, F.coalesce(F.col("habit_entries"), F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint"))
    return filled.select(
        "owner_id", "date", minutes.alias("usage_minutes"), entries.alias("habit_entries"),
        (minutes > 0).alias("has_usage"),
    )


def _habit_names(fact_habits: DataFrame) -> DataFrame:
    return fact_habits.select("owner_id", "habit_name").distinct()


def _on_days(fact_habits: DataFrame, days: DataFrame) -> DataFrame:
    """Habit entries with the values of their day in ``days``; entries of other days are left out.

    Entries are many and reach back for years.  They pass by the few days of their owners, without
    being sorted, before anything is grouped.
    """
    return fact_habits.join(days.hint("shuffle_hash"), ["owner_id", "date"])


def _habit_day_values(entries: DataFrame, *day_values: str) -> DataFrame:
    """(owner, habit, date) -> x = exact sum of non-NULL result values (0 when all are NULL)."""
    return entries.groupBy("owner_id", "habit_name", "date", *day_values).agg(
        F.coalesce(F.sum(F.col("result_value").cast("decimal(28,9)")).cast("double"), F.lit(0.0)).alias("x")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on owner_id and habit_name, a NULL habit name matching a NULL one."""
    r = right.withColumnRenamed("owner_id", "_o").withColumnRenamed("habit_name", "_h")
    cond = (left["owner_id"] == r["_o"]) & left["habit_name"].eqNullSafe(r["_h"])
    return left.join(r, cond, how).drop("_o", "_h")


def _pearson(days: DataFrame, fact_habits: DataFrame, n_name: str) -> DataFrame:
    """Pearson r per owner and habit over ``days`` (owner_id, date, y), x = 0 on unlogged days.

    Only logged days are joined; the unlogged ones, all at x = 0, are merged in with the formula
    for the centred moments of two groups.  Centred moments stay precise where sums of squares
    of large amounts would cancel out.
    """
    ystats = days.groupBy("owner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("y").alias("ymean"), F.var_pop("y").alias("yvar"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"),
    )
    logged = _habit_day_values(_on_days(fact_habits, days), "y")
    xstats = logged.groupBy("owner_id", "habit_name").agg(
        F.count(F.lit(1)).alias("k"), F.avg("x").alias("xmean"), F.avg("y").alias("ylogged"),
        F.var_pop("x").alias("xvar"), F.covar_pop("x", "y").alias("cov"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
    )
    base = _habit_names(fact_habits).join(ystats, "owner_id", "left")
    s = _null_safe_join(base, xstats, "left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    k = F.coalesce(F.col("k"), F.lit(0))
    x_const = F.when(k == n, F.col("xmin") == F.col("xmax")).otherwise(
        (k == 0) | ((F.col("xmin") == 0) & (F.col("xmax") == 0)))
    y_const = F.col("ymin") == F.col("ymax")
    share = k / n  # of the days that are logged
    xvar = share * (F.col("xvar") + F.col("xmean") * F.col("xmean") * (1 - share))
    cov = share * (F.col("cov") + F.col("xmean") * (F.col("ylogged") - F.col("ymean")))
    r = F.try_divide(cov, F.sqrt(xvar) * F.sqrt("yvar"))
    r = F.when((n >= 2) & ~x_const & ~y_const, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return s.select("owner_id", "habit_name", n.alias(n_name), r.alias("r"))


def usage_days(timeline: DataFrame) -> DataFrame:
    return timeline.where(F.col("has_usage")).select("owner_id", "date", F.col("usage_minutes").alias("y"))


def habit_usage_correlation(timeline: DataFrame, fact_habits: DataFrame) -> DataFrame:
    """Per owner and habit: Pearson r of the day's habit total against the day's minutes."""
    return _pearson(usage_days(timeline), fact_habits, "n_days")


def lagged_habit_usage_correlation(timeline: DataFrame, fact_habits: DataFrame) -> DataFrame:
    """Per owner and habit: r of the habit total on day d against minutes on day d + 1."""
    d = usage_days(timeline)
    nxt = d.select("owner_id", F.date_sub("date", 1).alias("date"), F.col("y").alias("y_next"))
    pairs = d.join(nxt, ["owner_id", "date"], "inner").select("owner_id", "date", F.col("y_next").alias("y"))
    return _pearson(pairs, fact_habits, "n_pairs")


def _done_versus_not(d: DataFrame, fact_habits: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Mean minutes on days a habit was done versus not done, per owner, habit and ``keys``.

    ``d`` holds (owner_id, date, y, *keys).  Only the done days are joined to the usage
    days; the not-done side comes from the owner's totals minus the done sums, so no habit
    is ever expanded over every day.
    """
    totals = d.groupBy("owner_id", *keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), exact_minutes_sum(F.col("y")).alias("sy"))
    done = fact_habits.where(F.col("result_value") > 0).select("owner_id", "habit_name", "date")
    done_stats = _on_days(done, d).distinct().groupBy("owner_id", "habit_name", *keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_done"),
        exact_minutes_sum(F.col("y")).alias("s_done"),
    )
    base = _habit_names(fact_habits).join(totals, "owner_id", how)
    if keys:
        r = done_stats.select(*[F.col(c).alias("_" + c) for c in ("owner_id", "habit_name", *keys)],
                              "n_done", "s_done")
        cond = (base["owner_id"] == r["_owner_id"]) & base["habit_name"].eqNullSafe(r["_habit_name"])
        for k in keys:
            cond = cond & (base[k] == r["_" + k])
        s = base.join(r, cond, "left").drop(*["_" + c for c in ("owner_id", "habit_name", *keys)])
    else:
        s = _null_safe_join(base, done_stats, "left")
    zero = F.lit(0).cast("bigint")
    n_done = F.coalesce(F.col("n_done"), zero)
    n_not = F.coalesce(F.col("n"), zero) - n_done
    s_done = F.coalesce(F.col("s_done"), F.lit(0.0))
    mean_done = F.when(n_done > 0, s_done / n_done)
    mean_not = F.when(n_not > 0, F.round(F.col("sy") - s_done, 2) / n_not)
    return s.select(
        "owner_id", "habit_name", *keys, n_done.alias("n_done"), n_not.alias("n_not"),
        mean_done.alias("mean_done"), mean_not.alias("mean_not"), (mean_done - mean_not).alias("diff"),
    )


def habit_effect_on_usage(timeline: DataFrame, fact_habits: DataFrame) -> DataFrame:
    """Mean minutes on usage days a habit was done versus not done."""
    return _done_versus_not(usage_days(timeline), fact_habits, [], "left")


def habit_effect_across_owners(timeline: DataFrame, fact_habits: DataFrame) -> DataFrame:
    """Mean difference in screen time that goes with a habit, over all owners who have it.

    Spellings of a name are one habit.  Every owner with days both with and without the habit
    has one difference, so each weighs the same; ``std_error`` says how far to trust the mean.
    """
    keyed = with_name_key(fact_habits, "habit_name", "habit_key")
    effects = habit_effect_on_usage(timeline, keyed.select("owner_id", "date", F.col("habit_key").alias("habit_name"), "result_value"))
    return effects.where(F.col("diff").isNotNull()).groupBy(F.col("habit_name").alias("habit_key")).agg(
        F.count(F.lit(1)).alias("n_owners"), F.avg("diff").alias("mean_diff"),
        (F.stddev_samp("diff") / F.sqrt(F.count(F.lit(1)))).alias("std_error"))


def habit_usage_by_weekday(timeline: DataFrame, fact_habits: DataFrame) -> DataFrame:
    """Per owner, habit and weekday: mean minutes on done versus not-done usage days.

    Shows whether a habit's link to screen time depends on the day of the week (a workout
    may shorten a Sunday but not a Monday).  One row per habit and per weekday on which the
    owner has usage days; weekdays run 0 = Sunday to 6 = Saturday, as in the calendar.
    """
    d = usage_days(timeline).withColumn("dzien_tygodnia_num", weekday_number(F.col("date")))
    out = _done_versus_not(d, fact_habits, ["dzien_tygodnia_num"], "inner")
    return out.select(
        "owner_id", "habit_name", "dzien_tygodnia_num",
        F.element_at(F.array(*[F.lit(n) for n in POLISH_WEEKDAYS]),
                     (F.col("dzien_tygodnia_num") + 1).cast("int")).alias("dzien_tygodnia"),
        "n_done", "n_not", "mean_done", "mean_not", "diff",
    )


def daily_usage_per_owner(fact_usage: DataFrame) -> DataFrame:
    """Minutes, apps and devices per owner and day.

    The days of an app or a device are gathered as the bits of one number for each span of 64 days.
    That takes far less memory than a row for each of its days, and names are left behind early.
    """
    date, none = F.col("date"), F.lit(None)
    bit, span = day_bit(date), (day_span(date) * 64).cast("int")
    parts = F.array(
        F.struct(F.lit("day").alias("part"), none.cast("string").alias("name"), F.unix_date(date).alias("start"),
                 F.lit(1).cast("bigint").alias("days"), F.col("usage_minutes").alias("minutes")),
        *(F.struct(F.lit(part).alias("part"), F.col(name).alias("name"), span.alias("start"), bit.alias("days"), none.cast("double").alias("minutes"))
          for part, name in (("app", "aplikacja"), ("device", "urzadzenie"))),
    )
    found = fact_usage.where(date.isNotNull()).select("owner_id", F.inline(parts)).where((F.col("part") == "day") | F.col("name").isNotNull())
    gathered = found.groupBy("owner_id", "part", "name", "start").agg(
        F.bit_or("days").alias("days"), exact_minutes_sum(F.col("minutes")).alias("minutes"))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("days", i) == 1)
    dated = gathered.select("owner_id", "part", "start", "minutes", F.explode(places).alias("place"))
    return dated.groupBy("owner_id", F.date_from_unix_date(F.col("start") + F.col("place")).alias("date")).agg(
        F.max("minutes").alias("total_minutes"),  # the only one of the day
        F.count_if(F.col("part") == "app").alias("n_apps"),
        F.count_if(F.col("part") == "device").alias("n_devices"),
    )


def top_apps_per_owner(fact_usage: DataFrame, k: int = 5) -> DataFrame:
    """Each owner's ``k`` apps with the most minutes (ties by app name, byte order)."""
    per_app = fact_usage.groupBy("owner_id", "aplikacja").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("total_minutes"))
    w = Window.partitionBy("owner_id").orderBy(F.desc("total_minutes"), F.asc("aplikacja"))
    return per_app.withColumn("rank", F.row_number().over(w).cast("bigint")).where(
        F.col("rank") <= k).select("owner_id", "rank", "aplikacja", "total_minutes")


def weekday_usage_profile(timeline: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(n) for n in POLISH_WEEKDAYS])
    return timeline.withColumn("dzien_tygodnia_num", weekday_number(F.col("date"))).groupBy(
        "owner_id", "dzien_tygodnia_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        _exact_avg(F.col("usage_minutes")).alias("avg_minutes"),
    ).select(
        "owner_id", "dzien_tygodnia_num",
        F.element_at(names, (F.col("dzien_tygodnia_num") + 1).cast("int")).alias("dzien_tygodnia"),
        "n_days", "avg_minutes",
    )


def device_share(fact_usage: DataFrame) -> DataFrame:
    per_device = fact_usage.groupBy("owner_id", "urzadzenie").agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("t"))
    owner_total = per_device.groupBy("owner_id").agg(exact_minutes_sum(F.col("t")).alias("owner_t"))
    return per_device.join(owner_total, "owner_id").select(
        "owner_id", "urzadzenie", F.col("t").alias("total_minutes"),
        F.when(F.col("owner_t") != 0, F.col("t") / F.col("owner_t")).alias("share"),
    )


def app_reach(fact_usage: DataFrame) -> DataFrame:
    return fact_usage.groupBy("aplikacja").agg(
        F.count_distinct("owner_id").cast("bigint").alias("n_owners"),
        exact_minutes_sum(F.col("usage_minutes")).alias("total_minutes"),
    )


def monthly_habit_summary(fact_habits: DataFrame) -> DataFrame:
    d = F.col("date")
    return fact_habits.where(d.isNotNull()).groupBy(
        "owner_id", "habit_name", F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
        F.count_distinct("date").cast("bigint").alias("n_days"),
        F.sum("result_value").alias("total_value"),
    )


def _done_runs(fact_habits: DataFrame) -> DataFrame:
    """(owner_id, habit_name, s, e): runs of consecutive done days, cut where a span of 64 days ends.

    Done days are gathered as the bits of one number for each span, which takes far less memory
    than a row for each day.
    """
    done = fact_habits.where((F.col("result_value") > 0) & F.col("date").isNotNull())
    spans = done.groupBy("owner_id", "habit_name", day_span(F.col("date")).alias("span")).agg(F.bit_or(day_bit(F.col("date"))).alias("days"))
    days, places = F.col("days"), F.sequence(F.lit(0), F.lit(63))
    firsts = days.bitwiseAND(F.bitwise_not(F.shiftleft(days, 1)))
    lasts = days.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(days, 1)))
    marked = spans.select("owner_id", "habit_name", "span", firsts.alias("firsts"), lasts.alias("lasts"))
    runs = F.arrays_zip(F.filter(places, lambda i: F.getbit("firsts", i) == 1).alias("s"), F.filter(places, lambda i: F.getbit("lasts", i) == 1).alias("e"))
    start = F.date_from_unix_date((F.col("span") * 64).cast("int"))
    return marked.select("owner_id", "habit_name", start.alias("start"), F.explode(runs).alias("run")).select(
        "owner_id", "habit_name", F.date_add("start", F.col("run.s")).alias("s"), F.date_add("start", F.col("run.e")).alias("e"))


def habit_streaks(fact_habits: DataFrame) -> DataFrame:
    """Longest (earliest on ties) and latest runs of consecutive done days."""
    w = Window.partitionBy("owner_id", "habit_name").orderBy("s")
    parts = _done_runs(fact_habits).withColumn("goes_on", F.lag("e").over(w) == F.date_sub("s", 1))
    runs = parts.withColumn("grp", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(w)).groupBy("owner_id", "habit_name", "grp").agg(
        F.min("s").alias("s"), F.max("e").alias("e")).withColumn("len", (F.date_diff("e", "s") + 1).cast("bigint"))
    best = runs.groupBy("owner_id", "habit_name").agg(
        F.max(F.struct(F.col("len"), (-F.unix_date("s")).alias("neg_start"), F.col("s"), F.col("e"))).alias("longest"),
        F.max(F.struct(F.col("e"), F.col("len"))).alias("latest"),
    )
    return best.select(
        "owner_id", "habit_name",
        F.col("longest.len").alias("longest_streak"),
        F.col("longest.s").alias("longest_start"), F.col("longest.e").alias("longest_end"),
        F.col("latest.len").alias("current_streak"), F.col("latest.e").alias("last_done"),
    )


def habit_completion_rate(fact_habits: DataFrame) -> DataFrame:
    d = F.col("date")
    stats = fact_habits.where(d.isNotNull()).groupBy("owner_id", "habit_name").agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_distinct(F.when(F.col("result_value") > 0, d)).cast("bigint").alias("done_days"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return stats.select(
        "owner_id", "habit_name", "first_date", "last_date", span.alias("span_days"), "done_days",
        (F.col("done_days") / span).alias("rate"),
    )


def measurable_habit_stats(fact_habits: DataFrame) -> DataFrame:
    v = F.col("result_value")
    return fact_habits.where((F.col("type_label") == "Mierzalny") & v.isNotNull()).groupBy(
        "owner_id", "habit_name", "habit_unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.median(v).alias("median_value"),
    )


def rolling_7day_usage(timeline: DataFrame) -> DataFrame:
    w = Window.partitionBy("owner_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return timeline.select(
        "owner_id", "date", F.col("usage_minutes").alias("minutes"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("n_days"),
        F.avg("usage_minutes").over(w).alias("avg_7d"),
    )


def usage_week_over_week(timeline: DataFrame) -> DataFrame:
    weekly = timeline.groupBy("owner_id", monday_of(F.col("date")).alias("week_start")).agg(
        exact_minutes_sum(F.col("usage_minutes")).alias("total_minutes"))
    w = Window.partitionBy("owner_id").orderBy("week_start")
    prev = F.lag(F.struct("week_start", "total_minutes")).over(w)
    with_prev = weekly.withColumn("p", prev)
    prev_minutes = F.when(F.col("p.week_start") == F.date_sub("week_start", 7), F.col("p.total_minutes"))
    return with_prev.select(
        "owner_id", "week_start", "total_minutes", prev_minutes.alias("prev_minutes"),
        (F.col("total_minutes") - prev_minutes).alias("change"),
    )


def usage_anomaly_days(timeline: DataFrame, k: float = 3.0) -> DataFrame:
    """Days above median + k * MAD of the owner's daily minutes (and above zero)."""
    med = timeline.groupBy("owner_id").agg(F.median("usage_minutes").alias("median"))
    dev = timeline.join(med, "owner_id").withColumn("dev", F.abs(F.col("usage_minutes") - F.col("median")))
    mad = dev.groupBy("owner_id").agg(F.median("dev").alias("mad"))
    return dev.join(mad, "owner_id").where(
        (F.col("usage_minutes") > F.col("median") + k * F.col("mad")) & (F.col("usage_minutes") > 0)
    ).select("owner_id", "date", F.col("usage_minutes").alias("minutes"), "median", "mad")


def owner_activity_summary(snapshot_files: DataFrame, fact_usage: DataFrame, fact_habits: DataFrame) -> DataFrame:
    from habitmart.sources.snapshots import candidate_snapshots, latest_snapshot

    cands = candidate_snapshots(snapshot_files)
    counts = cands.groupBy("owner_id").agg(
        F.sum(F.when(F.col("source") == "habits", 1).otherwise(0)).cast("bigint").alias("n_backups"),
        F.sum(F.when(F.col("source") == "usage", 1).otherwise(0)).cast("bigint").alias("n_exports"),
    )
    chosen = latest_snapshot(cands).groupBy("owner_id").agg(
        F.max(F.when(F.col("source") == "habits", F.col("modification_time"))).alias("latest_backup"),
        F.max(F.when(F.col("source") == "usage", F.col("modification_time"))).alias("latest_export"),
    )
    usage = fact_usage.groupBy("owner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("usage_rows"),
        exact_minutes_sum(F.col("usage_minutes")).alias("total_minutes"))
    habit_rows = fact_habits.groupBy("owner_id").agg(F.count(F.lit(1)).cast("bigint").alias("habit_rows"))
    owners = snapshot_files.select("owner_id").distinct()
    zero = F.lit(0).cast("bigint")
    out = owners.join(counts, "owner_id", "left").join(chosen, "owner_id", "left").join(
        habit_rows, "owner_id", "left").join(usage, "owner_id", "left")
    return out.select(
        "owner_id", F.coalesce("n_backups", zero).alias("n_backups"),
        F.coalesce("n_exports", zero).alias("n_exports"), "latest_backup", "latest_export",
        F.coalesce("habit_rows", zero).alias("habit_rows"), F.coalesce("usage_rows", zero).alias("usage_rows"),
        F.coalesce(F.col("total_minutes"), F.lit(0.0)).alias("total_minutes"),
    )
