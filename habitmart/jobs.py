"""Runnable jobs and reports over a folder of snapshot tables.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds the tables
``snapshot_files``, ``backup_habits``, ``backup_repetitions`` and ``export_rows`` as
``<name>.parquet``, and returns a DataFrame.  Jobs that publish tables write them under a
fresh folder inside the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitmart.operators import analysis, approx, dimensions, history, models
from habitmart.operators import habits as habit_ops
from habitmart.operators import quality
from habitmart.operators import usage as usage_ops
from habitmart.plans import calendar as calendar_plan
from habitmart.plans import audit_history, full_build, inbox
from habitmart.plans import ingest as ingest_plan
from habitmart.plans.erasure import ErasableMart
from habitmart.plans.mart import (
    CALENDAR_TABLE,
    FACT_HABITS_TABLE,
    FACT_USAGE_TABLE,
    MartParams,
    StopRequested,
    build_mart as build_mart_tables,
    mart_row_counts as mart_row_count_frame,
)
from habitmart.plans.store import MartStore
from habitmart.plans.usage_history import UsageHistory
from habitmart.plans.workspace import run_folder
from habitmart.sources import decoders
from habitmart.sources import snapshots as snap


def _tables(spark: SparkSession, base_dir: str) -> snap.SnapshotTables:
    return snap.read_snapshot_tables(spark, base_dir)


# -- sources and snapshot choice ---------------------------------------------------------
def discover_backups(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.discover_backups(_tables(spark, base_dir).snapshot_files)


def discover_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.discover_exports(_tables(spark, base_dir).snapshot_files)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.latest_snapshot(snap.candidate_snapshots(_tables(spark, base_dir).snapshot_files))


def scan_backup_habits(spark: SparkSession, base_dir: str) -> DataFrame:
    return habit_ops.scan_backup_habits(_tables(spark, base_dir))


def scan_backup_repetitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return habit_ops.scan_backup_repetitions(_tables(spark, base_dir))


def scan_usage_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_ops.scan_usage_exports(usage_ops.chosen_first_sheet(_tables(spark, base_dir)))


# -- habit steps ------------------------------------------------------------------------
def filter_active_habits(spark: SparkSession, base_dir: str) -> DataFrame:
    active = habit_ops.filter_active_habits(habit_ops.scan_backup_habits(_tables(spark, base_dir)))
    return active.select("owner_id", "file_id", "id", "name", "type", "unit")


def join_habit_repetitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return habit_ops.join_habit_repetitions(t.backup_habits, t.backup_repetitions)


def epoch_ms_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    from habitmart.functions import epoch_ms_to_date as to_date

    reps = _tables(spark, base_dir).backup_repetitions
    return reps.select("file_id", "habit", "timestamp", to_date(F.col("timestamp")).alias("date"))


def label_habit_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return habit_ops.label_habit_type(_tables(spark, base_dir).backup_habits)


def scale_habit_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return habit_ops.scale_habit_value(habit_ops.join_habit_repetitions(t.backup_habits, t.backup_repetitions))


def ingest_habits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged habit extract (Parquet) of every owner's newest backup, read back.

    The number of extracted rows is written beside it.
    """
    folder = run_folder(spark, "ingest")
    return ingest_plan.ingest_habits(spark, _tables(spark, base_dir), f"{folder}/raw_habits").extract


# -- usage steps ------------------------------------------------------------------------
def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_ops.normalize_headers(usage_ops.chosen_first_sheet(_tables(spark, base_dir)))


def drop_total_column(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = usage_ops.scan_usage_exports(usage_ops.chosen_first_sheet(_tables(spark, base_dir)))
    return usage_ops.drop_total_column(cells)


def unpivot_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_ops.unpivot_usage(usage_ops.chosen_first_sheet(_tables(spark, base_dir)))


def normalize_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    from habitmart.functions import duration_minutes

    sheet = usage_ops.first_sheet(_tables(spark, base_dir).export_rows)
    cells = usage_ops.explode_cells(sheet, "file_id", "row_no")
    days = cells.where(usage_ops.is_day_cell(F.col("position"), F.col("header")))
    return days.select("file_id", "row_no", "position", "cell", duration_minutes(F.col("cell")).alias("minutes"))


def normalize_polish_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    from habitmart.functions import polish_header_date, polish_header_iso_text

    h = F.col("header")
    headers = quality.day_headers(_tables(spark, base_dir).export_rows)
    return headers.select(
        "file_id", "position", "header",
        polish_header_iso_text(h).alias("iso_text"), polish_header_date(h).alias("date"),
    )


def ingest_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged usage extract (Parquet) of every owner's newest export, read back.

    Written beside it: rows before and after the positive filter, and the quarantine list of
    exports that can't feed the extract, such as those without a device column.
    """
    folder = run_folder(spark, "ingest")
    tables = _tables(spark, base_dir)
    unusable = quality.quarantine_unreadable_snapshots(tables).where(F.col("source") == snap.USAGE_SOURCE)
    unusable.write.parquet(f"{folder}/quarantine")
    return ingest_plan.ingest_usage(spark, tables, f"{folder}/raw_usage").extract


# -- mart ---------------------------------------------------------------------------------
def _raw_extracts(spark: SparkSession, base_dir: str, folder: str, fmt: str = "parquet"):
    tables = _tables(spark, base_dir)
    habits = ingest_plan.ingest_habits(spark, tables, f"{folder}/raw_habits", fmt)
    usage = ingest_plan.ingest_usage(spark, tables, f"{folder}/raw_usage", fmt)
    return usage.extract, habits.extract


def fact_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``fact_stayfree`` (replacing it) and return its published rows."""
    folder = run_folder(spark, "mart")
    raw = usage_ops.ingest_usage(_tables(spark, base_dir))
    store = MartStore(spark, folder)
    store.replace(FACT_USAGE_TABLE, usage_ops.fact_usage(raw))
    return store.read(FACT_USAGE_TABLE)


def fact_habits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``fact_habits`` (replacing it) and return its published rows."""
    folder = run_folder(spark, "mart")
    raw = habit_ops.ingest_habits(_tables(spark, base_dir))
    store = MartStore(spark, folder)
    store.replace(FACT_HABITS_TABLE, habit_ops.fact_habits(raw, MartParams().divider))
    return store.read(FACT_HABITS_TABLE)


def _built_mart(spark: SparkSession, base_dir: str) -> tuple[DataFrame, MartStore]:
    """Ingest both sources, build and publish the mart: (row-count audit, its store)."""
    folder = run_folder(spark, "mart")
    raw_usage, raw_habits = _raw_extracts(spark, base_dir, f"{folder}/staged")
    store = MartStore(spark, f"{folder}/mart")
    return build_mart_tables(spark, raw_usage, raw_habits, store), store


def dim_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar that a mart run over the snapshots publishes."""
    return _built_mart(spark, base_dir)[1].read(CALENDAR_TABLE)


def date_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days of the calendar that a mart run over the snapshots publishes."""
    return dim_calendar(spark, base_dir).select(F.col("date").alias("datum"))


def build_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest both sources, build and publish the mart, return its row-count audit."""
    return _built_mart(spark, base_dir)[0]


def mart_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the three mart tables, written as an audit table and read back."""
    t = _tables(spark, base_dir)
    params = MartParams()
    return _written(spark, mart_row_count_frame(
        usage_ops.fact_usage(usage_ops.ingest_usage(t)),
        habit_ops.fact_habits(habit_ops.ingest_habits(t), params.divider),
        calendar_plan.dim_calendar(spark, params.start, params.end),
    ), "mart-audit")


def habit_extract_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.habit_extract_count(habit_ops.ingest_habits(_tables(spark, base_dir)))


def usage_reduction_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.usage_reduction_stats(
        usage_ops.usage_cells(usage_ops.unpivot_usage(usage_ops.chosen_first_sheet(t)))
    )


def _published(spark: SparkSession, name: str, frame: DataFrame, **reports: DataFrame) -> DataFrame:
    """``frame`` and its ``reports`` published as mart tables; the published rows of ``frame``."""
    store = MartStore(spark, run_folder(spark, "mart"))
    run = store.new_run()
    for table, rows in {name: frame, **reports}.items():
        run.write(table, rows)
    store.publish(run)
    return store.read(name)


def dim_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``dim_app``: one name for all spellings of an app."""
    return _published(spark, "dim_app", dimensions.dim_app(_facts(spark, base_dir)[0]))


def dim_habit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``dim_habit``: each habit's versions and when they held."""
    return _published(spark, "dim_habit", dimensions.dim_habit(_tables(spark, base_dir)))


def fact_unlocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``fact_unlocks``: how often each app was opened per day, and the cells that don't say."""
    t = _tables(spark, base_dir)
    return _published(spark, "fact_unlocks", history.fact_unlocks(t), unreadable_unlocks=history.unreadable_unlocks(t))


def mart_audit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of both fact tables as a build would have found them at the start of each month."""
    return _written(spark, audit_history.mart_audit_history(_tables(spark, base_dir)), "audit-history")


def decode_backup_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both tables of all raw backup files in one; unreadable files are listed beside it."""
    decoded = _decoded(spark, base_dir, snap.HABITS_SOURCE, decoders.decode_backups)
    habits = decoders.backup_habits(decoded).withColumn("table_name", F.lit("habits"))
    both = habits.unionByName(decoders.backup_repetitions(decoded).withColumn("table_name", F.lit("repetitions")), allowMissingColumns=True)
    return both.select("file_id", "owner_id", "table_name", *(n for n, _ in decoders.HABIT_COLUMNS + decoders.REPETITION_COLUMNS))


def decode_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cells of all raw export files; unreadable files are listed beside it."""
    decoded = _decoded(spark, base_dir, snap.USAGE_SOURCE, decoders.decode_exports)
    return usage_ops.explode_cells(decoders.export_rows(decoded), "file_id", "owner_id", "sheet_no", "row_no")


def _decoded(spark: SparkSession, base_dir: str, source: str, decode) -> DataFrame:
    files = spark.read.parquet(f"{base_dir.rstrip('/')}/raw_snapshots.parquet").where(F.col("source") == source)
    decoded = _written(spark, decode(files), f"decoded-{source}")
    _written(spark, decoded.where("error IS NOT NULL").select("file_id", "owner_id", "error"), f"undecoded-{source}")
    return decoded


def inbox_to_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the raw files that have arrived into the mart; what each chosen file gave it."""
    arrived = spark.read.parquet(f"{base_dir.rstrip('/')}/raw_snapshots.parquet")
    return inbox.take_in(spark, _tables(spark, base_dir), arrived, MartStore(spark, run_folder(spark, "mart")))


# -- quality ------------------------------------------------------------------------------
def validate_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_exports(_tables(spark, base_dir).export_rows)


def quarantine_unreadable_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen snapshots that can't feed the mart, written as a quarantine list and read back."""
    return _written(spark, quality.quarantine_unreadable_snapshots(_tables(spark, base_dir)), "quarantine")


def backup_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.backup_quality_report(t.backup_habits, t.backup_repetitions)


def orphan_repetitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.orphan_repetitions(t.backup_habits, t.backup_repetitions)


def duplicate_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_sheet_rows(_tables(spark, base_dir).export_rows)


def total_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.total_column_check(_tables(spark, base_dir).export_rows)


def day_header_parse_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.day_header_parse_stats(_tables(spark, base_dir).export_rows)


def snapshot_time_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.snapshot_time_anomalies(_tables(spark, base_dir))


def out_of_calendar_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.out_of_calendar_facts(
        usage_ops.ingest_usage(t), habit_ops.fact_habits(habit_ops.ingest_habits(t))
    )


# -- analyses of the mart -------------------------------------------------------------
def _facts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fact_usage, fact_habits) of the newest snapshots, as lazy frames."""
    t = _tables(spark, base_dir)
    return (
        usage_ops.fact_usage(usage_ops.ingest_usage(t)),
        habit_ops.fact_habits(habit_ops.ingest_habits(t), MartParams().divider),
    )


def _written(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to a fresh folder in the shared folder and read back.

    Used where a plan consumes the same intermediate in several branches: they then read
    Parquet instead of re-deriving it from the snapshots, and the lineage is cut.
    """
    path = run_folder(spark, purpose)
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _lazy_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily timeline over the configured calendar, each fact read once."""
    usage, habits = _facts(spark, base_dir)
    params = MartParams()
    return analysis.daily_timeline(usage, habits, params.start, params.end)


def _written_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, _lazy_timeline(spark, base_dir), "timeline")


def _timeline(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(daily timeline, fact_habits), both written once, for analyses that combine them."""
    usage, habits = _facts(spark, base_dir)
    habits = _written(spark, habits, "fact-habits")
    params = MartParams()
    timeline = _written(spark, analysis.daily_timeline(usage, habits, params.start, params.end), "timeline")
    return timeline, habits


def usage_by_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    usage, _ = _facts(spark, base_dir)
    params = MartParams()
    calendar = calendar_plan.dim_calendar(spark, params.start, params.end)
    return analysis.usage_by_calendar(usage, calendar)


def owner_month_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    usage, habits = _facts(spark, base_dir)
    params = MartParams()
    calendar = calendar_plan.dim_calendar(spark, params.start, params.end)
    return analysis.owner_month_overview(usage, habits, calendar)


def daily_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lazy_timeline(spark, base_dir)


def habit_usage_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_usage_correlation(*_timeline(spark, base_dir))


def lagged_habit_usage_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.lagged_habit_usage_correlation(*_timeline(spark, base_dir))


def habit_effect_on_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_effect_on_usage(*_timeline(spark, base_dir))


def habit_effect_across_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_effect_across_owners(*_timeline(spark, base_dir))


def habit_goal_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    params = MartParams()
    return habit_ops.habit_goal_attainment(_tables(spark, base_dir), params.start, params.end, params.divider)


def habit_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    params = MartParams()
    return habit_ops.habit_survival(_tables(spark, base_dir), params.start, params.end, params.divider)


def habit_usage_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_usage_by_weekday(*_timeline(spark, base_dir))


def daily_usage_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.daily_usage_per_owner(_facts(spark, base_dir)[0])


def top_apps_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.top_apps_per_owner(_facts(spark, base_dir)[0], 5)


def weekday_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.weekday_usage_profile(_lazy_timeline(spark, base_dir))


def device_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.device_share(_facts(spark, base_dir)[0])


def app_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.app_reach(_facts(spark, base_dir)[0])


def monthly_habit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.monthly_habit_summary(_facts(spark, base_dir)[1])


def habit_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_streaks(_facts(spark, base_dir)[1])


def habit_completion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.habit_completion_rate(_facts(spark, base_dir)[1])


def measurable_habit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.measurable_habit_stats(_facts(spark, base_dir)[1])


def rolling_7day_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.rolling_7day_usage(_lazy_timeline(spark, base_dir))


def usage_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.usage_week_over_week(_lazy_timeline(spark, base_dir))


def usage_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.usage_anomaly_days(_written_timeline(spark, base_dir))


def owner_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    usage, habits = _facts(spark, base_dir)
    return analysis.owner_activity_summary(_tables(spark, base_dir).snapshot_files, usage, habits)


def approx_daily_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_minutes_quantiles(_facts(spark, base_dir)[0])


def approx_distinct_apps_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_apps_per_day(_facts(spark, base_dir)[0])


def approx_heavy_hitter_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_apps(_facts(spark, base_dir)[0])


def habit_usage_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.habit_usage_regression(*_timeline(spark, base_dir))


def owner_usage_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.owner_usage_clusters(_written_timeline(spark, base_dir))


def _covered_days_and_habits(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(minutes of every day that some export covers, fact_habits)."""
    t, params = _tables(spark, base_dir), MartParams()
    habits = habit_ops.fact_habits(habit_ops.ingest_habits(t), params.divider)
    return _written(spark, history.covered_day_minutes(t, params.start, params.end), "covered-days"), habits


def usage_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    params = MartParams()
    timeline = models.known_timeline(*_covered_days_and_habits(spark, base_dir), params.start, params.end)
    return models.usage_forecast(_written(spark, timeline, "timeline"))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast a known week for each owner; published with the mean errors of the forecast."""
    params = MartParams()
    covered, habits = _covered_days_and_habits(spark, base_dir)
    tested = models.with_test_week(covered)
    timeline = _written(spark, models.timeline_before_test(tested, habits, params.start, params.end), "timeline")
    backtest = _written(spark, models.forecast_backtest(tested, timeline), "backtest")
    return _published(spark, "forecast_backtest", backtest, forecast_errors=models.forecast_errors(backtest))


# -- history across all snapshots ---------------------------------------------------------
def backup_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.backup_diff(_tables(spark, base_dir))


def habit_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.habit_renames(_tables(spark, base_dir))


def snapshot_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which old backups and exports could be deleted; nothing is deleted here."""
    params = MartParams()
    return history.snapshot_cleanup(_tables(spark, base_dir), params.start, params.end)


def export_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.export_coverage_gaps(_tables(spark, base_dir))


def usage_history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """All exports merged into a new usage history; later merges take in only what is new."""
    merged = UsageHistory(spark, run_folder(spark, "usage-history"))
    merged.merge(_tables(spark, base_dir))
    return merged.read()


# -- whole runs -------------------------------------------------------------------------
def snapshots_to_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots -> staged extracts -> published mart and quarantine list; the audit rows."""
    return full_build.snapshots_to_mart(spark, _tables(spark, base_dir), run_folder(spark, "mart"))


def erase_owner(spark: SparkSession, base_dir: str, owner_id: int = 7700000000001) -> DataFrame:
    """Build every table of the mart, then erase one owner from all of them; the rows this took."""
    mart = ErasableMart(spark, run_folder(spark, "mart"))
    mart.refresh(_tables(spark, base_dir))
    return mart.erase(owner_id)


def mart_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A build stopped after its first table, then run again: the restarted run's audit."""
    root = run_folder(spark, "mart")
    tables = _tables(spark, base_dir)
    try:
        full_build.snapshots_to_mart(spark, tables, root, stop_after=1)
    except StopRequested:
        pass
    return full_build.snapshots_to_mart(spark, tables, root)


def staged_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both extracts staged as CSV and read back typed; returns the usage extract."""
    folder = run_folder(spark, "staged")
    tables = _tables(spark, base_dir)
    habits = ingest_plan.ingest_habits(spark, tables, f"{folder}/raw_habits.csv", "csv")
    read, written = habits.extract.count(), habits.counts["extracted_rows"]
    if read != written:
        raise ValueError(f"the staged habit extract has {read} rows; {written} were written")
    return ingest_plan.ingest_usage(spark, tables, f"{folder}/raw_usage.csv", "csv").extract


def replace_mart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """``fact_stayfree`` written twice in a row, then read: one copy of fact_usage."""
    store = MartStore(spark, run_folder(spark, "mart"))
    facts = usage_ops.fact_usage(usage_ops.ingest_usage(_tables(spark, base_dir)))
    store.replace(FACT_USAGE_TABLE, facts)
    store.replace(FACT_USAGE_TABLE, facts)
    return store.read(FACT_USAGE_TABLE)
