"""Runnable jobs: one function per query, taking (spark, tables_dir).

``tables_dir`` is the folder holding the stored tables (``bronze_users``,
``bronze_transactions``, ``bronze_app_events``, ``upload_lines``).  Each job
reads what it needs, composes the operators and returns a lazy DataFrame;
jobs that write (refreshes, loads, exports, streams) write under the shared
folder named by the session's ``spark.checkpoint.dir`` and return a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import (churn, clean, faults, forecast, graph, history, lateness, metrics, outliers, profile, rejects, reports,
                                rule_effects, sessions, slices, synth)
from paytrail.plans import daily, faulty, ingest, medallion, report, upserts, validation, views, warehouse
from paytrail.plans.store import VersionedStore, short_key
from paytrail import schemas
from paytrail.session import checkpoint_root, prepare_session, workspace
from paytrail.streaming import dashboard, streams
from paytrail.sources import export_csv, upload_csv
from paytrail.sources.tables import Bronze, read_bronze, read_table, read_upload_lines


def _bronze(spark: SparkSession, tables_dir: str) -> Bronze:
    prepare_session(spark)
    return read_bronze(spark, tables_dir)


def _feed(spark: SparkSession, tables_dir: str, short: str) -> DataFrame:
    """A live feed: the Bronze columns and the time at which each row was taken in."""
    return read_table(spark, tables_dir, f"feed_{short}", schemas.feed(short))


def _silver_txns(b: Bronze) -> DataFrame:
    return clean.silver_transactions(b.transactions, clean.silver_users(b.users))


# ---------------------------------------------------------------- Silver

def silver_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.silver_users(_bronze(spark, tables_dir).users)


def silver_users_raw_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.silver_users_raw_flag(_bronze(spark, tables_dir).users)


def latest_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.latest_transaction_versions(_bronze(spark, tables_dir).transactions)


def latest_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.latest_user_records(_bronze(spark, tables_dir).users)


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_txns(_bronze(spark, tables_dir))


def silver_transactions_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return clean.silver_transactions_unique_users(b.transactions, b.users)


def silver_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return clean.silver_app_events(b.app_events, clean.silver_users(b.users))


def silver_app_events_strict_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return clean.silver_app_events_strict_deletion(b.app_events, b.users)


def transactions_in_reporting_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.transactions_in_reporting_month(_silver_txns(_bronze(spark, tables_dir)))


def transactions_window_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.transactions_window_flags(_silver_txns(_bronze(spark, tables_dir)))


# ---------------------------------------------------------------- Gold

def _active_events(b: Bronze) -> DataFrame:
    return clean.active_events(b.app_events, clean.silver_users(b.users))


def gold_total_volume_transacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gold_total_volume_transacted(_silver_txns(_bronze(spark, tables_dir)))


def gold_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gold_daily_active_users(_active_events(_bronze(spark, tables_dir)))


def active_user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.active_user_growth(_active_events(_bronze(spark, tables_dir)))


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_active_users(_active_events(_bronze(spark, tables_dir)))


def avg_txn_amount_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_txn_amount_by_sender(_silver_txns(_bronze(spark, tables_dir)))


def gold_avg_transaction_size_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.gold_avg_transaction_size_per_user(_silver_txns(_bronze(spark, tables_dir)))


def daily_payments_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return metrics.daily_payments_summary(_silver_txns(b), _active_events(b))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_daily_active_users(_active_events(_bronze(spark, tables_dir)))


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_monthly_active_users(_active_events(_bronze(spark, tables_dir)))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_amount_quantiles(_silver_txns(_bronze(spark, tables_dir)))


# ---------------------------------------------------------------- profiling and rejects

def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return profile.anomaly_report(b.users, b.transactions, b.app_events)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return profile.null_profile(b.users, b.transactions, b.app_events)


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return profile.duplicate_id_report(b.users, b.transactions, b.app_events)


def anomaly_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return profile.anomaly_rates_daily(b.users, b.transactions, b.app_events)


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the live feeds brought far more bad rows than in the week before."""
    b = _bronze(spark, tables_dir)
    return profile.quality_alerts(b.users, _feed(spark, tables_dir, "transactions"), _feed(spark, tables_dir, "app_events"))


def user_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects.user_rejects(_bronze(spark, tables_dir).users)


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return rejects.transaction_rejects(b.transactions, clean.silver_users(b.users))


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return rejects.event_rejects(b.app_events, clean.silver_users(b.users))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return rejects.reject_reason_counts(b.users, b.transactions, b.app_events)


# ---------------------------------------------------------------- report datasets

def cleanish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cleanish_transactions(_bronze(spark, tables_dir).transactions)


def raw_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_daily_volume(_bronze(spark, tables_dir).transactions)


def raw_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.raw_daily_active_users(_bronze(spark, tables_dir).app_events)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_histogram(_bronze(spark, tables_dir).transactions)


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return reports.headline_metrics(b.transactions, b.app_events)


def kpi_distortion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return reports.kpi_distortion_by_day(b.users, b.transactions, b.app_events)


# ---------------------------------------------------------------- uploads, stores and views

def _upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_upload_lines(spark, tables_dir)


def _area(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The job's folder in the shared workspace, one per input folder."""
    return workspace(spark, job, short_key(tables_dir))


def _load_kind(spark: SparkSession, tables_dir: str, kind: upload_csv.UploadKind) -> DataFrame:
    """Appends the files of one kind to the Bronze store and their rejected lines
    to its quarantine, once per file; returns the batch's accepted rows."""
    lines = _upload(spark, tables_dir)
    store = _area(spark, "bronze_store", tables_dir)
    ingest.append_upload_to_bronze(spark, store, lines.filter(F.col("file_name").endswith(kind.suffix)))
    return upload_csv.load_csv(lines, kind)


def load_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_kind(spark, tables_dir, upload_csv.USERS_CSV)


def load_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_kind(spark, tables_dir, upload_csv.TRANSACTIONS_CSV)


def load_app_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_kind(spark, tables_dir, upload_csv.APP_EVENTS_CSV)


def quarantine_bad_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the batch, which stores its rejected lines in the quarantine, and lists them."""
    lines = _upload(spark, tables_dir)
    ingest.append_upload_to_bronze(spark, _area(spark, "bronze_store", tables_dir), lines)
    return upload_csv.quarantine_bad_csv_lines(lines)


def append_upload_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the upload batch into a Bronze store that starts as a copy of
    the Bronze tables under ``tables_dir``."""
    lines = _upload(spark, tables_dir)
    store = _area(spark, "bronze_store", tables_dir)
    ingest.import_bronze(spark, store, tables_dir)
    return ingest.append_upload_to_bronze(spark, store, lines)


def upsert_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _upload(spark, tables_dir)
    b = _bronze(spark, tables_dir)
    return upserts.upsert_silver_transactions(spark, b, lines, _area(spark, "silver_upserts", tables_dir))


def export_bronze_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    root = _area(spark, "bronze_csv", tables_dir)
    rows = []
    for short, df in zip(("users", "transactions", "app_events"), b):
        export_csv.write_csv(df, f"{root}/{short}")
        rows.append(spark.range(1).select(
            F.lit(short).alias("table_name"), df.agg(F.count(F.lit(1))).scalar().cast("long").alias("rows_written")
        ))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def publish_silver_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return views.publish_silver_gold_views(spark, tables_dir)


def deploy_warehouse(spark: SparkSession, tables_dir: str, database: str = warehouse.DATABASE) -> DataFrame:
    """A database of typed Bronze tables and stored Silver and Gold views for every session."""
    return warehouse.deploy_warehouse(spark, _bronze(spark, tables_dir), database)


def ingest_daily_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the waiting daily batches into a copy of Bronze, refreshes Silver and Gold, and
    returns the headline metrics after each batch."""
    prepare_session(spark)
    lines = read_upload_lines(spark, tables_dir, "daily_upload_lines")
    return daily.ingest_daily_uploads(spark, tables_dir, lines, _area(spark, "daily_uploads", tables_dir))


def withdraw_upload_batch(spark: SparkSession, tables_dir: str, prefix: str = "uploads/2026-02-04/") -> DataFrame:
    """Takes the uploads of one date, by default that with a changed events file, back out of
    a warehouse that has loaded all daily batches, and lists the daily figures that this corrects."""
    prepare_session(spark)
    lines = read_upload_lines(spark, tables_dir, "daily_upload_lines")
    return daily.withdraw_upload_batch(spark, tables_dir, lines, _area(spark, "withdrawn_uploads", tables_dir), prefix)


def validate_daily_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks uploaded transfers and events, holding back those of users who are not known yet."""
    lines = read_upload_lines(spark, tables_dir, "daily_upload_lines")
    return validation.validate_daily_uploads(spark, _bronze(spark, tables_dir).users, lines, _area(spark, "validated_uploads", tables_dir))


def late_data_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows, retries and reversals changed each day's figures after they were first reported."""
    users = clean.silver_users(_bronze(spark, tables_dir).users)
    return history.restatements(*(_feed(spark, tables_dir, t) for t in ("transactions", "app_events")), users)


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return medallion.medallion_refresh(spark, b, _area(spark, "medallion", tables_dir))


def revalidate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-cleans the stored Silver tables, refreshing them first when none are stored."""
    root = _area(spark, "medallion", tables_dir)
    if VersionedStore(spark, root).current_run() is None:
        medallion_refresh(spark, tables_dir)
    prepare_session(spark)
    return medallion.revalidate_silver(spark, root)


def monthly_report_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return report.monthly_report_datasets(spark, b, _area(spark, "monthly_report", tables_dir))


# ---------------------------------------------------------------- stand-in data and faults

def synth_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth.synth_users(_bronze(spark, tables_dir).users)


def synth_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return synth.synth_transactions(b.transactions, synth.synth_users(b.users))


def synth_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return synth.synth_app_events(b.app_events, synth.synth_users(b.users))


def inject_invalid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_invalid_amounts(_bronze(spark, tables_dir).transactions)


def inject_orphan_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return faults.inject_orphan_receivers(b.transactions, b.users)


def inject_time_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_time_shift(_bronze(spark, tables_dir).transactions)


def repair_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return faults.repair_before_signup(b.transactions, b.users)


def inject_unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return faults.inject_unknown_users(b.app_events, b.users)


def build_faulty_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A faulty stand-in set with one user, transaction and event per id of
    the Bronze tables under ``tables_dir``, so its size follows theirs."""
    b = _bronze(spark, tables_dir)
    return faulty.build_faulty_bronze(spark, b.users, b.transactions, b.app_events,
                                      _area(spark, "faulty_bronze", tables_dir))


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, tables_dir: str, short: str) -> DataFrame:
    name, schema = schemas.BRONZE[short]
    return streams.read_table_stream(spark, tables_dir, name, schema)


def stream_silver_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return streams.stream_silver_app_events(
        spark, _stream(spark, tables_dir, "app_events"), clean.silver_users(b.users),
        _area(spark, "stream_silver_app_events", tables_dir))


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return streams.stream_daily_active_users(
        spark, _stream(spark, tables_dir, "app_events"), clean.silver_users(b.users),
        _area(spark, "stream_daily_active_users", tables_dir))


def stream_raw_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return streams.stream_raw_daily_active_users(
        spark, _stream(spark, tables_dir, "app_events"), _area(spark, "stream_raw_daily_active_users", tables_dir))


def stream_raw_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return streams.stream_raw_daily_volume(
        spark, _stream(spark, tables_dir, "transactions"), _area(spark, "stream_raw_daily_volume", tables_dir))


def stream_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return streams.stream_anomaly_counts(
        spark, _stream(spark, tables_dir, "transactions"), _stream(spark, tables_dir, "app_events"), b.users,
        _area(spark, "stream_anomaly_counts", tables_dir))


def stream_upsert_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return streams.stream_upsert_silver_transactions(
        spark, _stream(spark, tables_dir, "transactions"), clean.silver_users(b.users),
        _area(spark, "stream_upsert_silver_transactions", tables_dir))


def stream_payments_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, active users and anomaly rates per day from the live feeds."""
    b = _bronze(spark, tables_dir)
    txns, events = (streams.read_table_stream(spark, tables_dir, f"feed_{t}", schemas.feed(t)) for t in ("transactions", "app_events"))
    return dashboard.stream_payments_dashboard(spark, txns, events, b.users, _area(spark, "payments_dashboard", tables_dir))


# ---------------------------------------------------------------- analytics

def payment_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    checkpoint_root(spark)
    return graph.payment_graph_components(_silver_txns(b))


def dau_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.dau_forecast(metrics.gold_daily_active_users(_active_events(_bronze(spark, tables_dir))))


def transaction_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.transaction_amount_outliers(_silver_txns(_bronze(spark, tables_dir)))


def daily_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_status_mix(_silver_txns(_bronze(spark, tables_dir)))


def daily_active_users_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_active_users_by_platform(_active_events(_bronze(spark, tables_dir)))


def user_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.activity_sessions(_active_events(_bronze(spark, tables_dir)))


def party_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.party_concentration(_silver_txns(_bronze(spark, tables_dir)))


def reconcile_bronze_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects.reconcile_by_day(*_bronze(spark, tables_dir))


def user_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.user_record_conflicts(_bronze(spark, tables_dir).users)


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    checkpoint_root(spark)
    return sessions.session_funnel(_active_events(b))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return metrics.signup_cohort_retention(clean.silver_users(b.users), _active_events(b))


def transfer_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return metrics.transfer_corridors(_silver_txns(b), clean.latest_user_records(b.users))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return metrics.account_statements(clean.silver_transactions_unique_users(b.transactions, b.users))


def kpi_effect_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_effects.kpi_effect_by_rule(*_bronze(spark, tables_dir))


def payments_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return slices.payments_cube(clean.silver_transactions_unique_users(b.transactions, b.users), b.users)


def transfer_volume_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _bronze(spark, tables_dir)
    return slices.transfer_volume_by_platform(clean.silver_transactions_unique_users(b.transactions, b.users), _active_events(b))


def failed_transfer_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.failed_transfer_recovery(_bronze(spark, tables_dir).transactions)


def lateness_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the live feeds each allowed lateness would lose."""
    prepare_session(spark)
    return lateness.lateness_tradeoff(_feed(spark, tables_dir, "transactions"), "created_ts", "transactions").unionByName(
        lateness.lateness_tradeoff(_feed(spark, tables_dir, "app_events"), "event_ts", "app_events"))


def user_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.user_churn_risk(_active_events(_bronze(spark, tables_dir)))
