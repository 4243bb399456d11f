"""Shapes of the physical plans: built-in expressions only, filters pushed
to the scan, the amount rule kept above the latest-version choice, partial
aggregation before every shuffle of an aggregate, session windows over slot
summaries and top-k limits applied before the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paytrail import jobs
from paytrail.operators import clean
from paytrail.schemas import EVENT_COLUMNS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [
    "silver_transactions", "silver_app_events", "gold_daily_active_users", "gold_total_volume_transacted",
    "gold_avg_transaction_size_per_user", "daily_payments_summary", "anomaly_report", "anomaly_rates_daily",
    "transaction_rejects", "event_rejects", "reject_reason_counts", "amount_histogram", "kpi_distortion_by_day",
    "load_transactions_csv", "quarantine_bad_csv_lines", "synth_users", "inject_invalid_amounts",
    "transaction_amount_outliers", "duplicate_id_report", "null_profile",
    "user_activity_sessions", "session_funnel", "party_concentration", "reconcile_bronze_silver",
    "user_record_conflicts", "signup_cohort_retention", "transfer_corridors",
]


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, (name, marker)


@pytest.mark.parametrize("name", ALL_BATCH + ["anomaly_rates_daily", "payment_graph_components"])
def test_no_pairs_of_all_rows(spark, sf0001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, (name, marker)


def test_event_flags_split_a_hot_user(spark):
    """Half of all events belong to one user: the join on the user is split."""
    users = spark.range(2000).selectExpr(
        "cast(id as string) user_id", "timestamp'2024-01-01' signup_ts", "'FR' country", "'ok' kyc_status",
        "'ios' device_os", "false is_deleted", "cast(null as timestamp) deleted_ts")
    events = spark.range(60000).selectExpr(
        "cast(id as string) event_id", "timestamp'2024-01-02' event_ts", "'login' event_type",
        "cast(if(id % 2 = 0, 7, id % 2000) as string) user_id")
    for c in EVENT_COLUMNS:
        if c not in events.columns:
            events = events.withColumn(c, F.lit(None).cast("string"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "1m"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = clean.with_lifetime_flag(events, users, "user_id", "event_ts", "alive")
        assert all(r.alive for r in flagged.collect())
        assert "skew=true" in plan(flagged) and "ExistenceJoin" not in plan(flagged)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_filters_reach_the_scan(spark, sf0001):
    text = plan(jobs.raw_daily_active_users(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_ts)]" in text
    assert "ReadSchema: struct<event_ts:timestamp,user_id:string>" in text
    text = plan(jobs.gold_total_volume_transacted(spark, sf0001))
    assert "IsNotNull(transaction_id)" in text


def test_amount_rule_stays_above_the_dedup(spark, sf0001):
    df = jobs.latest_transaction_versions(spark, sf0001)
    text = plan(jobs.silver_transactions(spark, sf0001))
    scan_filters = [line for line in text.splitlines() if "bronze_transactions" in line]
    assert scan_filters and all("amount" not in line.split("PushedFilters")[1].split("]")[0] for line in scan_filters)
    assert "partial_max" in plan(df)


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    for name in ["gold_daily_active_users", "avg_txn_amount_by_sender", "duplicate_id_report", "reject_reason_counts"]:
        assert "partial_" in plan(getattr(jobs, name)(spark, sf0001)), name


def test_session_window_runs_over_slot_summaries(spark, sf0001):
    """The ordered window sits above the per-(user, slot) aggregation, so it
    never sorts a user's raw events."""
    text = plan(jobs.user_activity_sessions(spark, sf0001))
    lines = text.splitlines()
    window_at = min(i for i, line in enumerate(lines) if "Window [" in line)
    below = "\n".join(lines[window_at:])
    assert "HashAggregate(keys=[user_id" in below and "partial_min(event_ts" in below


def test_top_accounts_are_limited_before_the_shuffle(spark, sf0001):
    text = plan(jobs.party_concentration(spark, sf0001))
    lines = text.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(day" in line]
    assert len(limits) == 2 and exchanges and limits[0] < min(e for e in exchanges if e > limits[0]) < limits[1]
