"""The cleaning, metric, profile and report rules on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.operators import clean, faults, metrics, outliers, profile, rejects, reports
from paytrail.sources import upload_csv
from tests.fixtures import edge_case_bronze


@pytest.fixture(scope="module")
def b(spark):
    return edge_case_bronze(spark)


@pytest.fixture(scope="module")
def su(b):
    return clean.silver_users(b.users)


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def d(day):
    return dt.date(2026, int(day[:2]), int(day[3:]))


def test_row_counts_and_anomalies(b):
    rows = {(r.table_name, r.anomaly_type): r.bad_rows for r in profile.anomaly_report(*b).collect()}
    assert rows[("users", "total_rows")] == 7
    assert rows[("transactions", "total_rows")] == 20
    assert rows[("app_events", "total_rows")] == 14
    assert rows[("transactions", profile.INVALID_AMOUNT_LABEL)] == 3
    assert rows[("transactions", profile.UNKNOWN_PARTY_LABEL)] == 2
    assert rows[("app_events", profile.UNKNOWN_EVENT_USER_LABEL)] == 1
    assert [r.table_name for r in profile.anomaly_report(*b).collect()] == sorted(t for t, _ in rows)


def test_silver_rows(b, su):
    assert ids(su, "user_id") == ["u1", "u2", "u3", "u4", "u6"]
    assert su.filter("user_id = 'u4'").first().is_deleted is False
    txns = clean.silver_transactions(b.transactions, su)
    assert ids(txns, "transaction_id") == ["t01", "t03", "t11", "t12", "t13"]
    assert txns.filter("transaction_id = 't01'").first().amount == Decimal("20.000000000")
    events = clean.silver_app_events(b.app_events, su)
    assert ids(events, "event_id") == ["e01", "e01", "e02", "e04", "e06", "e07"]


def test_script_variant_drops_null_flag_after_deletion(b):
    strict = clean.silver_app_events_strict_deletion(b.app_events, b.users)
    assert ids(strict, "event_id") == ["e01", "e01", "e02", "e04", "e07"]


def test_reporting_window(b, su):
    txns = clean.silver_transactions(b.transactions, su)
    assert ids(clean.transactions_in_reporting_month(txns), "transaction_id") == ["t01", "t03", "t11", "t13"]
    sides = {r.transaction_id: (r.in_month, r.window_side) for r in clean.transactions_window_flags(txns).collect()}
    assert sides["t12"] == (False, "after") and sides["t01"] == (True, "inside")


def test_gold_metrics(b, su):
    txns = clean.silver_transactions(b.transactions, su)
    events = clean.silver_app_events(b.app_events, su)
    assert metrics.gold_total_volume_transacted(txns).first()[0] == Decimal("100120")
    dau = {r.day: r.dau for r in metrics.gold_daily_active_users(events).collect()}
    assert dau == {d("01-10"): 2, d("01-15"): 1, d("01-16"): 2}
    per = {r.user_id: r.avg_txn_amount_sent for r in metrics.avg_txn_amount_by_sender(txns).collect()}
    assert per == {"u1": Decimal(30), "u2": Decimal(100000), "u3": Decimal(60)}
    assert metrics.gold_avg_transaction_size_per_user(txns).first()[0] == Decimal("33363.333333333")


def test_report_datasets(b):
    vol = {r.day: r.volume for r in reports.raw_daily_volume(b.transactions).collect()}
    assert vol == {d("01-05"): 30, d("01-06"): 40, d("01-09"): 11, d("01-10"): 100000, d("01-12"): 24,
                   d("01-20"): 74, d("01-21"): 15, d("02-01"): 40}
    dau = {r.day: r.dau for r in reports.raw_daily_active_users(b.app_events).collect()}
    assert dau == {d("01-09"): 1, d("01-10"): 2, d("01-15"): 1, d("01-16"): 3, d("01-17"): 2}
    hist = reports.amount_histogram(b.transactions).collect()
    assert len(hist) == 40 and hist[0].lo == 5.0 and hist[-1].hi == 500.0
    assert sum(r["count"] for r in hist) == 14 and hist[-1]["count"] == 1
    head = reports.headline_metrics(b.transactions, b.app_events).first()
    assert head.total_volume == Decimal("100264") and head.active_users == 7


def test_repeated_user_multiplies_facts(spark, b):
    users = b.users.unionByName(b.users.filter("user_id = 'u1'"))
    su2 = clean.silver_users(users)
    assert clean.silver_transactions(b.transactions, su2).count() == 12
    rows = {(r.table_name, r.anomaly_type): r.bad_rows for r in profile.anomaly_report(users, b.transactions, b.app_events).collect()}
    assert rows[("transactions", profile.UNKNOWN_PARTY_LABEL)] == 4
    events = clean.silver_app_events(b.app_events, su2)
    assert sorted(metrics.gold_daily_active_users(events).collect()) == sorted(
        metrics.gold_daily_active_users(clean.silver_app_events(b.app_events, clean.silver_users(b.users))).collect())
    assert clean.silver_transactions_unique_users(b.transactions, users).count() == 5


def test_empty_input(spark, b):
    t0, e0, u0 = b.transactions.limit(0), b.app_events.limit(0), b.users.limit(0)
    assert metrics.gold_total_volume_transacted(t0).collect()[0][0] is None
    assert metrics.gold_avg_transaction_size_per_user(t0).collect()[0][0] is None
    report = profile.anomaly_report(u0, t0, e0).collect()
    assert len(report) == 6 and all(r.bad_rows == 0 for r in report)
    head = reports.headline_metrics(t0, e0).first()
    assert head.total_volume == 0 and head.active_users == 0
    hist = reports.amount_histogram(t0).collect()
    assert (hist[0].lo, hist[-1].hi, sum(r["count"] for r in hist)) == (0.0, 1.0, 0)


def test_tied_retries_same_winner_under_any_partitioning(spark):
    rows = [("x", "2026-01-05 10:00:00", "u1", "u3", "10.00", "GBP", "succeeded", "p2p_send"),
            ("x", "2026-01-05 10:00:00", "u1", "u3", "12.00", "GBP", "failed", "p2p_send"),
            ("x", "2026-01-05 10:00:00", "u1", "u3", "12.00", "GBP", "failed", None)]
    df = spark.createDataFrame(rows, "transaction_id string, created_ts string, sender_user_id string, "
                               "receiver_user_id string, amount string, currency string, status string, channel string")
    df = df.select(*[F.col(c).cast(t) for c, t in [
        ("transaction_id", "string"), ("created_ts", "timestamp"), ("sender_user_id", "string"),
        ("receiver_user_id", "string"), ("amount", "decimal(38,9)"), ("currency", "string"),
        ("status", "string"), ("channel", "string")]])
    winners = {tuple(clean.latest_transaction_versions(df.repartition(n)).first()) for n in (1, 2, 3, 7)}
    winners |= {tuple(clean.latest_transaction_versions(df.orderBy(F.desc("amount"), "channel").coalesce(1)).first())}
    assert len(winners) == 1


def test_constant_amounts_use_half_unit_range(spark, b):
    t = b.transactions.filter("transaction_id = 't13'")
    hist = reports.amount_histogram(t.unionByName(t)).collect()
    assert hist[0].lo == 59.5 and hist[-1].hi == 60.5 and sum(r["count"] for r in hist) == 2


def test_rejects_cover_bronze(b, su):
    t_rej = rejects.transaction_rejects(b.transactions, su)
    kept = clean.silver_transactions(b.transactions, su).count()
    assert t_rej.count() + kept == b.transactions.count()
    reasons = {(r.transaction_id, r.reason) for r in t_rej.collect()}
    assert ("t02", "invalid_amount") in reasons and ("t02", "superseded") in reasons
    assert ("t05", "before_signup") in reasons and ("t09", "unknown_party") in reasons
    assert (None, "missing_transaction_id") in reasons and ("t10", "missing_field") in reasons
    e_rej = {(r.event_id, r.reason) for r in rejects.event_rejects(b.app_events, su).collect()}
    assert e_rej == {("e03", "before_signup"), ("e05", "after_deletion"), ("e08", "unknown_user"),
                     ("e09", "missing_field"), ("e10", "missing_field"), ("e11", "missing_field"),
                     (None, "missing_field"), ("e12", "unknown_user")}
    counts = {(r.table_name, r.reason): r.rejected_rows for r in rejects.reject_reason_counts(*b).collect()}
    assert counts[("users", "missing_user_id")] == 1 and counts[("users", "missing_signup_ts")] == 1
    assert counts[("transactions", "superseded")] == 3
    assert sum(v for (t, _), v in counts.items() if t == "transactions") == 15
    assert sum(v for (t, _), v in counts.items() if t == "app_events") == 8


def test_cleaning_is_idempotent(b, su):
    txns = clean.silver_transactions(b.transactions, su)
    events = clean.silver_app_events(b.app_events, su)
    u2, t2, e2 = clean.revalidate(su, txns, events)
    assert sorted(u2.collect()) == sorted(su.collect())
    assert sorted(t2.collect()) == sorted(txns.collect())
    assert sorted(e2.collect()) == sorted(events.collect())


def _transfers(spark, amounts):
    rows = [(f"t{i}", dt.datetime(2026, 1, 5, 12, 0, 0, i), "a", "b", Decimal(x), "GBP", "succeeded", None) for i, x in enumerate(amounts)]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def test_histogram_edge_belongs_to_the_upper_bin(spark):
    rows = reports.amount_histogram(_transfers(spark, ["0.12", "375.03", "500"])).collect()
    (own,) = [r for r in rows if r["count"] and r.lo <= 375.03 < r.hi]
    assert own["count"] == 1


def test_equal_amounts_have_finite_outlier_scores(spark):
    scores = outliers.transaction_amount_outliers(_transfers(spark, ["5", "5", "5"])).collect()
    assert len(scores) == 3 and all(abs(r.z_score) < 1e-6 for r in scores)


def test_unknown_ids_differ_within_a_millisecond(spark):
    users = spark.createDataFrame([], schemas.USERS)
    twins = _transfers(spark, ["5", "5"]).withColumn("transaction_id", F.lit("same"))
    ids = faults.inject_orphan_receivers(twins, users, rate=1.1).select("receiver_user_id").distinct()
    assert ids.count() == 2


def test_long_quoted_field_loads_and_an_open_one_is_rejected(spark):
    # Made-up upload lines: one page of a megabyte, one whose quote never closes.
    tail = ',"{}",,web'
    row = "e{},2026-02-01T10:00:00Z,u,page_view,s"
    lines = spark.createDataFrame(
        [("x/app_events.csv", 1, upload_csv.APP_EVENTS_CSV.header), ("x/app_events.csv", 2, row.format(1) + tail.format('a""' * 350_000)),
         ("x/app_events.csv", 3, row.format(2) + ',"open' + "a" * 5000)], "file_name string, line_no long, line string")
    assert [len(r.page) for r in upload_csv.load_csv(lines, upload_csv.APP_EVENTS_CSV).collect()] == [700_000]
    assert [r.line_no for r in upload_csv.quarantine_bad_csv_lines(lines).collect()] == [3]
