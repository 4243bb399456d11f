"""Checked uploads, account statements, lateness, recovered transfers and churn,
each against plain Python over the same rows."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import jobs, schemas
from paytrail.functions.time import ts_literal
from paytrail.operators import churn, clean, lateness, metrics
from paytrail.plans import daily, ingest, validation
from paytrail.plans.store import write_loads
from paytrail.sources import upload_csv
from paytrail.sources.tables import read_bronze, read_upload_lines


def verdicts_by_hand(users, lines):
    since = {r.user_id: "" for r in users.collect()}
    for r in sorted(upload_csv.load_csv(lines, upload_csv.USERS_CSV).collect(), key=lambda r: r.file_name):
        since.setdefault(r.user_id, r.file_name.rpartition("/")[0])
    since.pop(None, None)
    out = {}
    for kind, required, parties, amount in validation.CHECKED:
        for r in upload_csv.load_csv(lines, kind).collect():
            known = [since.get(r[p]) for p in parties]
            if any(r[c] is None for c in required):
                verdict = "missing_field", None
            elif amount and not 0 < r[amount] <= 100000:
                verdict = "invalid_amount", None
            elif None in known:
                verdict = "held", None
            elif max(known) <= r.file_name.rpartition("/")[0]:
                verdict = "admitted", None
            else:
                verdict = "released", max(known)
            out[r.file_name, r.line_no] = verdict
    return out


def test_uploads_wait_for_their_users(spark, odd_dir, scratch_dir):
    users = read_bronze(spark, odd_dir).users.cache()
    lines = read_upload_lines(spark, odd_dir, "daily_upload_lines").cache()
    want = verdicts_by_hand(users, lines)
    assert {v for v, _ in want.values()} == {"missing_field", "invalid_amount", "held", "admitted", "released"}

    def run(part, store):
        return {(r.file_name, r.line_no): (r.verdict, r.released_in) for r in validation.validate_daily_uploads(spark, users, part, store).collect()}

    def stored(store):
        return {name: sorted(((r.file_name, r.line_no) for t in ("transactions", "app_events")
                              for r in spark.read.parquet(f"{store}/{name}_{t}").select("file_name", "line_no").collect()))
                for name in ("validated", "set_aside")}

    whole, daily = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "daily")
    assert run(lines, whole) == want and run(lines, whole) == want
    passed = sorted(k for k, (v, _) in want.items() if v in ("admitted", "released"))
    assert stored(whole)["validated"] == passed

    # Two runs, each with its own files: the second releases what the first held back.
    files = sorted({r.file_name for r in lines.select("file_name").collect()})
    cut = files[len(files) // 2].rpartition("/")[0]
    first = run(lines.filter(F.col("file_name") < cut), daily)
    run(lines.filter(F.col("file_name") >= cut), daily)
    assert "held" in {v for v, _ in first.values()} and stored(daily) == stored(whole)


def test_account_statements(spark, odd_dir):
    b = read_bronze(spark, odd_dir)
    txns = clean.silver_transactions_unique_users(b.transactions, b.users).cache()
    want = defaultdict(lambda: [0, 0])
    for r in txns.filter("status = 'succeeded'").withColumn("day", F.to_date("created_ts")).collect():
        want[r.sender_user_id, r.currency, r.day][0] += r.amount
        want[r.receiver_user_id, r.currency, r.day][1] += r.amount
    got = {(r.user_id, r.currency, r.day): r for r in metrics.account_statements(txns).collect()}
    assert {k: [r.sent, r.received] for k, r in got.items()} == dict(want) and len(want) > 50
    running = defaultdict(int)
    for key in sorted(want):
        running[key[:2]] += want[key][1] - want[key][0]
        assert got[key].net == want[key][1] - want[key][0] and got[key].running_net == running[key[:2]]


@pytest.mark.parametrize("short,time", [("transactions", "created_ts"), ("app_events", "event_ts")])
def test_lateness(spark, odd_dir, short, time):
    feed = jobs._feed(spark, odd_dir, short).cache()
    rows = sorted((r.ingested_ts, r[time]) for r in feed.collect() if r[time])
    came, latest = [r[0] for r in rows], list(accumulate((r[1] for r in rows), max))
    lags = [latest[i - 1] - at if (i := bisect_left(came, c)) else timedelta(0) for c, at in rows]
    got = {r.lateness_hours: r for r in lateness.lateness_tradeoff(feed, time, short).collect()}
    for hours, r in got.items():
        late = sum(lag > timedelta(hours=hours) for lag in lags)
        assert (r.total_rows, r.late_rows, r.late_share) == (len(rows), late, late / len(rows))
    assert set(got) == set(lateness.HOURS) and got[1].late_rows > 0
    empty = lateness.lateness_tradeoff(feed.limit(0), time, short).collect()
    assert len(empty) == 7 and all((r.total_rows, r.late_rows, r.late_share) == (0, 0, None) for r in empty)


def test_failed_transfer_recovery(spark, sf001):
    txns = read_bronze(spark, sf001).transactions
    versions = defaultdict(set)
    for r in txns.dropna(subset=["transaction_id", "created_ts", "status"]).collect():
        versions[r.transaction_id].add((r.created_ts, r.status))
    days = defaultdict(list)
    for rows in versions.values():
        first = min(rows)[0]
        if {s for t, s in rows if t == first} == {"failed"}:
            rescued = [t for t, s in rows if s == "succeeded"]
            days[first.date()].append((min(rescued) - first).total_seconds() / 60 if rescued else None)
    got = {r.day: r for r in metrics.failed_transfer_recovery(txns).collect()}
    assert set(got) == set(days)
    for day, took in days.items():
        minutes = [m for m in took if m is not None]
        assert (got[day].failed_transfers, got[day].recovered_transfers) == (len(took), len(minutes))
        assert got[day].median_recovery_minutes == (pytest.approx(median(minutes)) if minutes else None)


def test_exact_medians(spark):
    values = {"odd": [5, 1, 9], "even": [1, 2, 30, 31], "apart": [0, 0, 1000, 1000], "same": [7] * 8, "one": [-3]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    assert {r.k: r["median"] for r in metrics.exact_medians(rows, "k", "v", 10).collect()} == {k: median(vs) for k, vs in values.items()}


def test_churn_risk(spark, sf001):
    b = read_bronze(spark, os.path.join(os.path.dirname(sf001), "sf0.1"))
    events = clean.active_events(b.app_events, clean.silver_users(b.users)).select(*schemas.EVENT_COLUMNS).cache()
    rows = churn.user_churn_risk(events).collect()
    before = {r.user_id: r["count"] for r in events.filter(F.col("event_ts") < ts_literal(churn.CUTOFF)).groupBy("user_id").count().collect()}
    week = (F.col("event_ts") >= ts_literal(churn.CUTOFF)) & (F.col("event_ts") < ts_literal(churn.CUTOFF + churn.WEEK))
    stayed = {r.user_id for r in events.filter(week).select("user_id").distinct().collect()}
    assert {r.user_id: r.churned for r in rows} == {u: u not in stayed for u in before}

    def well_ordered(risk):
        """Share of pairs of a churned and a stayed user in which the churned one has the higher risk."""
        left, right = ([risk(r) for r in rows if r.churned is c] for c in (True, False))
        right.sort()
        return sum(bisect_left(right, x) + bisect_left(right, x + 1e-12) for x in left) / (2 * len(left) * len(right))

    assert well_ordered(lambda r: r.churn_risk) >= well_ordered(lambda r: -float(before[r.user_id])) - 0.01
    share = sum(r.churned for r in rows) / len(rows)
    assert abs(sum(r.churn_risk for r in rows) / len(rows) - share) < 0.1
    blind = churn.user_churn_risk(events.filter(F.col("event_ts") < ts_literal(churn.CUTOFF))).collect()
    assert {r.user_id: round(r.churn_risk, 9) for r in blind} == {r.user_id: round(r.churn_risk, 9) for r in rows}


def test_churn_without_both_outcomes(spark):
    events = spark.createDataFrame([], schemas.APP_EVENTS)
    assert churn.user_churn_risk(events).collect() == []
    one = spark.sql("select 'u' as user_id, timestamp '2026-01-24 10:00:00' as event_ts")
    assert [r.churned for r in churn.user_churn_risk(one).collect()] == [True]


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to be sent to every task unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_imported_first_stay_spread_out(spark, large_tables):
    """Most rows share one load and one file, so neither may decide where rows are worked on."""
    rows = spark.createDataFrame([("initial", "a"), ("initial", "b"), ("f1", "c")], "load string, user_id string")
    stepped = daily.with_step(rows, spark.createDataFrame([("f1", 2)], "load string, step int"))
    assert "hashpartitioning" not in plan(stepped)
    assert {tuple(r) for r in stepped.collect()} == {("a", 0), ("b", 0), ("c", 2)}
    lines = spark.createDataFrame([("x/users.csv", 1, upload_csv.USERS_CSV.header)], "file_name string, line_no long, line string")
    assert "hashpartitioning" not in plan(upload_csv.parse_upload(lines, upload_csv.USERS_CSV))


def test_withdrawn_rows_stay_spread_out(spark, large_tables, tmp_path):
    store = str(tmp_path)
    row = spark.createDataFrame([("u1", None, None, None, None, None, None, "f1")], T.StructType([*schemas.USERS.fields, T.StructField("load", T.StringType())]))
    write_loads(row, f"{store}/bronze_users")
    write_loads(spark.createDataFrame([("x/users.csv", "f1")], "file_name string, load string"), f"{store}/{ingest.WITHDRAWN}")
    found = ingest.read_withdrawn(spark, store, "users")
    assert "hashpartitioning" not in plan(found)
    assert [(r.user_id, r.file_name) for r in found.collect()] == [("u1", "x/users.csv")]
