"""Activity sessions and the session funnel against direct walks over sorted
events, account concentration against a direct ranking, the per-day
reconciliation against the reject counts, and user-record conflicts, signup
cohorts and transfer corridors on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas
from paytrail.operators import clean, metrics, profile, rejects, sessions
from tests.fixtures import edge_case_bronze

EVENTS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("event_ts", T.TimestampType())])


def walk_sessions(rows, gap_minutes=30):
    """Sessions by sorting each user's times and splitting on longer gaps."""
    by_user = defaultdict(list)
    for user, ts in rows:
        if user is not None and ts is not None:
            by_user[user].append(ts)
    out = set()
    gap = dt.timedelta(minutes=gap_minutes)
    for user, times in by_user.items():
        times.sort()
        index, start, prev, n = 1, times[0], times[0], 1
        for ts in times[1:]:
            if ts - prev > gap:
                out.add((user, index, start, prev, n, (prev - start).total_seconds()))
                index, start, n = index + 1, ts, 0
            prev, n = ts, n + 1
        out.add((user, index, start, prev, n, (prev - start).total_seconds()))
    return out


def test_sessions_edge_cases(spark):
    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("a", t0), ("a", t0), ("a", t0 + 30 * m),            # a tie, then a gap of exactly 30 minutes: one session
        ("a", t0 + 60 * m + dt.timedelta(microseconds=1)),   # just over 30 minutes later: a new session
        ("a", t0 + 29 * m + 120 * m),                        # far later, in a slot that is not adjacent
        ("b", t0 + 59 * m), ("b", t0 + 61 * m),              # straddles a slot edge, two minutes apart
        ("c", None), (None, t0),                             # NULL time or user: ignored
    ]
    got = {tuple(r) for r in sessions.activity_sessions(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == walk_sessions(rows)
    assert {(r[0], r[1], r[4]) for r in got} == {("a", 1, 3), ("a", 2, 1), ("a", 3, 1), ("b", 1, 2)}


def test_sessions_random_against_walk(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(40)}"   # one user holds a third of the rows
        rows.append((user, t0 + dt.timedelta(seconds=rng.randrange(0, 5 * 86400), microseconds=rng.randrange(10**6))))
    got = {tuple(r) for r in sessions.activity_sessions(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == walk_sessions(rows)


def test_party_concentration_against_direct_ranking(spark):
    b = edge_case_bronze(spark)
    silver = clean.silver_transactions(b.transactions, clean.silver_users(b.users))
    got = {(r.day, r.side): r for r in metrics.party_concentration(silver, top_k=1).collect()}
    rows = silver.filter(F.col("status") == "succeeded").collect()
    for side, col in (("sender", "sender_user_id"), ("receiver", "receiver_user_id")):
        per = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        for r in rows:
            acc = per[r.created_ts.date()][r[col]]
            acc[0] += r.amount
            acc[1] += 1
        for day, parties in per.items():
            ranked = sorted(parties.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))
            g = got[(day, side)]
            assert g.parties == len(parties) and g.top_party_ids == [ranked[0][0]]
            assert g.top_volume == ranked[0][1][0] and g.volume == sum(v[0] for v in parties.values())
            assert g.top_transfers == ranked[0][1][1]
    assert len(got) == 2 * len({r.created_ts.date() for r in rows})


def test_reconcile_balances_and_matches_reject_counts(spark):
    b = edge_case_bronze(spark)
    rec = rejects.reconcile_by_day(*b).collect()
    assert all(r.balanced for r in rec)
    totals = defaultdict(int)
    for r in rec:
        for reason, n in r.rejected_by_reason.items():
            totals[(r.table_name, reason)] += n
    counts = {(r.table_name, r.reason): r.rejected_rows for r in rejects.reject_reason_counts(*b).collect()}
    assert dict(totals) == counts
    bronze = {t: sum(r.bronze_rows for r in rec if r.table_name == t) for t in ("users", "transactions", "app_events")}
    assert bronze == {"users": b.users.count(), "transactions": b.transactions.count(),
                      "app_events": b.app_events.count()}
    su = clean.silver_users(b.users)
    silver = {t: sum(r.silver_rows for r in rec if r.table_name == t) for t in ("transactions", "app_events")}
    assert silver == {"transactions": clean.silver_transactions(b.transactions, su).count(),
                      "app_events": clean.silver_app_events(b.app_events, su).count()}


def test_user_record_conflicts(spark):
    ts = dt.datetime(2026, 1, 1, 8, 0, 0, 250000)
    rows = [
        ("u1", ts, "GB", "approved", "ios", False, None),
        ("u1", ts, "GB", "pending", "ios", None, None),     # kyc differs, NULL flag differs from false
        ("u1", ts, "GB", "pending", "ios", False, None),
        ("u2", ts, "US", "approved", "web", False, None),
        ("u2", ts, "US", "approved", "web", False, None),   # exact copy: no conflict
        ("u3", ts, "DE", "approved", "web", False, None),   # single row
        (None, ts, "FR", "approved", "web", False, None),   # no id
        (None, ts, "ES", "approved", "web", False, None),
    ]
    got = {tuple(r) for r in profile.user_record_conflicts(spark.createDataFrame(rows, schemas.USERS)).collect()}
    assert got == {
        ("u1", "kyc_status", "approved", 1, 3), ("u1", "kyc_status", "pending", 2, 3),
        ("u1", "is_deleted", "false", 2, 3), ("u1", "is_deleted", None, 1, 3),
    }


FUNNEL_EVENTS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("event_ts", T.TimestampType()),
                              T.StructField("event_type", T.StringType())])


def walk_funnel(rows, steps=("login", "p2p_initiate", "p2p_confirm"), gap_minutes=30):
    """Funnel by walking each session's events in time order."""
    by_user = defaultdict(list)
    for user, ts, kind in rows:
        if user is not None and ts is not None:
            by_user[user].append((ts, kind))
    per_day = defaultdict(lambda: [0] * (len(steps) + 1))
    gap = dt.timedelta(minutes=gap_minutes)
    for events in by_user.values():
        events.sort(key=lambda e: e[0])
        cut, current = [], [events[0]]
        for prev, ev in zip(events, events[1:]):
            if ev[0] - prev[0] > gap:
                cut.append(current)
                current = []
            current.append(ev)
        cut.append(current)
        for sess in cut:
            counts = per_day[sess[0][0].date()]
            counts[0] += 1
            done, last = 0, None
            while done < len(steps):
                later = [ts for ts, kind in sess if kind == steps[done] and (last is None or ts >= last)]
                if not later:
                    break
                last, done = min(later), done + 1
            for i in range(done):
                counts[i + 1] += 1
    return {(day, *c, (c[-1] / c[1]) if c[1] else None) for day, c in per_day.items()}


def test_session_funnel_against_walk(spark):
    t0 = dt.datetime(2026, 1, 5, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("a", t0, "login"), ("a", t0 + 5 * m, "p2p_initiate"), ("a", t0 + 6 * m, "p2p_confirm"),   # full path
        ("b", t0, "p2p_confirm"), ("b", t0 + m, "login"), ("b", t0 + 2 * m, "p2p_initiate"),     # confirm too early
        ("c", t0, "login"), ("c", t0, "p2p_initiate"), ("c", t0, "p2p_confirm"),                   # all at one time
        ("d", t0, "login"), ("d", t0 + 31 * m, "p2p_initiate"),                                    # next session
        ("e", t0, "page_view"), ("e", t0 + m, "Login"),                                             # no exact step
        ("f", t0 + 30 * m, "p2p_initiate"), ("f", t0 + 60 * m, "login"), ("f", None, "login"),
    ]
    got = {tuple(r) for r in sessions.session_funnel(spark.createDataFrame(rows, FUNNEL_EVENTS)).collect()}
    assert got == walk_funnel(rows)
    rng = random.Random(11)
    kinds = ["login", "p2p_initiate", "p2p_confirm", "page_view"]
    rows = [(f"u{rng.randrange(30)}", t0 + dt.timedelta(seconds=rng.randrange(3 * 86400)), rng.choice(kinds))
            for _ in range(2500)]
    got = {tuple(r) for r in sessions.session_funnel(spark.createDataFrame(rows, FUNNEL_EVENTS)).collect()}
    assert got == walk_funnel(rows)


def test_signup_cohort_retention(spark):
    sun, mon = dt.datetime(2026, 1, 4, 23, 59, 59), dt.datetime(2026, 1, 5, 0, 0, 0)
    users = spark.createDataFrame([
        ("u1", sun, "GB", "approved", "ios", False, None),
        ("u1", mon, "GB", "approved", "ios", False, None),   # repeated user: the earliest signup decides
        ("u2", mon, "US", "approved", "web", False, None),
        ("u3", mon, "DE", "approved", "web", False, None),   # never active
    ], schemas.USERS)
    events = spark.createDataFrame([
        ("u1", sun), ("u1", sun),                            # signup week of the cohort starting 2025-12-29
        ("u1", mon + dt.timedelta(days=7)),                  # two weeks after that Monday
        ("u2", mon), ("u2", mon + dt.timedelta(days=6, hours=23)),
    ], EVENTS)
    got = {tuple(r) for r in metrics.signup_cohort_retention(users, events).collect()}
    w1, w2 = dt.date(2025, 12, 29), dt.date(2026, 1, 5)
    assert got == {(w1, 0, 1, 1, 1.0), (w1, 2, 1, 1, 1.0), (w2, 0, 1, 2, 0.5)}


def test_transfer_corridors_count_each_transfer_once(spark):
    ts = dt.datetime(2026, 1, 5, 12, 0, 0)
    users = spark.createDataFrame([
        ("u1", dt.datetime(2025, 12, 1), "GB", "approved", "ios", False, None),
        ("u1", dt.datetime(2025, 12, 2), "FR", "approved", "ios", False, None),   # repeated: latest record is FR
        ("u2", dt.datetime(2025, 12, 1), "US", "approved", "web", False, None),
        ("u3", dt.datetime(2025, 12, 1), None, "approved", "web", False, None),   # no country
    ], schemas.USERS)
    txns = spark.createDataFrame([
        ("t1", ts, "u1", "u2", Decimal(10), "GBP", "succeeded", "p2p_send"),
        ("t2", ts, "u2", "u3", Decimal(5), "USD", "succeeded", "p2p_send"),
        ("t3", ts, "u2", "u1", Decimal(7), "USD", "failed", "p2p_send"),
    ], "transaction_id string, created_ts timestamp, sender_user_id string, receiver_user_id string, "
       "amount decimal(38,9), currency string, status string, channel string")
    silver = clean.silver_transactions(txns, clean.silver_users(users))
    assert silver.count() == 5   # t1 and t3 repeat once per row of u1, as Silver does
    got = {(r.sender_country, r.receiver_country, r.transfers, int(r.volume), r.cross_border)
           for r in metrics.transfer_corridors(silver, clean.latest_user_records(users)).collect()}
    assert got == {("FR", "US", 1, 10, True), ("US", None, 1, 5, False)}
