"""Silver and Gold on whole test tables, counted out row by row in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from paytrail import jobs
from paytrail.sources.tables import read_bronze

NANO = Decimal("0.000000001")


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bronze(spark, tables):
    users, txns, events = (df.collect() for df in read_bronze(spark, tables))
    members = defaultdict(list)
    for u in users:
        if u.user_id is not None and u.signup_ts is not None:
            members[u.user_id].append(u)
    return members, txns, events


def mean(values):
    return (sum(values) / len(values)).quantize(NANO, ROUND_HALF_UP)


def test_transfers_and_their_metrics(spark, tables, bronze):
    members, txns, _ = bronze
    newest = defaultdict(list)
    for t in txns:
        if t.transaction_id is not None:
            newest[t.transaction_id].append(t)
    got = Counter(tuple(r) for r in jobs.silver_transactions(spark, tables).collect())
    chosen = {r[0]: r for r in got}
    for key, rows in newest.items():
        times = [t.created_ts for t in rows if t.created_ts]
        last = {tuple(t) for t in rows if times and t.created_ts == max(times)}
        # Of different rows with the same latest time any may be chosen.
        worth = {}
        for t in last:
            _, at, sender, receiver, amount, currency, status, _ = t
            complete = None not in (sender, receiver, amount, currency, status)
            worth[t] = complete and 0 < amount <= 100000 and (
                sum(u.signup_ts <= at for u in members[sender]) * sum(u.signup_ts <= at for u in members[receiver]))
        if key in chosen:
            assert got[chosen[key]] == worth[chosen[key]]
        else:
            assert not worth or not all(worth.values())
    assert set(chosen) <= set(newest) and len(chosen) > 50

    paid = defaultdict(list)
    for row, n in got.items():
        if row[6] == "succeeded":
            paid[row[2]] += [row[4]] * n
    assert jobs.gold_total_volume_transacted(spark, tables).first()[0] == sum(map(sum, paid.values()))
    means = {user: mean(amounts) for user, amounts in paid.items()}
    assert dict(tuple(r) for r in jobs.avg_txn_amount_by_sender(spark, tables).collect()) == means
    assert jobs.gold_avg_transaction_size_per_user(spark, tables).first()[0] == mean(list(means.values()))


def test_events_and_active_users(spark, tables, bronze):
    members, _, events = bronze
    want, active = Counter(), defaultdict(set)
    for e in events:
        if None not in (e.event_id, e.event_ts, e.event_type, e.user_id):
            n = sum(u.signup_ts <= e.event_ts and not (u.is_deleted and u.deleted_ts and e.event_ts > u.deleted_ts) for u in members[e.user_id])
            if n:
                want[tuple(e)] += n
                active[e.event_ts.date()].add(e.user_id)
    assert Counter(tuple(r) for r in jobs.silver_app_events(spark, tables).collect()) == want
    assert {r.day: r.dau for r in jobs.gold_daily_active_users(spark, tables).collect()} == {d: len(u) for d, u in active.items()}


@pytest.mark.parametrize("stream,batch", [
    ("stream_silver_app_events", "silver_app_events"), ("stream_daily_active_users", "gold_daily_active_users"),
    ("stream_upsert_silver_transactions", "silver_transactions")])
def test_finished_streams_hold_the_batch_result(spark, odd_dir, stream, batch):
    assert Counter(map(tuple, getattr(jobs, stream)(spark, odd_dir).collect())) == Counter(map(tuple, getattr(jobs, batch)(spark, odd_dir).collect()))
