"""Sliced transfers against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

from paytrail import jobs, schemas
from paytrail.operators import clean, slices
from paytrail.sources.tables import read_bronze


def test_cube_has_every_subtotal(spark, odd_dir):
    b = read_bronze(spark, odd_dir)
    txns = clean.silver_transactions_unique_users(b.transactions, b.users).filter("status = 'succeeded'").selectExpr(
        "sender_user_id AS id", "to_date(created_ts) AS day", "channel", "amount").collect()
    rows = defaultdict(list)
    for u in b.users.filter("signup_ts IS NOT NULL").collect():
        rows[u.user_id].append(u)
    least = lambda us, c: min((u[c] for u in us if u[c] is not None), default=None)
    traits = {}
    for i, us in rows.items():
        last = [u for u in us if u.signup_ts == max(u.signup_ts for u in us)]
        traits[i] = (least(last, "country"), least(last, "device_os"))
    want = defaultdict(lambda: [0, Decimal(0), set()])
    for t in txns:
        values = dict(zip(slices.DIMENSIONS, (t.day, *traits[t.id], t.channel)))
        for size in range(5):
            for kept in combinations(slices.DIMENSIONS, size):
                cell = want[(",".join(kept), *(values[d] if d in kept else None for d in slices.DIMENSIONS))]
                cell[0] += 1
                cell[1] += t.amount
                cell[2].add(t.id)
    got = jobs.payments_cube(spark, odd_dir).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (n, v, len(s)) for k, (n, v, s) in want.items()} and len(got) == len(want)


def test_platform_of_the_latest_event(spark):
    """Made-up events and transfers of 1, 2, 4 and so on, so that each sum tells which transfers are in it."""
    start = datetime(2026, 1, 5, 10)
    at = lambda minutes: start + timedelta(minutes=minutes)
    events = [("a", 0, "web"), ("a", 0, "ios"), ("a", 10, None), ("a", 59, "android"), ("a", 300, "web"), ("b", 5, "web")]
    sent = [("a", -1), ("a", 0), ("a", 30), ("a", 61), ("a", 250), ("a", 300), ("b", 4), ("b", 60 * 24), ("c", 1)]
    events = spark.createDataFrame([("e", at(m), u, "login", None, None, None, p) for u, m, p in events], schemas.APP_EVENTS)
    txns = spark.createDataFrame([(f"t{i}", at(m), u, "z", Decimal(2**i), "GBP", "succeeded", None) for i, (u, m) in enumerate(sent)], schemas.TRANSACTIONS)
    got = {(r.day.day, r.platform): (r.transfers, int(r.volume)) for r in slices.transfer_volume_by_platform(txns, events).collect()}
    assert got == {(5, None): (3, 1 + 64 + 256), (5, "ios"): (2, 2 + 4), (5, "android"): (2, 8 + 16), (5, "web"): (1, 32), (6, "web"): (1, 128)}
