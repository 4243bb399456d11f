"""Stand-in generators and fault injectors: target shares within four
binomial standard deviations, and the same rows under any partitioning."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paytrail.functions.time import month_bounds
from paytrail.operators import faults, synth
from paytrail.sources.tables import read_bronze


@pytest.fixture(scope="module")
def big(spark):
    return read_bronze(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def users(big):
    return synth.synth_users(big.users).cache()


def within(count, n, p, k=4.0):
    sd = math.sqrt(n * p * (1 - p)) or 1.0
    return abs(count - n * p) <= k * sd


def shares_ok(df, col, values, weights):
    n = df.count()
    got = Counter({r[0]: r[1] for r in df.groupBy(col).count().collect()})
    total = sum(weights)
    return all(within(got.get(v, 0), n, w / total) for v, w in zip(values, weights)), got


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_users(users, big):
    n = big.users.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert users.count() == n
    for col, vals, w in [("country", synth.COUNTRIES, synth.COUNTRY_WEIGHTS), ("kyc_status", synth.KYC, synth.KYC_WEIGHTS),
                         ("device_os", synth.DEVICE_OS, synth.DEVICE_OS_WEIGHTS)]:
        ok, got = shares_ok(users, col, vals, w)
        assert ok, (col, got)
    start, end = month_bounds("2026-01")
    inside = users.filter((F.col("signup_ts") >= start) & (F.col("signup_ts") < end)).count()
    assert within(inside, n, 0.75)
    assert users.filter(F.col("signup_ts") < F.lit(start) - F.expr("INTERVAL 91 DAYS")).count() == 0
    deleted = users.filter("is_deleted").count()
    assert within(deleted, n, 0.04)
    bad = users.filter(
        (F.col("is_deleted") & (F.col("deleted_ts").isNull() | (F.col("deleted_ts") < start) | (F.col("deleted_ts") >= end)))
        | (~F.col("is_deleted") & F.col("deleted_ts").isNotNull())
    ).count()
    assert bad == 0
    assert users.filter(F.col("signup_ts").isNull() | F.col("country").isNull()).count() == 0


def test_same_rows_under_any_partitioning(spark, big, users):
    u1 = multiset(synth.synth_users(big.users.repartition(1)))
    u2 = multiset(synth.synth_users(big.users.repartition(13, "country")))
    assert u1 == u2 == multiset(users)
    keys = big.transactions.limit(3000).cache()
    t1 = multiset(synth.synth_transactions(keys.repartition(1), users.repartition(3)))
    t2 = multiset(synth.synth_transactions(keys.repartition(9), users.repartition(11)))
    assert t1 == t2
    e1 = multiset(synth.synth_app_events(big.app_events.limit(3000).repartition(2), users))
    e2 = multiset(synth.synth_app_events(big.app_events.limit(3000).repartition(5), users.repartition(1)))
    assert e1 == e2


def test_transactions(big, users):
    t = synth.synth_transactions(big.transactions, users).cache()
    n = t.count()
    assert n == big.transactions.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    assert t.filter(" OR ".join(f"{c} IS NULL" for c in t.columns)).count() == 0
    for col, vals, w in [("currency", synth.CURRENCIES, synth.CURRENCY_WEIGHTS),
                         ("status", synth.STATUSES, synth.STATUS_WEIGHTS),
                         ("channel", synth.CHANNELS, synth.CHANNEL_WEIGHTS)]:
        ok, got = shares_ok(t, col, vals, w)
        assert ok, (col, got)
    joined = t.join(users.select(F.col("user_id").alias("sender_user_id"), "signup_ts"), "sender_user_id")
    assert joined.filter(F.col("created_ts") < F.col("signup_ts")).count() == 0
    assert t.filter("amount > 2500 OR amount <= 0").count() == 0
    median = float(t.agg(F.percentile_approx(F.col("amount").cast("double"), 0.5, 100000)).first()[0])
    assert abs(median - 22.2) / 22.2 < 0.02
    self_share = t.filter("sender_user_id = receiver_user_id").count() / n
    assert self_share < 5.0 / users.count() + 0.001
    # Senders are uniform: no user sends far more than the binomial bound.
    m = users.count()
    top = t.groupBy("sender_user_id").count().agg(F.max("count")).first()[0]
    assert top <= n / m + 6 * math.sqrt(n / m) + 3


def test_events(big, users):
    e = synth.synth_app_events(big.app_events, users).cache()
    ok, got = shares_ok(e, "event_type", synth.EVENT_TYPES, synth.EVENT_TYPE_WEIGHTS)
    assert ok, got
    ok, got = shares_ok(e, "platform", synth.PLATFORMS, synth.PLATFORM_WEIGHTS)
    assert ok, got
    assert e.filter("event_type IN ('login', 'button_click') AND page IS NOT NULL").count() == 0
    assert e.filter("event_type IN ('login', 'page_view') AND button_id IS NOT NULL").count() == 0
    clicks = e.filter("event_type IN ('button_click', 'p2p_initiate', 'p2p_confirm')")
    ok, got = shares_ok(clicks.fillna("none", ["button_id"]), "button_id",
                        [b or "none" for b in synth.BUTTONS], synth.BUTTON_WEIGHTS)
    assert ok, got
    assert e.filter(~F.col("session_id").rlike("^s_[0-9a-f]{12}$")).count() == 0
    assert e.select("session_id").distinct().count() == e.count()


def test_injectors(big):
    t, u, ev = big.transactions, big.users, big.app_events
    n = t.count()
    bad = faults.inject_invalid_amounts(t)
    changed = bad.exceptAll(t).count()
    assert bad.count() == n and within(changed, n, 0.01, 4.5)
    kinds = bad.exceptAll(t).select(
        F.when(F.col("amount") == 0, "zero").when(F.col("amount") < 0, "negative").otherwise("high").alias("k"))
    per = Counter(r.k for r in kinds.collect())
    assert all(within(per[k], changed, 1 / 3) for k in ("zero", "negative", "high"))
    assert bad.exceptAll(t).filter("amount < -50 OR (amount < 0 AND amount > -0.01)").count() == 0

    orphans = faults.inject_orphan_receivers(t, u)
    new = orphans.exceptAll(t)
    assert orphans.count() == n and within(new.count(), n, 0.01)
    assert new.join(u, new.receiver_user_id == u.user_id, "left_semi").count() == 0
    assert new.select("receiver_user_id").distinct().count() == new.distinct().count()

    shifted = faults.inject_time_shift(t)
    assert shifted.count() == n
    moved = t.exceptAll(shifted).count()
    timed = t.filter("created_ts IS NOT NULL").count()
    assert within(moved, timed, 0.02)

    unknown = faults.inject_unknown_users(ev, u)
    assert unknown.count() == ev.count()
    newu = unknown.exceptAll(ev)
    assert within(newu.count(), ev.count(), 0.02)
    assert newu.join(u, "user_id", "left_semi").count() == 0


def test_identical_rows_are_treated_alike(spark, big):
    t = big.transactions.limit(500)
    doubled = t.unionByName(t)
    out = faults.inject_invalid_amounts(doubled, rate=0.5)
    assert multiset(out) == multiset(faults.inject_invalid_amounts(t, rate=0.5)) + multiset(
        faults.inject_invalid_amounts(t, rate=0.5))


def test_repair_before_signup(big):
    t, u = big.transactions, big.users
    out = faults.repair_before_signup(t, u)
    assert out.count() == t.count()
    first = u.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.min("signup_ts").alias("s"))
    joined = out.join(first, out.sender_user_id == first.user_id)
    assert joined.filter(F.col("created_ts") < F.col("s")).count() == 0
    early = t.join(first, t.sender_user_id == first.user_id).filter(F.col("created_ts") < F.col("s"))
    moved = out.exceptAll(t)
    assert moved.count() == early.count()
    gaps = moved.join(first, moved.sender_user_id == first.user_id).select(
        ((F.unix_seconds("created_ts") - F.unix_seconds("s")) / 60).alias("m"))
    assert gaps.filter("m < 1 OR m > 60 OR m != floor(m)").count() == 0
