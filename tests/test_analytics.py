"""Payment networks against union-find, the forecast against a direct
least-squares fit, outlier scores on held-out injected outliers, and the
estimates within their error bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytrail.operators import clean, forecast, graph, metrics, outliers
from paytrail.sources.tables import read_bronze


def union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    members = {}
    for v, c in comp.items():
        members.setdefault(c, []).append(v)
    return {v: (min(members[c]), len(members[c])) for v, c in comp.items()}


def txn_frame(spark, pairs):
    rows = [(f"t{i}", dt.datetime(2026, 1, 5), a, b, 10, "GBP", "succeeded", "p2p_send") for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "transaction_id string, created_ts timestamp, sender_user_id string, "
                                       "receiver_user_id string, amount int, currency string, status string, "
                                       "channel string").withColumn("amount", F.col("amount").cast("decimal(38,9)"))


@pytest.mark.parametrize("shape", ["chain", "random", "stars"])
def test_components_match_union_find(spark, shape):
    rng = random.Random(7)
    names = [f"user{i:03d}" for i in range(120)]
    if shape == "chain":
        order = names[:]
        rng.shuffle(order)
        pairs = list(zip(order, order[1:]))
    elif shape == "random":
        pairs = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    else:
        pairs = [(names[0], n) for n in names[1:40]] + [(n, names[50]) for n in names[51:80]] + [(names[90], names[90])]
    pairs += pairs[:5]  # repeated rows change nothing
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graph.payment_graph_components(txn_frame(spark, pairs)).collect()}
    vertices = {v for p in pairs for v in p}
    assert got == union_find(pairs, vertices)


def test_components_on_tables(spark):
    b = read_bronze(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    txns = clean.silver_transactions(b.transactions, clean.silver_users(b.users))
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.payment_graph_components(txns).collect()}
    rows = metrics.succeeded(txns).select("sender_user_id", "receiver_user_id").collect()
    pairs = [(r[0], r[1]) for r in rows]
    assert got == union_find(pairs, {v for p in pairs for v in p})


def test_forecast_matches_direct_fit(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(35)]
    effect = {0: 5.0, 1: -3.0, 2: 0.0, 3: 1.0, 4: 2.0, 5: -4.0, 6: -1.0}
    y = [100 + 2.5 * i + effect[d.weekday()] for i, d in enumerate(days)]
    df = spark.createDataFrame(list(zip(days, [int(round(v)) for v in y])), "day date, dau long")
    got = forecast.dau_forecast(df, horizon=7).collect()
    t = np.arange(35.0)
    yy = np.array([r[1] for r in df.orderBy("day").collect()], dtype=float)
    slope, intercept = np.polyfit(t, yy, 1)
    resid = yy - (intercept + slope * t)
    wd = {k: resid[[d.weekday() == k for d in days]].mean() for k in range(7)}
    for r in got:
        ti = (r.day - days[0]).days
        want = intercept + slope * ti + wd[r.day.weekday()]
        assert abs(r.dau_forecast - want) < 1e-6
        assert r.dau_lower <= r.dau_forecast <= r.dau_upper
    assert [r.day for r in got] == [days[-1] + dt.timedelta(days=i) for i in range(1, 8)]


def test_forecast_held_out_accuracy(spark):
    b = read_bronze(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    su = clean.silver_users(b.users)
    daily = metrics.gold_daily_active_users(clean.active_events(b.app_events, su)).cache()
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    fc = {r.day: r.dau_forecast for r in forecast.dau_forecast(daily.filter(F.col("day") <= cut)).collect()}
    actual = {r.day: r.dau for r in daily.filter(F.col("day") > cut).collect()}
    errors = [abs(fc[d] - actual[d]) / actual[d] for d in actual]
    assert len(errors) == 7 and sum(errors) / 7 < 0.15


def test_outliers_find_held_out_spikes(spark):
    rng = random.Random(3)
    rows, spikes = [], set()
    for s in range(60):
        typical = math.exp(rng.uniform(1.5, 5.0))
        for j in range(25):
            amount = typical * math.exp(rng.gauss(0, 0.25))
            tid = f"s{s}-{j}"
            if j == 24 and s % 3 == 0:
                amount = typical * 20
                spikes.add(tid)
            rows.append((tid, dt.datetime(2026, 1, 1 + j), f"sender{s}", "r", round(amount, 2), "GBP", "succeeded", "p2p_send"))
    df = spark.createDataFrame(rows, "transaction_id string, created_ts timestamp, sender_user_id string, "
                                     "receiver_user_id string, amount double, currency string, status string, "
                                     "channel string").withColumn("amount", F.col("amount").cast("decimal(38,9)"))
    scored = outliers.transaction_amount_outliers(df).collect()
    flagged = {r.transaction_id for r in scored if r.is_outlier}
    recall = len(flagged & spikes) / len(spikes)
    precision = len(flagged & spikes) / max(len(flagged), 1)
    assert recall >= 0.95 and precision >= 0.9
    one = [r for r in scored if r.transaction_id == "s1-3"][0]
    xs = [math.log(float(r[4])) for r in rows if r[2] == "sender1" and r[0] != "s1-3"]
    allx = [math.log(float(r[4])) for r in rows]
    mu0, var0 = np.mean(allx), np.var(allx, ddof=1)
    n, k = len(xs), 5.0
    mean = (sum(xs) + k * mu0) / (n + k)
    var = (np.var(xs, ddof=1) * (n - 1) + k * var0) / (n - 1 + k)
    assert one.sender_history == n
    assert abs(one.z_score - (math.log(float(one.amount)) - mean) / math.sqrt(var)) < 1e-9


def test_estimates_within_bounds(spark):
    b = read_bronze(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    su = clean.silver_users(b.users)
    ev = clean.silver_app_events(b.app_events, su)
    exact = {r.day: r.dau for r in metrics.gold_daily_active_users(ev).collect()}
    est = {r.day: r.dau_estimate for r in metrics.approx_daily_active_users(ev.unionByName(ev)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= max(2, 0.05 * exact[d]) for d in exact)
    mau = {r.month: r.mau for r in metrics.monthly_active_users(ev).collect()}
    mau_e = {r.month: r.mau_estimate for r in metrics.approx_monthly_active_users(ev).collect()}
    assert set(mau) == set(mau_e) and all(abs(mau_e[m] - mau[m]) <= max(2, 0.05 * mau[m]) for m in mau)
    txns = clean.silver_transactions(b.transactions, su)
    q = metrics.approx_amount_quantiles(txns).first()
    amounts = sorted(r[0] for r in metrics.succeeded(txns).select("amount").collect())
    n = len(amounts)
    assert q.n == n
    for p, v in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99)]:
        target = math.ceil(p * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_forecast_of_empty_series_is_empty(spark):
    empty = spark.createDataFrame([], "day date, dau long")
    assert forecast.dau_forecast(empty).collect() == []
