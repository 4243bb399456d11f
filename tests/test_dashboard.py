"""The live dashboard equals the batch metrics, however its rows are dealt into batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paytrail import jobs, schemas
from paytrail.functions.time import utc_date
from paytrail.operators import clean, metrics
from paytrail.sources.tables import read_bronze
from paytrail.streaming import dashboard, streams


def by_batch(txns, events, users):
    """The figures from plain joins over the whole tables."""
    silver = clean.silver_users(users)
    summary = metrics.daily_payments_summary(clean.silver_transactions(txns.select(*schemas.TRANSACTION_COLUMNS), silver),
                                             clean.active_events(events, silver))
    days = {r.day: [r.succeeded_volume, r.dau, 0, 0, 0, 0] for r in summary.collect()}
    known = {r[0] for r in users.select("user_id").collect()} - {None}
    for r in txns.select(utc_date("created_ts").alias("day"), "amount", *clean.PARTIES).filter("day is not null").collect():
        row = days.setdefault(r.day, [0, 0, 0, 0, 0, 0])
        row[2] += 1
        row[3] += r.amount is not None and not 0 < r.amount <= 100000 or r.sender_user_id not in known or r.receiver_user_id not in known
    for r in events.select(utc_date("event_ts").alias("day"), "user_id").filter("day is not null").collect():
        row = days.setdefault(r.day, [0, 0, 0, 0, 0, 0])
        row[4] += 1
        row[5] += r.user_id is not None and r.user_id not in known
    return days


def test_any_order_and_batches(spark, odd_dir, scratch_dir):
    users = read_bronze(spark, odd_dir).users.cache()
    feeds = {t: jobs._feed(spark, odd_dir, t).cache() for t in ("transactions", "app_events")}
    for name, feed in feeds.items():  # shuffled, so later versions often come first
        feed.repartition(4, F.xxhash64(*feed.columns[:3])).write.parquet(f"{scratch_dir}/{name}")

    def run():
        txns, events = (streams.read_stream(spark, f"{scratch_dir}/{t}", schemas.feed(t), max_files_per_trigger=2) for t in feeds)
        rows = dashboard.stream_payments_dashboard(spark, txns, events, users, os.path.join(scratch_dir, "board")).collect()
        return {r.day: [r.succeeded_volume, r.dau, r.transfer_rows, r.bad_transfer_rows, r.event_rows, r.bad_event_rows] for r in rows}, rows

    got, rows = run()
    assert got == by_batch(feeds["transactions"], feeds["app_events"], users)
    for r in rows:
        assert r.transfer_anomaly_rate == (pytest.approx(r.bad_transfer_rows / r.transfer_rows) if r.transfer_rows else None)
    # A restart goes on where it stopped: with more rows, and with none.
    for name, feed in feeds.items():
        feed.limit(50).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
    more = {t: feed.unionByName(spark.read.schema(feed.schema).parquet(f"{scratch_dir}/{t}").exceptAll(feed)) for t, feed in feeds.items()}
    want = by_batch(more["transactions"], more["app_events"], users)
    assert run()[0] == want
    assert run()[0] == want
