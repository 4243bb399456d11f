"""Stored outputs: exactly-once loads, atomic refreshes, live views and
CSV round trips."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.operators import clean, metrics
from paytrail.plans import ingest, medallion, report, upserts, views
from paytrail.plans.store import BucketedStore, VersionedStore
from paytrail.sources import upload_csv
from paytrail.sources.tables import read_bronze, read_upload_lines


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_append_upload_exactly_once_and_restart(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    lines = read_upload_lines(spark, sf001)
    assert len(ingest.import_bronze(spark, store, sf001)) == 3
    assert ingest.import_bronze(spark, store, sf001) == []
    before = ingest.read_store(spark, store)
    old = {name: multiset(df) for name, df in zip(["u", "t", "e"], before)}

    first = {r.file_name: r for r in ingest.append_upload_to_bronze(spark, store, lines).collect()}
    assert len(first) == 3
    for r in first.values():
        assert r.rows_loaded + r.rows_rejected == r.data_lines
    after = ingest.read_store(spark, store)
    accepted = {
        "u": upload_csv.load_csv(lines, upload_csv.USERS_CSV).select(*schemas.USER_COLUMNS),
        "t": upload_csv.load_csv(lines, upload_csv.TRANSACTIONS_CSV).select(*schemas.TRANSACTION_COLUMNS),
        "e": upload_csv.load_csv(lines, upload_csv.APP_EVENTS_CSV).select(*schemas.EVENT_COLUMNS),
    }
    for key, df in zip(["u", "t", "e"], after):
        assert multiset(df) == old[key] + multiset(accepted[key])

    # A re-run loads nothing twice and reports the same per-file figures.
    again = {r.file_name: r for r in ingest.append_upload_to_bronze(spark, store, lines).collect()}
    assert again == first
    for key, df in zip(["u", "t", "e"], ingest.read_store(spark, store)):
        assert multiset(df) == old[key] + multiset(accepted[key])

    # A stop after the rows were written but before the file was recorded:
    # the restart rewrites that file's partition instead of appending it again.
    ledger = spark.read.parquet(os.path.join(store, ingest.LEDGER))
    victim = ledger.filter(F.col("target_table") == "bronze_app_events").first()
    load_dir = [d for d in os.listdir(os.path.join(store, ingest.LEDGER)) if d.startswith("load=f")]
    for d in load_dir:
        part = spark.read.parquet(os.path.join(store, ingest.LEDGER, d))
        if part.filter(F.col("file_name") == victim.file_name).count():
            shutil.rmtree(os.path.join(store, ingest.LEDGER, d))
    ingest.append_upload_to_bronze(spark, store, lines)
    for key, df in zip(["u", "t", "e"], ingest.read_store(spark, store)):
        assert multiset(df) == old[key] + multiset(accepted[key])
    q = ingest.read_quarantine(spark, store)
    assert multiset(q) == multiset(upload_csv.quarantine_bad_csv_lines(lines))


def test_medallion_refresh_is_repeatable(spark, sf001, scratch_dir):
    b = read_bronze(spark, sf001)
    root = os.path.join(scratch_dir, "medallion")
    first = {r.table_name: r.row_count for r in medallion.medallion_refresh(spark, b, root).collect()}
    store = VersionedStore(spark, root)
    run1 = store.current_run()
    silver1 = multiset(store.read("silver_transactions"))
    # A run that stops after writing one table leaves the committed set untouched.
    partial = store.new_run()
    store.write("silver_users", partial, b.users.limit(3))
    assert store.current_run() == run1
    assert multiset(store.read("silver_transactions")) == silver1
    second = {r.table_name: r.row_count for r in medallion.medallion_refresh(spark, b, root).collect()}
    assert first == second and store.current_run() != run1
    assert multiset(store.read("silver_transactions")) == silver1
    su = clean.silver_users(b.users)
    assert first["silver_app_events"] == clean.silver_app_events(b.app_events, su).count()
    dau = multiset(metrics.gold_daily_active_users(clean.silver_app_events(b.app_events, su)))
    assert multiset(store.read("gold_daily_active_users")) == dau
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in medallion.revalidate_silver(spark, root).collect()}
    assert counts["users"][0] == counts["users"][1]
    assert counts["transactions"][0] == counts["transactions"][1]
    assert counts["app_events"][1] >= counts["app_events"][0]


def test_views_follow_bronze(spark, sf0001, scratch_dir):
    bronze_dir = os.path.join(scratch_dir, "bronze")
    b = read_bronze(spark, sf0001)
    for name, df in zip(["bronze_users", "bronze_transactions", "bronze_app_events"], b):
        df.write.parquet(os.path.join(bronze_dir, name))
    counts = {r.view_name: r.row_count for r in views.publish_silver_gold_views(spark, bronze_dir).collect()}
    su = clean.silver_users(b.users)
    assert counts["silver_transactions"] == clean.silver_transactions(b.transactions, su).count()
    assert multiset(spark.table("silver_app_events")) == multiset(clean.silver_app_events(b.app_events, su))
    assert multiset(spark.table("gold_avg_transaction_size_per_user")) == multiset(
        metrics.gold_avg_transaction_size_per_user(clean.silver_transactions(b.transactions, su)))
    before = spark.table("silver_app_events").count()
    # New Bronze files show up in the views without publishing them again.
    b.app_events.write.mode("append").parquet(os.path.join(bronze_dir, "bronze_app_events"))
    assert spark.table("silver_app_events").count() == 2 * before


def test_monthly_report_overwrites(spark, sf001, scratch_dir):
    b = read_bronze(spark, sf001)
    root = os.path.join(scratch_dir, "report")
    first = {r.dataset: r.row_count for r in report.monthly_report_datasets(spark, b, root).collect()}
    second = {r.dataset: r.row_count for r in report.monthly_report_datasets(spark, b, root).collect()}
    assert first == second and first["amount_histogram"] == 40 and first["headline_metrics"] == 1
    assert VersionedStore(spark, root).read("raw_daily_volume").count() == first["raw_daily_volume"]


def test_upsert_merges_once(spark, sf001, scratch_dir):
    b = read_bronze(spark, sf001)
    lines = read_upload_lines(spark, sf001)
    root = os.path.join(scratch_dir, "upserts")
    merged = multiset(upserts.upsert_silver_transactions(spark, b, lines, root))
    up_users = upload_csv.load_csv(lines, upload_csv.USERS_CSV).select(*schemas.USER_COLUMNS)
    up_txns = upload_csv.load_csv(lines, upload_csv.TRANSACTIONS_CSV).select(*schemas.TRANSACTION_COLUMNS)
    want = clean.silver_transactions(b.transactions.unionByName(up_txns),
                                     clean.silver_users(b.users.unionByName(up_users)))
    assert merged == multiset(want)
    assert multiset(upserts.upsert_silver_transactions(spark, b, lines, root)) == merged


def test_upsert_takes_in_new_files_and_new_bronze_rows(spark, sf001, scratch_dir):
    b = read_bronze(spark, sf001)
    lines = read_upload_lines(spark, sf001)
    root = os.path.join(scratch_dir, "upserts")
    half = b._replace(transactions=b.transactions.filter(F.crc32("transaction_id") % 2 == 0))
    upserts.upsert_silver_transactions(spark, half, lines.filter("file_name like '%/users.csv'"), root)
    merged = multiset(upserts.upsert_silver_transactions(spark, b, lines, root))
    up_users = upload_csv.load_csv(lines, upload_csv.USERS_CSV).select(*schemas.USER_COLUMNS)
    up_txns = upload_csv.load_csv(lines, upload_csv.TRANSACTIONS_CSV).select(*schemas.TRANSACTION_COLUMNS)
    assert merged == multiset(clean.silver_transactions(
        b.transactions.unionByName(up_txns), clean.silver_users(b.users.unionByName(up_users))))


def test_import_follows_changed_bronze(spark, scratch_dir):
    source, store = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "store")
    for name, schema in schemas.BRONZE.values():
        spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{source}/{name}")
    ingest.import_bronze(spark, store, source)
    user = spark.createDataFrame([("u1", None, None, None, None, None, None)], schemas.USERS)
    user.write.mode("append").parquet(f"{source}/bronze_users")
    assert ingest.import_bronze(spark, store, source) == ["bronze_users"]
    assert ingest.read_store(spark, store).users.count() == 2


def transfers(spark, rows):
    """Made-up transfers of 5 from user a to user b: id, time, and optionally receiver."""
    return spark.createDataFrame([(i, at, "a", to, Decimal(5), "GBP", "succeeded", "p2p_send") for i, at, to in rows], schemas.TRANSACTIONS)


def users_named(spark, names):
    return clean.silver_users(spark.createDataFrame([(n, datetime(2026, 1, 1), None, None, None, None, None) for n in names], schemas.USERS))


def test_small_batches_leave_other_buckets_alone(spark, scratch_dir):
    users = users_named(spark, "ab")
    day = lambda n: datetime(2026, 1, n)
    first = upserts.merge_transactions(upserts.silver_store(spark, scratch_dir), transfers(spark, [(f"t{i}", day(5), "b") for i in range(200)]), users)
    assert len(first) == 32
    late = transfers(spark, [("t7", day(6), "nobody"), ("t8", day(4), "nobody"), (None, day(6), "b")])
    store = upserts.silver_store(spark, scratch_dir)
    touched = upserts.merge_transactions(store, late, users)
    assert touched == store.buckets_of(late.filter("transaction_id IS NOT NULL")) and len(touched) <= 2
    assert {int(d.split("=")[1]) for d in os.listdir(f"{scratch_dir}/{upserts.VERSIONS}/v={store.run}") if "=" in d} == touched
    ids = {r.transaction_id for r in upserts.silver_store(spark, scratch_dir).read(upserts.SILVER).collect()}
    assert ids == {f"t{i}" for i in range(200)} - {"t7"}  # its latest version has an unknown receiver
    # The receiver signs up: only that transfer's bucket is written again, although no transfer comes.
    came = users_named(spark, ["nobody"])
    assert upserts.merge_transactions(store, late.limit(0), users.unionByName(came), came.select("user_id")) == store.buckets_of(late.filter("transaction_id = 't7'"))
    assert upserts.silver_store(spark, scratch_dir).read(upserts.SILVER).count() == 200


def test_a_stopped_merge_is_taken_up(spark, sf0001, scratch_dir, monkeypatch):
    """Files that entered the store of uploads, but not Silver, are merged by the next run."""
    b, lines = read_bronze(spark, sf0001), read_upload_lines(spark, sf0001)
    with monkeypatch.context() as stop:
        stop.setattr(BucketedStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upserts.upsert_silver_transactions(spark, b, lines, scratch_dir)
    got = multiset(upserts.upsert_silver_transactions(spark, b, lines, scratch_dir))
    assert got == multiset(upserts.upsert_silver_transactions(spark, b, lines, f"{scratch_dir}/other"))
