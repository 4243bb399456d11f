"""Streaming jobs over several micro-batches: final results equal the batch
queries, late rows within the allowed lateness count, and a restart from the
checkpoint counts nothing twice."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paytrail import jobs, schemas
from paytrail.operators import clean, metrics, profile, reports
from paytrail.sources.tables import read_bronze
from paytrail.streaming import streams
from tests.fixtures import edge_case_bronze


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def split_into_files(df, folder, parts, order_col):
    """Writes ``df`` as ``parts`` files in arrival order, one per micro-batch."""
    ranked = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


@pytest.fixture(scope="module")
def bronze(spark):
    return read_bronze(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def landing(bronze, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    # Arrival order by a hash of the id, so days arrive mixed; NULL-time rows included.
    for name, df, key in [("events", bronze.app_events, "event_id"), ("txns", bronze.transactions, "transaction_id")]:
        split_into_files(df.withColumn("_o", F.xxhash64(key)), os.path.join(root, name), 4, "_o")
    return root


def stream(spark, folder, schema):
    return spark.readStream.schema(schema.add("_o", "long")).option("maxFilesPerTrigger", "1").parquet(
        folder + "/*").drop("_o")


def copy_schema(s):
    from pyspark.sql import types as T
    return T.StructType(list(s.fields))


def test_silver_events_stream(spark, bronze, landing, tmp_path):
    su = clean.silver_users(bronze.users)
    src = stream(spark, os.path.join(landing, "events"), copy_schema(schemas.APP_EVENTS))
    out = streams.stream_silver_app_events(spark, src, su, str(tmp_path))
    want = multiset(clean.silver_app_events(bronze.app_events, su))
    assert multiset(out) == want
    again = streams.stream_silver_app_events(spark, stream(spark, os.path.join(landing, "events"),
                                                           copy_schema(schemas.APP_EVENTS)), su, str(tmp_path))
    assert multiset(again) == want


def test_dau_streams(spark, bronze, landing, tmp_path):
    su = clean.silver_users(bronze.users)
    ev = os.path.join(landing, "events")
    # The hash order mixes days in every batch, so a lateness of a whole month keeps all rows.
    got = streams.stream_daily_active_users(spark, stream(spark, ev, copy_schema(schemas.APP_EVENTS)), su,
                                            str(tmp_path / "clean"), lateness="40 days")
    assert multiset(got) == multiset(metrics.gold_daily_active_users(clean.silver_app_events(bronze.app_events, su)))
    raw = streams.stream_raw_daily_active_users(spark, stream(spark, ev, copy_schema(schemas.APP_EVENTS)),
                                                str(tmp_path / "raw"), lateness="40 days")
    assert multiset(raw) == multiset(reports.raw_daily_active_users(bronze.app_events))
    # Restart: nothing new arrives and nothing is counted twice.
    again = streams.stream_raw_daily_active_users(spark, stream(spark, ev, copy_schema(schemas.APP_EVENTS)),
                                                  str(tmp_path / "raw"), lateness="40 days")
    assert multiset(again) == multiset(raw)


def test_volume_stream_with_short_lateness(spark, bronze, landing, tmp_path):
    tx = os.path.join(landing, "txns")
    got = {r.day: r.volume for r in streams.stream_raw_daily_volume(
        spark, stream(spark, tx, copy_schema(schemas.TRANSACTIONS)), str(tmp_path), lateness="40 days").collect()}
    want = {r.day: r.volume for r in reports.raw_daily_volume(bronze.transactions).collect()}
    assert got == want
    # With a one-day lateness some late rows may be left out, never added.
    short = {r.day: r.volume for r in streams.stream_raw_daily_volume(
        spark, stream(spark, tx, copy_schema(schemas.TRANSACTIONS)), str(tmp_path / "short"), lateness="1 day").collect()}
    assert set(short) <= set(want) and all(short[d] <= want[d] for d in short)


def test_anomaly_count_stream(spark, bronze, landing, tmp_path):
    got = streams.stream_anomaly_counts(
        spark, stream(spark, os.path.join(landing, "txns"), copy_schema(schemas.TRANSACTIONS)),
        stream(spark, os.path.join(landing, "events"), copy_schema(schemas.APP_EVENTS)), bronze.users, str(tmp_path))
    assert got.collect() == profile.anomaly_report(*bronze).collect()


def test_upsert_stream(spark, bronze, landing, tmp_path):
    su = clean.silver_users(bronze.users)
    got = streams.stream_upsert_silver_transactions(
        spark, stream(spark, os.path.join(landing, "txns"), copy_schema(schemas.TRANSACTIONS)), su, str(tmp_path))
    assert multiset(got) == multiset(clean.silver_transactions(bronze.transactions, su))


def test_rows_within_the_lateness_count(spark, tmp_path):
    """An event almost two days old counts when three days are allowed."""
    folder = tmp_path / "feed"
    at = lambda i, ts: spark.sql(f"select 'e{i}' as event_id, timestamp '{ts}' as event_ts, 'u{i}' as user_id")
    run = lambda: {str(r.day): r.dau for r in streams.stream_raw_daily_active_users(
        spark, spark.readStream.schema("event_id string, event_ts timestamp, user_id string").parquet(str(folder)), str(tmp_path / "out"),
        lateness="3 days").collect()}
    at(1, "2026-01-04 00:06:00").write.mode("append").parquet(str(folder))
    run()
    at(2, "2026-01-04 00:07:00").write.mode("append").parquet(str(folder))
    run()
    at(3, "2026-01-01 23:50:00").write.mode("append").parquet(str(folder))
    assert run() == {"2026-01-04": 2, "2026-01-01": 1}


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The same tables as folders of several files, once called ``name`` and once ``name.parquet``."""
    bronze, roots = edge_case_bronze(spark), [str(tmp_path_factory.mktemp("folders")) for _ in range(2)]
    tables = {schemas.BRONZE[short][0]: df for short, df in zip(("users", "transactions", "app_events"), bronze)}
    for short in ("transactions", "app_events"):
        df = tables[schemas.BRONZE[short][0]]
        tables[f"feed_{short}"] = df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in schemas.feed(short)))
    for name, df in tables.items():
        for root, suffix in zip(roots, ("", ".parquet")):
            df.repartition(3).write.parquet(f"{root}/{name}{suffix}")
    return roots


@pytest.mark.parametrize("name", [
    "stream_anomaly_counts",
    "stream_daily_active_users",
    "stream_payments_dashboard",
    "stream_raw_daily_active_users",
    "stream_raw_daily_volume",
    "stream_silver_app_events",
    "stream_upsert_silver_transactions",
])
def test_streams_read_tables_in_folders_named_like_files(spark, folder_tables, name):
    plain, like_files = (multiset(getattr(jobs, name)(spark, root)) for root in folder_tables)
    assert plain and like_files == plain


@pytest.fixture(scope="module")
def text_tables(spark, folder_tables, tmp_path_factory):
    """The tables of ``folder_tables`` with every column stored as text."""
    root = str(tmp_path_factory.mktemp("texts"))
    for name in ("bronze_users", "bronze_transactions", "bronze_app_events", "feed_transactions", "feed_app_events"):
        df = spark.read.parquet(f"{folder_tables[0]}/{name}")
        df.select(*(F.col(c).cast("string").alias(c) for c in df.columns)).write.parquet(f"{root}/{name}")
    return root


@pytest.mark.parametrize("name", [
    "stream_daily_active_users",
    "stream_payments_dashboard",
    "stream_raw_daily_active_users",
    "stream_raw_daily_volume",
    "stream_silver_app_events",
    "stream_upsert_silver_transactions",
])
def test_streams_convert_stored_types(spark, folder_tables, text_tables, name):
    typed, texts = (multiset(getattr(jobs, name)(spark, root)) for root in (folder_tables[0], text_tables))
    assert typed and texts == typed
