"""The warehouse, daily uploads and restated figures, against a plain run of the
cleaning operators over the rows that were there at each step."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paytrail import jobs, schemas
from paytrail.operators import clean, history, metrics
from paytrail.plans import daily, ingest, warehouse
from paytrail.plans.store import VersionedStore
from paytrail.sources import upload_csv
from paytrail.sources.tables import Bronze, read_bronze, read_upload_lines

NINE = ["bronze_users", "bronze_transactions", "bronze_app_events", "silver_users", "silver_transactions", "silver_app_events",
        "gold_total_volume_transacted", "gold_daily_active_users", "gold_avg_transaction_size_per_user"]


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_other_sessions_read_the_warehouse(spark, odd_dir):
    tables, database = odd_dir, "shop"
    b = read_bronze(spark, tables)
    first = warehouse.deploy_warehouse(spark, b, database).collect()
    assert [r.object_name for r in first] == NINE
    assert warehouse.deploy_warehouse(spark, b, database).collect() == first

    other = spark.newSession()
    users = clean.silver_users(b.users)
    wanted = dict(zip(NINE, [*b, users, clean.silver_transactions(b.transactions, users), clean.silver_app_events(b.app_events, users)]))
    wanted["gold_total_volume_transacted"] = metrics.gold_total_volume_transacted(wanted["silver_transactions"])
    wanted["gold_daily_active_users"] = metrics.gold_daily_active_users(wanted["silver_app_events"])
    wanted["gold_avg_transaction_size_per_user"] = metrics.gold_avg_transaction_size_per_user(wanted["silver_transactions"])
    for r in first:
        table = other.table(f"{database}.{r.object_name}")
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in wanted[r.object_name].schema]
        rows = multiset(table)
        assert rows == multiset(wanted[r.object_name]) and sum(rows.values()) == r.row_count

    # A row inserted later shows in the views, and the next run takes it out again.
    other.sql(f"INSERT INTO {database}.bronze_users VALUES ('new', timestamp '2026-01-01', null, null, null, null, null)")
    spark.catalog.refreshTable(f"{database}.bronze_users")
    assert spark.table(f"{database}.silver_users").filter("user_id = 'new'").count() == 1
    assert warehouse.deploy_warehouse(spark, b, database).collect() == first


def test_warehouse_replaces_other_objects(spark, odd_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_old")
    spark.sql("CREATE TABLE shop_old.bronze_users (user_id int) USING parquet")
    spark.sql("CREATE VIEW shop_old.bronze_transactions AS SELECT 1 AS x")
    rows = warehouse.deploy_warehouse(spark, read_bronze(spark, odd_dir), "shop_old").collect()
    assert spark.table("shop_old.bronze_users").columns == schemas.USER_COLUMNS and len(rows) == 9


def bronze_up_to(spark, tables, lines, batches):
    """Bronze and the accepted rows of some batches."""
    part = lines.filter(daily.batch_of("file_name").isin(batches))
    return Bronze(*(
        old.unionByName(upload_csv.load_csv(part, kind).select(*kind.schema.fieldNames()))
        for old, kind in zip(read_bronze(spark, tables), upload_csv.KINDS)))


def test_metrics_after_each_batch(spark, odd_dir, scratch_dir):
    tables = odd_dir
    lines = read_upload_lines(spark, tables, "daily_upload_lines").cache()
    got = daily.ingest_daily_uploads(spark, tables, lines, scratch_dir).orderBy("batch").collect()
    batches = sorted({r[0] for r in lines.select(daily.batch_of("file_name")).collect()})
    assert [r.batch for r in got] == batches
    for i in (0, len(batches) - 1):
        b = bronze_up_to(spark, tables, lines, batches[: i + 1])
        users = clean.silver_users(b.users)
        txns = clean.silver_transactions(b.transactions, users).cache()
        assert got[i].total_volume_transacted == metrics.gold_total_volume_transacted(txns).first()[0]
        assert got[i].avg_transaction_size_per_user == metrics.gold_avg_transaction_size_per_user(txns).first()[0]
        assert got[i].active_users == clean.silver_app_events(b.app_events, users).select("user_id").distinct().count()
    assert multiset(VersionedStore(spark, f"{scratch_dir}/medallion").read("silver_transactions")) == multiset(txns)


def test_stopped_and_repeated_ingests(spark, sf0001, scratch_dir):
    lines = read_upload_lines(spark, sf0001, "daily_upload_lines").cache()
    first_batch = min(r[0] for r in lines.select(daily.batch_of("file_name")).collect())
    whole = multiset(daily.ingest_daily_uploads(spark, sf0001, lines, os.path.join(scratch_dir, "whole")))
    # Here one batch was reported before, and a stop came after the next files had entered Bronze.
    root = os.path.join(scratch_dir, "stopped")
    one = daily.ingest_daily_uploads(spark, sf0001, lines.filter(daily.batch_of("file_name") == first_batch), root)
    assert one.count() == 1
    ingest.append_upload_to_bronze(spark, f"{root}/bronze", lines.filter("file_name like '%users.csv'"))
    assert multiset(daily.ingest_daily_uploads(spark, sf0001, lines, root)) == whole
    run = VersionedStore(spark, f"{root}/medallion").current_run()
    assert multiset(daily.ingest_daily_uploads(spark, sf0001, lines, root)) == whole
    assert VersionedStore(spark, f"{root}/medallion").current_run() == run


def test_import_follows_an_emptied_table(spark, scratch_dir):
    source, store = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "store")
    for name, schema in schemas.BRONZE.values():
        spark.createDataFrame([(None,) * len(schema)] * 3, schema).write.parquet(f"{source}/{name}")
    ingest.import_bronze(spark, store, source)
    spark.createDataFrame([], schemas.USERS).write.mode("overwrite").parquet(f"{source}/bronze_users")
    assert ingest.import_bronze(spark, store, source) == ["bronze_users"]
    stored = ingest.read_store(spark, store)
    assert stored.users.count() == 0 and stored.transactions.count() == 3


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_restatements_match_figures_of_each_date(spark, request, which):
    tables = request.getfixturevalue(which)
    txns, events = (jobs._feed(spark, tables, t).cache() for t in ("transactions", "app_events"))
    users = clean.silver_users(read_bronze(spark, tables).users).cache()
    got = history.restatements(txns, events, users).collect()
    assert len({(r.day, r.as_of) for r in got}) == len(got)
    dates = sorted({r[0] for df in (txns, events) for r in df.select(F.to_date("ingested_ts")).distinct().collect()})
    for date in dates[2::3]:
        there = F.to_date("ingested_ts") <= F.lit(date)
        latest = txns.filter(there).groupBy("transaction_id").agg(F.max(F.struct(
            "created_ts", "ingested_ts", *[c for c in schemas.TRANSACTION_COLUMNS if c not in ("transaction_id", "created_ts")])).alias("v"))
        silver = clean.silver_transactions(latest.select("transaction_id", "v.*"), users)
        want = {r.day: (r.succeeded_volume, r.dau) for r in metrics.daily_payments_summary(silver, clean.active_events(events.filter(there), users)).collect()}
        have = {}
        for r in sorted(got, key=lambda r: r.as_of):
            if r.as_of <= date:
                have[r.day] = (r.succeeded_volume, r.dau)
        assert {d: v for d, v in have.items() if v != (0, 0)} == {d: v for d, v in want.items() if v != (0, 0)}
    assert all(r.volume_change or r.dau_change for r in got)


def test_withdrawn_batches_leave_no_trace(spark, odd_dir, scratch_dir):
    lines = read_upload_lines(spark, odd_dir, "daily_upload_lines").cache()
    batches = sorted({r[0] for r in lines.select(daily.batch_of("file_name")).collect()})
    daily.ingest_daily_uploads(spark, odd_dir, lines, scratch_dir)
    got = daily.withdraw_upload_batch(spark, odd_dir, lines, scratch_dir, batches[1] + "/")

    def figures(chosen):
        b = bronze_up_to(spark, odd_dir, lines, chosen)
        users = clean.silver_users(b.users)
        txns = clean.silver_transactions(b.transactions, users)
        daily_rows = metrics.daily_payments_summary(txns, clean.active_events(b.app_events, users)).collect()
        return b, txns, {r.day: (r.succeeded_volume, r.dau) for r in daily_rows}

    _, _, before = figures(batches)
    rest, txns, after = figures(batches[:1] + batches[2:])
    changed = {d: before.get(d, (0, 0)) + after.get(d, (0, 0)) for d in {*before, *after} if before.get(d, (0, 0)) != after.get(d, (0, 0))}
    assert changed and {r.day: (r.volume_before, r.dau_before, r.volume_after, r.dau_after) for r in got.collect()} == changed
    store, silver = f"{scratch_dir}/bronze", VersionedStore(spark, f"{scratch_dir}/medallion")
    assert multiset(ingest.read_store(spark, store).transactions) == multiset(rest.transactions)
    assert multiset(silver.read("silver_transactions")) == multiset(txns)
    gone = upload_csv.load_csv(lines.filter(daily.batch_of("file_name") == batches[1]), upload_csv.TRANSACTIONS_CSV)
    assert multiset(ingest.read_withdrawn(spark, store, "transactions").select(*schemas.TRANSACTION_COLUMNS)) == multiset(gone.select(*schemas.TRANSACTION_COLUMNS))
    run = silver.current_run()
    again = daily.withdraw_upload_batch(spark, odd_dir, lines, scratch_dir, batches[1] + "/")
    assert multiset(again) == multiset(got) and silver.current_run() == run
