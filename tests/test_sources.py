"""Catalog tables, whole-file CSV loads and the anomaly sub-counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.operators import clean, profile
from paytrail.sources.tables import create_bronze, scan_layer
from tests.fixtures import edge_case_bronze


def test_create_bronze_tables(spark):
    names = create_bronze(spark, "paytrail_test")
    assert names == ["paytrail_test.bronze_users", "paytrail_test.bronze_transactions",
                     "paytrail_test.bronze_app_events"]
    for name, (_, schema) in zip(names, (schemas.BRONZE[t] for t in ("users", "transactions", "app_events"))):
        t = scan_layer(spark, name)
        assert t.count() == 0 and [f.dataType for f in t.schema.fields] == [f.dataType for f in schema.fields]
    create_bronze(spark, "paytrail_test")


def test_sub_counts_add_up_to_the_report(spark):
    b = edge_case_bronze(spark)
    parts = (profile.row_counts(*b).unionByName(profile.txn_invalid_amount(b.transactions))
             .unionByName(profile.txn_unknown_users(b.transactions, b.users))
             .unionByName(profile.evt_unknown_user(b.app_events, b.users)))
    assert sorted(parts.collect()) == sorted(profile.anomaly_report(*b).collect())


def test_reporting_window_modes(spark):
    b = edge_case_bronze(spark)
    kept = clean.reporting_window(b.app_events, "event_ts", "2026-01", "keep")
    assert kept.count() == b.app_events.filter(F.col("event_ts").isNotNull()).count()
    flagged = clean.reporting_window(b.transactions, "created_ts", "2026-01", "flag")
    sides = {r.window_side for r in flagged.collect()}
    assert sides == {"inside", "after", None}
