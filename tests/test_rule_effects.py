"""The effect of each cleaning rule, on made-up rows that break one rule each and over tables with odd rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.operators import clean, metrics, rule_effects
from paytrail.sources.tables import read_bronze


def test_each_rule_moves_its_own_rows(spark):
    day = lambda n: datetime(2026, 1, n)
    users = spark.createDataFrame([
        ("a", day(5), None, None, None, None, None), ("b", day(5), None, None, None, True, day(10)), ("b", day(7), None, None, None, True, day(9))], schemas.USERS)
    sent = [("t1", 8, "a", "b", 1), ("t1", 7, "a", "b", 2), ("t2", 8, "a", "b", -4), ("t3", 8, "a", "x", 8), ("t4", 6, "b", "a", 16), ("t5", 8, None, "a", 32),
            ("t6", 3, "a", "x", 64)]
    txns = spark.createDataFrame([(i, day(d), s, r, Decimal(n), "GBP", "succeeded", None) for i, d, s, r, n in sent], schemas.TRANSACTIONS)
    seen = [("a", 6), ("a", 6), ("b", 10), ("a", 2), ("b", 11), ("b", 12), ("x", 8), (None, 8)]
    events = spark.createDataFrame([("e", day(d), u, "login", None, None, None, None) for u, d in seen], schemas.APP_EVENTS)
    rows = rule_effects.kpi_effect_by_rule(users, txns, events).collect()
    got = {(r.figure, r.rule): (int(r.clean_value), int(r.effect)) for r in rows}
    # User b counts from the 7th for transfers. The transfer t6 breaks two rules, so no single one brings it back.
    assert len(rows) == 7 and got == {
        ("total_volume", "latest_version"): (1, 2), ("total_volume", "amount_range"): (1, -4), ("total_volume", "known_parties"): (1, 8),
        ("total_volume", "after_signup"): (1, 16), ("active_user_days", "known_user"): (2, 1), ("active_user_days", "after_signup"): (2, 1),
        ("active_user_days", "before_deletion"): (2, 2)}


def test_clean_values_are_the_headline_figures(spark, odd_dir):
    b = read_bronze(spark, odd_dir)
    got = {r.figure: r.clean_value for r in rule_effects.kpi_effect_by_rule(*b).collect()}
    txns = clean.silver_transactions_unique_users(b.transactions, b.users)
    assert got["total_volume"] == txns.filter("status = 'succeeded'").agg(F.sum("amount")).first()[0]
    assert got["active_user_days"] == metrics.gold_daily_active_users(clean.silver_app_events(b.app_events, clean.silver_users(b.users))).agg(F.sum("dau")).first()[0]
    none = rule_effects.kpi_effect_by_rule(*(df.limit(0) for df in b)).collect()
    assert len(none) == 7 and all(r.clean_value == r.value_without == r.effect == 0 for r in none)
