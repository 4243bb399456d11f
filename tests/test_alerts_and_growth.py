"""Quality alerts and the growth of active users, against plain Python over small rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from paytrail import jobs, schemas
from paytrail.operators import metrics, profile
from paytrail.sources.tables import read_bronze

FIRST = date(2026, 2, 1)


def test_alerts_need_more_bad_rows_than_the_week_before(spark):
    users = spark.createDataFrame([(u, datetime(2026, 1, 1), None, None, None, None, None) for u in "ab"], schemas.USERS)
    bad_of_day = {0: 1, 1: 1, 2: 5, 3: 1, 12: 9, 13: 0}  # of 20 transfers; the days between have none
    rows = []
    for day, bad in bad_of_day.items():
        came = datetime(2026, 2, 1, 12) + timedelta(days=day)
        rows += [(f"t{day}-{i}", datetime(2026, 1, 20), "a", "x" if (day, i) == (1, 19) else "b", Decimal(-1 if i < bad else 1), "GBP", "succeeded", "p2p_qr", came) for i in range(20)]
    txns = spark.createDataFrame(rows, schemas.feed("transactions"))
    got = profile.quality_alerts(users, txns, spark.createDataFrame([], schemas.feed("app_events"))).collect()
    # The third day has 5 bad rows where 1 +- 0.97 was to be expected; day 12 has no week before. One bad row is enough where there was none.
    assert sorted(tuple(r) for r in got) == [
        ("transactions", FIRST + timedelta(days=1), "unknown_party", 20, 1, 0.05, 0.0),
        ("transactions", FIRST + timedelta(days=2), "invalid_amount", 20, 5, 0.25, 0.05)]


def test_alerts_over_feeds_with_odd_rows(spark, odd_dir):
    got = jobs.quality_alerts(spark, odd_dir).collect()
    assert all(r.bad_rows > r.total_rows * r.base_rate for r in got)
    assert len({(r.table_name, r.day, r.rule) for r in got}) == len(got)


def test_growth_explains_each_change(spark, odd_dir):
    events = jobs._active_events(read_bronze(spark, odd_dir))
    active = {}
    for r in events.selectExpr("user_id", "to_date(event_ts) AS day").distinct().collect():
        active.setdefault(r.day, set()).add(r.user_id)
    want = {}
    for day in {*active, *(d + timedelta(days=1) for d in active)}:
        now, last = active.get(day, set()), active.get(day - timedelta(days=1), set())
        earlier = set().union(*(u for d, u in active.items() if d < day))
        want[day] = (len(now), len(now - earlier), len(now & last), len((now & earlier) - last), len(last - now))
    got = metrics.active_user_growth(events).collect()
    assert {r.day: tuple(r)[1:] for r in got} == want and len(got) == len(want)
