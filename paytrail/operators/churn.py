"""How likely active users are to stay away in the coming week.

A logistic regression learns from the week before the cutoff, with only what was known when that
week began, and is then applied to what is known at the cutoff. Nothing from the cutoff
on enters a score.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.functions.time import ts_literal, utc_date

CUTOFF = datetime(2026, 1, 25, tzinfo=timezone.utc)
WEEK = timedelta(days=7)
FEATURES = ["pace", "last_week", "days_last_week", "away", "known_for"]


def _days_before(end: datetime, ts: Column) -> Column:
    return (F.lit(int(end.timestamp())) - F.unix_seconds(ts)) / 86400


def activity(events: DataFrame, end: datetime) -> DataFrame:
    """One row per user with a clean event before ``end``: ``FEATURES`` as known then, and ``churned``: no event in the week from ``end``."""
    ts = F.col("event_ts")
    past, recent = ts < ts_literal(end), (ts < ts_literal(end)) & (ts >= ts_literal(end - WEEK))
    days = events.filter(ts < ts_literal(end + WEEK)).groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        F.count_if(past).alias("past"), F.count_if(recent).alias("recent"), F.count_if(~past).alias("next"),
        F.min(F.when(past, ts)).alias("first"), F.max(F.when(past, ts)).alias("last"))
    users = days.groupBy("user_id").agg(
        F.sum("past").alias("past"), F.sum("recent").alias("recent"), F.count_if(F.col("recent") > 0).alias("days"),
        F.sum("next").alias("next"), F.min("first").alias("first"), F.max("last").alias("last")).filter("past > 0")
    known_for = _days_before(end, F.col("first"))
    return users.select(
        "user_id", (F.col("next") == 0).alias("churned"),
        # Per day known, so that users seen for longer don't look more active.
        F.log1p(7 * F.col("past") / (known_for + 1)).alias("pace"), F.log1p("recent").alias("last_week"),
        F.col("days").cast("double").alias("days_last_week"), F.log1p(_days_before(end, F.col("last"))).alias("away"), F.log1p(known_for).alias("known_for"))


def user_churn_risk(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """user_id, churned and churn_risk (0 to 1) for every user with a clean event before ``cutoff``.

    Where the week before the cutoff has only users who stayed, or only users who left, all
    get that share, drawn towards a half.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = activity(events, cutoff - WEEK).withColumn("label", F.col("churned").cast("double"))
    n, left = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    users = activity(events, cutoff)
    if not 0 < left < n:
        return users.select("user_id", "churned", F.lit((left + 1) / (n + 2)).alias("churn_risk"))
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(known).select("features", "label"))
    scored = model.transform(vectors.transform(users))
    return scored.select("user_id", "churned", vector_to_array("probability")[1].alias("churn_risk"))
