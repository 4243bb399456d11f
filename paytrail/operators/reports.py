"""Datasets of the monthly report, computed straight from Bronze.

The report skips Silver on purpose: its transactions are only "lightly
cleaned" (succeeded, sane amount) and its activity counts every raw event,
unknown users included, so its figures are expected to differ from Gold.
``kpi_distortion_by_day`` puts the two side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators import clean, metrics
from paytrail.schemas import AMOUNT_TYPE


def cleanish_transactions(txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Succeeded rows with ``lo < amount <= hi``; no dedup, user or time check."""
    return txns.filter((F.col("status") == F.lit(cfg.success_status)) & clean.valid_amount(F.col("amount"), cfg))


def raw_daily_volume(txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Succeeded volume per UTC day of the lightly cleaned rows, in day order."""
    return (
        cleanish_transactions(txns, cfg)
        .filter(F.col("created_ts").isNotNull())
        .groupBy(utc_date("created_ts").alias("day"))
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("volume"))
        .orderBy("day")
    )


def raw_daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per UTC day over all raw events, in day order."""
    return (
        events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(F.count_distinct("user_id").alias("dau"))
        .orderBy("day")
    )


def amount_histogram(txns: DataFrame, clip: float = 500.0, bins: int = 40,
                     cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Equal-width histogram of the lightly cleaned amounts capped at ``clip``.

    The range is the observed minimum to maximum after capping (value +- 0.5
    when they are equal, 0 to 1 with no rows); the last bin includes the
    maximum.  The range is a scalar subquery, so every row is binned in
    place and only per-bin counts are shuffled; all bins appear, empty ones
    with count 0.
    """
    v = F.least(F.col("amount").cast("double"), F.lit(float(clip)))
    capped = cleanish_transactions(txns, cfg).select(v.alias("v"))
    stats = capped.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    lo_expr = F.when(F.col("a").isNull(), F.lit(0.0)).when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a"))
    hi_expr = F.when(F.col("b").isNull(), F.lit(1.0)).when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b"))
    # Both ends come from one struct-valued scalar subquery: one pass over
    # the amounts, reused by every reference below.
    ends = stats.select(F.struct(lo_expr.alias("lo"), hi_expr.alias("hi"))).scalar()
    a, b = ends["lo"], ends["hi"]
    w = (b - a) / F.lit(float(bins))

    k0 = F.least(F.greatest(F.floor((F.col("v") - a) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Settle values that floating-point division puts one bin off.
    k1 = (
        F.when((F.col("k0") > 1) & (F.col("v") < a + (F.col("k0") - 1) * w), F.col("k0") - 1)
        .when((F.col("k0") < bins) & (F.col("v") >= a + F.col("k0") * w), F.col("k0") + 1)
    )
    counts = (
        capped.withColumn("k0", k0)
        .select(F.coalesce(k1, F.col("k0")).alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    edges = (
        capped.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        .select("bin", (a + (F.col("bin") - 1) * w).alias("lo"), (a + F.col("bin") * w).alias("hi"))
    )
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), F.col("lo").cast("double"), F.col("hi").cast("double"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


def headline_metrics(txns: DataFrame, events: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lightly cleaned total volume (0 when none) and all-time distinct users."""
    volume = cleanish_transactions(txns, cfg).agg(F.sum("amount").cast(AMOUNT_TYPE)).scalar()
    users = events.agg(F.count_distinct("user_id")).scalar()
    return txns.sparkSession.range(1).select(
        F.coalesce(volume, F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("total_volume"),
        users.cast("long").alias("active_users"),
    )


def kpi_distortion_by_day(users: DataFrame, txns: DataFrame, events: DataFrame,
                          cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw against clean succeeded volume and active users, per UTC day."""
    su = clean.silver_users(users)
    summary = metrics.daily_payments_summary(
        clean.silver_transactions(txns, su, cfg), clean.active_events(events, su), cfg
    ).select("day", F.col("succeeded_volume").alias("clean_volume"), F.col("dau").alias("clean_dau"))
    raw_v = raw_daily_volume(txns, cfg).select("day", F.col("volume").alias("raw_volume"))
    raw_u = raw_daily_active_users(events).select("day", F.col("dau").alias("raw_dau"))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    joined = raw_v.join(raw_u, "day", "full_outer").join(summary, "day", "full_outer")
    rv, cv = F.coalesce("raw_volume", zero), F.coalesce("clean_volume", zero)
    ru, cu = F.coalesce("raw_dau", F.lit(0)), F.coalesce("clean_dau", F.lit(0))
    return joined.select(
        "day",
        rv.cast(AMOUNT_TYPE).alias("raw_volume"), cv.cast(AMOUNT_TYPE).alias("clean_volume"),
        (rv - cv).cast(AMOUNT_TYPE).alias("volume_gap"),
        ru.cast("long").alias("raw_dau"), cu.cast("long").alias("clean_dau"),
        (ru - cu).cast("long").alias("dau_gap"),
    )
