"""Succeeded transfers sliced by who sent them, where and from what.

Both operators take clean transfers with one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators.metrics import succeeded
from paytrail.schemas import AMOUNT_TYPE

DIMENSIONS = ["day", "country", "device_os", "channel"]
#: Microseconds of the time slots that a user's events are searched by.
SLOT = 3_600_000_000


def payments_cube(txns: DataFrame, users: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfers, volume and distinct senders for every subset of ``DIMENSIONS``, which ``grouped_by`` names.

    Country and device are the sender's, from the user rows with the latest signup; where these
    differ, the least value counts. Transfers are first summed per sender, so the sixteen-fold
    expansion of the cube starts from senders, not from transfers.
    """
    traits = ["country", "device_os"]
    latest = (
        users.filter("user_id IS NOT NULL AND signup_ts IS NOT NULL").groupBy("user_id", "signup_ts").agg(*(F.min(c).alias(c) for c in traits))
        .groupBy(F.col("user_id").alias("sender_user_id")).agg(F.max_by(F.struct(*traits), "signup_ts").alias("sender"))
    )
    per_sender = succeeded(txns, cfg).groupBy("sender_user_id", utc_date("created_ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
    named = per_sender.join(latest, "sender_user_id", "left").select("*", "sender.*")
    cube = named.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in DIMENSIONS)).alias("grouped_by"), F.sum("n").alias("transfers"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("volume"), F.count_distinct("sender_user_id").alias("senders"))
    # Without any transfer the cube still has its grand total.
    return cube.filter("transfers > 0").select("grouped_by", *DIMENSIONS, "transfers", "volume", "senders")


def transfer_volume_by_platform(txns: DataFrame, events: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfers and volume per UTC day and the platform of the sender's latest event up to the transfer (NULL: none).

    Of events at one time the least platform counts. The latest event is looked for within the hour
    first, then among the last events of earlier hours, so that no task sorts all events of a busy user.
    """
    sent = succeeded(txns, cfg).select(
        F.col("sender_user_id").alias("user_id"), F.unix_micros("created_ts").alias("at"), utc_date("created_ts").alias("day"), "amount")
    seen = events.filter("platform IS NOT NULL").groupBy("user_id", F.unix_micros("event_ts").alias("at")).agg(F.min("platform").alias("platform"))
    rows = sent.unionByName(seen, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at") / SLOT))

    # Rows of the same time belong to the frame, and only one of them has a platform.
    within = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("here", F.last("platform", ignorenulls=True).over(within)).filter("day IS NOT NULL")
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("user_id", "slot").agg(F.max_by("platform", F.when(F.col("platform").isNotNull(), F.col("at"))).alias("last"))
    slots = slots.select("user_id", "slot", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    return found.join(slots, ["user_id", "slot"], "left").groupBy("day", F.coalesce("here", "before").alias("platform")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(AMOUNT_TYPE).alias("volume"))
