"""Gold layer: trusted metrics over Silver tables.

Amounts in GBP, USD and EUR are added and averaged with no conversion, as the
pipeline has always done; the metrics are volumes in "currency units".
Averages are computed as an exact decimal sum divided by a count and rounded
half away from zero to 9 decimals, the scale of the amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date, utc_month, utc_week
from paytrail.operators.users_index import first_signups
from paytrail.schemas import AMOUNT_TYPE


def _mean9(total, count):
    return F.round(total / count, 9).cast(AMOUNT_TYPE)


def succeeded(txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose status is exactly the success status (no trimming or recasing)."""
    return txns.filter(F.col("status") == F.lit(cfg.success_status))


def gold_total_volume_transacted(silver_txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact sum of succeeded amounts; one row, NULL when nothing qualifies."""
    return succeeded(silver_txns, cfg).agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("total_volume_transacted")
    )


def gold_daily_active_users(silver_events: DataFrame) -> DataFrame:
    """Distinct users per UTC day over all event types; days without events are absent."""
    return (
        silver_events.groupBy(utc_date("event_ts").alias("day"))
        .agg(F.count_distinct("user_id").alias("dau"))
    )


def active_user_growth(silver_events: DataFrame) -> DataFrame:
    """What changed daily active users: one row per UTC day on which, or on the day before which, someone was active.

    ``dau`` splits into new_users (never active before), retained_users (active the day before too) and returning_users
    (active before, but not the day before); lost_users were active the day before only. Events are
    reduced to one row per user and day first, so a user costs one row a day however busy.
    """
    active = silver_events.select(F.col("user_id"), utc_date("event_ts").alias("day")).distinct()
    in_order = Window.partitionBy("user_id").orderBy("day")
    days = active.select("day", F.lag("day").over(in_order).alias("last"), F.lead("day").over(in_order).alias("next"))
    kind = F.when(F.col("last").isNull(), "new_users").when(F.date_add("last", 1) == F.col("day"), "retained_users").otherwise("returning_users")
    gone = F.col("next").isNull() | (F.date_add("day", 1) < F.col("next"))
    marks = F.array_compact(F.array(
        F.struct("day", kind.alias("kind")), F.when(gone, F.struct(F.date_add("day", 1).alias("day"), F.lit("lost_users").alias("kind")))))
    return days.select(F.inline(marks)).groupBy("day").agg(
        F.count_if(F.col("kind") != "lost_users").alias("dau"),
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("new_users", "retained_users", "returning_users", "lost_users")))


def monthly_active_users(silver_events: DataFrame) -> DataFrame:
    """Distinct users per UTC calendar month (the month's first day)."""
    return (
        silver_events.groupBy(utc_month("event_ts").alias("month"))
        .agg(F.count_distinct("user_id").alias("mau"))
    )


def avg_txn_amount_by_sender(silver_txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean succeeded amount per sender; receiving never counts."""
    return (
        succeeded(silver_txns, cfg)
        .groupBy(F.col("sender_user_id").alias("user_id"))
        .agg(_mean9(F.sum("amount"), F.count("amount")).alias("avg_txn_amount_sent"))
    )


def gold_avg_transaction_size_per_user(silver_txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unweighted mean of the per-sender means, so heavy senders do not dominate."""
    per_sender = avg_txn_amount_by_sender(silver_txns, cfg)
    return per_sender.agg(
        _mean9(F.sum("avg_txn_amount_sent"), F.count("avg_txn_amount_sent")).alias(
            "avg_transaction_size_per_user"
        )
    )


def daily_payments_summary(silver_txns: DataFrame, silver_events: DataFrame,
                           cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day: succeeded count and volume, distinct senders and DAU.

    Days with either a succeeded transfer or an event appear.  Both sides are
    aggregated to one row per day before the outer join, so the join moves
    only a few rows per day.
    """
    pay = (
        succeeded(silver_txns, cfg)
        .groupBy(utc_date("created_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("succeeded_count"),
            F.sum("amount").cast(AMOUNT_TYPE).alias("succeeded_volume"),
            F.count_distinct("sender_user_id").alias("distinct_senders"),
        )
    )
    dau = gold_daily_active_users(silver_events)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return pay.join(dau, "day", "full_outer").select(
        "day",
        F.coalesce("succeeded_count", F.lit(0)).cast("long").alias("succeeded_count"),
        F.coalesce("succeeded_volume", zero).alias("succeeded_volume"),
        F.coalesce("distinct_senders", F.lit(0)).cast("long").alias("distinct_senders"),
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
    )


# ---------------------------------------------------------------- estimates

def approx_daily_active_users(silver_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day.

    The sketch is merged map-side, so its cost does not grow with the number
    of events per user; repeated rows cannot raise it.
    """
    return silver_events.groupBy(utc_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("dau_estimate")
    )


def approx_monthly_active_users(silver_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC month."""
    return silver_events.groupBy(utc_month("event_ts").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("mau_estimate")
    )


def approx_amount_quantiles(silver_txns: DataFrame, accuracy: int = 10000,
                            cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median, 90th and 99th percentile of succeeded amounts by a mergeable
    quantile sketch; each value is one of the amounts, with rank error at
    most n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = succeeded(silver_txns, cfg).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        *[F.col("q")[i].cast(AMOUNT_TYPE).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def daily_status_mix(silver_txns: DataFrame) -> DataFrame:
    """Per UTC day and status (as stored, spelling kept): clean transfer
    count, exact volume and the status's share of that day's transfers, so
    a rise in failed or reversed transfers shows on a health dashboard."""
    per = silver_txns.groupBy(utc_date("created_ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(AMOUNT_TYPE).alias("volume")
    )
    per_day = per.groupBy(F.col("day").alias("_day")).agg(F.sum("transfers").alias("_total"))
    return per.join(per_day, per.day == per_day._day).select(
        "day", "status", F.col("transfers").cast("long"), "volume",
        (F.col("transfers") / F.col("_total")).cast("double").alias("share"),
    )


def daily_active_users_by_platform(silver_events: DataFrame) -> DataFrame:
    """Distinct users per UTC day and event platform (NULL platform as its
    own group); a user active on two platforms counts on both."""
    return silver_events.groupBy(utc_date("event_ts").alias("day"), "platform").agg(
        F.count_distinct("user_id").alias("dau")
    )


def party_concentration(silver_txns: DataFrame, top_k: int = 10,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day and side (sender or receiver): how much of the day's clean
    succeeded volume and transfers the ``top_k`` busiest accounts take.

    Accounts rank by volume, then transfers, then id, so exactly
    ``min(top_k, parties)`` are counted.  Columns: day, side, top_k,
    parties, top_party_ids (in rank order), top_volume, volume,
    volume_share, top_transfers, transfers, transfer_share.

    The ranking keeps ``rank <= top_k`` per (day, side), which Spark turns
    into a per-task group limit ahead of the shuffle, so each map task sends
    at most ``top_k`` accounts per day and side to the ranking task.
    """
    sides = succeeded(silver_txns, cfg).select(
        utc_date("created_ts").alias("day"), "amount",
        F.stack(F.lit(2), F.lit("sender"), F.col("sender_user_id"),
                F.lit("receiver"), F.col("receiver_user_id")).alias("side", "party"),
    )
    per_party = sides.groupBy("day", "side", "party").agg(
        F.sum("amount").alias("p_volume"), F.count(F.lit(1)).alias("p_transfers")
    )
    totals = per_party.groupBy("day", "side").agg(
        F.count(F.lit(1)).alias("parties"),
        F.sum("p_volume").alias("volume"),
        F.sum("p_transfers").alias("transfers"),
    )
    rank_order = Window.partitionBy("day", "side").orderBy(
        F.col("p_volume").desc(), F.col("p_transfers").desc(), F.col("party").asc()
    )
    top = (
        per_party.withColumn("rank", F.row_number().over(rank_order))
        .filter(F.col("rank") <= F.lit(top_k))
        .groupBy(F.col("day").alias("_day"), F.col("side").alias("_side"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "party"))).alias("_ranked"),
            F.sum("p_volume").alias("top_volume"),
            F.sum("p_transfers").alias("top_transfers"),
        )
    )
    joined = totals.join(top, (totals.day == top._day) & (totals.side == top._side))
    return joined.select(
        "day", "side", F.lit(top_k).alias("top_k"), F.col("parties").cast("long"),
        F.transform("_ranked", lambda r: r["party"]).alias("top_party_ids"),
        F.col("top_volume").cast(AMOUNT_TYPE), F.col("volume").cast(AMOUNT_TYPE),
        (F.col("top_volume") / F.col("volume")).cast("double").alias("volume_share"),
        F.col("top_transfers").cast("long"), F.col("transfers").cast("long"),
        (F.col("top_transfers") / F.col("transfers")).cast("double").alias("transfer_share"),
    )


def signup_cohort_retention(silver_users_df: DataFrame, silver_events: DataFrame) -> DataFrame:
    """Weekly signup cohorts and how many of their users are active in each
    later week.

    A user's cohort is the UTC week (starting Monday) of their earliest
    signup over their Silver rows; a user is active in a week when they have
    a clean event in it.  Columns: cohort_week, week_offset (0 for the
    signup week), active_users, cohort_users and retention
    (active_users / cohort_users).  Offsets where nobody in the cohort was
    active are absent.

    Events are reduced to distinct (user, week) pairs with a map-side
    combine and joined to one row per user, so no event row is repeated and
    a very active user adds one row per week.
    """
    firsts = first_signups(silver_users_df).select(
        F.col("id").alias("user_id"), utc_week("first_signup").alias("cohort_week")
    )
    sizes = firsts.groupBy(F.col("cohort_week").alias("_cw")).agg(F.count(F.lit(1)).alias("cohort_users"))
    active = silver_events.select("user_id", utc_week("event_ts").alias("week")).distinct()
    per = active.join(firsts, "user_id").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return per.join(sizes, per.cohort_week == sizes._cw).select(
        "cohort_week", "week_offset", F.col("active_users").cast("long"), F.col("cohort_users").cast("long"),
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention"),
    )


def transfer_corridors(silver_txns: DataFrame, user_records: DataFrame,
                       cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day and (sender country, receiver country): clean succeeded
    transfers and their exact volume, with ``cross_border`` when both
    countries are known and differ.

    Each transfer id counts once (repeated user rows repeat identical Silver
    rows); countries come from ``user_records``, one row per user id (the
    latest record), so the joins never multiply transfers.  A party without
    a country falls in a NULL-country group.
    """
    once = succeeded(silver_txns, cfg).dropDuplicates(["transaction_id"])
    snd = user_records.select(F.col("user_id").alias("_s"), F.col("country").alias("sender_country"))
    rcv = user_records.select(F.col("user_id").alias("_r"), F.col("country").alias("receiver_country"))
    joined = (
        once.join(snd, once.sender_user_id == snd._s, "left")
        .join(rcv, once.receiver_user_id == rcv._r, "left")
    )
    per = joined.groupBy(utc_date("created_ts").alias("day"), "sender_country", "receiver_country").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("volume")
    )
    return per.select(
        "day", "sender_country", "receiver_country", F.col("transfers").cast("long"),
        F.col("volume").cast(AMOUNT_TYPE),
        F.coalesce(F.col("sender_country") != F.col("receiver_country"), F.lit(False)).alias("cross_border"),
    )


def account_statements(silver_txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user, currency (as stored) and UTC day: money sent and received in
    clean succeeded transfers, their difference ``net`` and its running total.

    ``silver_txns`` has each transfer once. Transfers are summed by day before the
    running total is taken, so the busiest account has no more rows there than it has days.
    """
    exact = "decimal(28,9)"  # leaves room for a difference with all nine decimals
    amount, none = F.col("amount").cast(exact), F.lit(0).cast(exact)
    sides = succeeded(silver_txns, cfg).select(
        "currency", utc_date("created_ts").alias("day"),
        F.inline(F.array(
            F.struct(F.col("sender_user_id").alias("user_id"), amount.alias("sent"), none.alias("received")),
            F.struct(F.col("receiver_user_id").alias("user_id"), none.alias("sent"), amount.alias("received")))))
    days = sides.groupBy("user_id", "currency", "day").agg(F.sum("sent").cast(exact).alias("sent"), F.sum("received").cast(exact).alias("received"))
    so_far = Window.partitionBy("user_id", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("received") - F.col("sent")
    return days.select(
        "user_id", "currency", "day", F.col("sent").cast(AMOUNT_TYPE), F.col("received").cast(AMOUNT_TYPE), net.cast(AMOUNT_TYPE).alias("net"),
        F.sum(net).over(so_far).cast(AMOUNT_TYPE).alias("running_net"))


def failed_transfer_recovery(txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day of first attempt: transfers that failed at first, how many of
    them succeeded later, their share and the exact median time that took, in minutes.

    A transfer failed at first when all its rows at its earliest time have the status 'failed'.
    """
    rows = txns.filter("transaction_id IS NOT NULL AND created_ts IS NOT NULL AND status IS NOT NULL")
    at = F.unix_micros("created_ts")
    first = F.min(F.struct(at.alias("at"), (F.col("status") == "failed").alias("failed")))  # false before true
    attempts = rows.groupBy("transaction_id").agg(
        first.alias("first"), F.min(F.when(F.col("status") == cfg.success_status, at)).alias("rescued")).filter("first.failed")
    attempts = attempts.select(utc_date(F.timestamp_micros("first.at")).alias("day"), (F.col("rescued") - F.col("first.at")).alias("took"))
    days = attempts.groupBy("day").agg(F.count(F.lit(1)).alias("failed_transfers"), F.count("took").alias("recovered_transfers"))
    medians = exact_medians(attempts.filter("took IS NOT NULL"), "day", "took", step=60_000_000)
    return days.join(medians, "day", "left").select(
        "day", "failed_transfers", "recovered_transfers", (F.col("recovered_transfers") / F.col("failed_transfers")).alias("recovery_rate"),
        (F.col("median") / 60_000_000).alias("median_recovery_minutes"))


def exact_medians(rows: DataFrame, key: str, value: str, step: int) -> DataFrame:
    """(key, median) of whole numbers without null, the mean of the middle two for an even number.

    Values are counted by ranges of ``step``; only the ranges that hold the middle are looked at
    value by value, so no group has to fit into a task.
    """
    ranged = rows.select(key, value, F.floor(F.col(value) / step).alias("range"))
    in_order = Window.partitionBy(key).orderBy("range")
    counts = ranged.groupBy(key, "range").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(key, "range", "n", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
                           F.sum("n").over(Window.partitionBy(key)).alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = counts.filter((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(
        key, "range", (F.col("upto") - F.col("n")).alias("before"), low.alias("low"), high.alias("high"))
    values = ranged.join(middle, [key, "range"]).groupBy(key, "range", "before", "low", "high", value).agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return values.withColumn("upto", upto).groupBy(key).agg(
        ((F.min(F.when(F.col("upto") >= F.col("low"), F.col(value))) + F.min(F.when(F.col("upto") >= F.col("high"), F.col(value)))) / 2).alias("median"))
