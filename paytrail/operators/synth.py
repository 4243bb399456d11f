"""Stand-in test data with the pipeline's historical distributions.

Rows are generated from key DataFrames (for example the ids of an existing
table, or ``spark.range(n)``): every draw is a hash of the seed, the draw's
name and the row's key, so the output is the same under any partitioning and
when a lost task is recomputed.  Picking a uniform user needs a dense user
index; it is built from a distributed sort (``dense_index``), never from a
global row number in one partition.

The weights below are the generator's published categorical distributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paytrail.config import DEFAULT_CONFIG
from paytrail.functions import draws
from paytrail.functions.time import month_bounds, ts_literal
from paytrail.schemas import AMOUNT_TYPE, EVENT_COLUMNS, TRANSACTION_COLUMNS, USER_COLUMNS

# Categorical distributions: values and weights, in the generator's order.
COUNTRIES = ["GB", "US", "ES", "BR", "NG", "DE", "FR", "IN", "MX", "PH"]
COUNTRY_WEIGHTS = [0.18, 0.18, 0.08, 0.08, 0.08, 0.10, 0.08, 0.10, 0.06, 0.06]
DEVICE_OS = ["ios", "android", "web"]
DEVICE_OS_WEIGHTS = [0.45, 0.45, 0.10]
KYC = ["none", "pending", "approved", "rejected"]
KYC_WEIGHTS = [0.15, 0.15, 0.62, 0.08]
CURRENCIES = ["GBP", "USD", "EUR"]
CURRENCY_WEIGHTS = [0.55, 0.25, 0.20]
STATUSES = ["succeeded", "failed", "reversed"]
STATUS_WEIGHTS = [0.92, 0.06, 0.02]
CHANNELS = ["p2p_send", "p2p_request", "p2p_qr"]
CHANNEL_WEIGHTS = [0.72, 0.18, 0.10]
EVENT_TYPES = ["login", "page_view", "button_click", "p2p_initiate", "p2p_confirm"]
EVENT_TYPE_WEIGHTS = [0.12, 0.55, 0.22, 0.06, 0.05]
PAGES = ["/home", "/wallet", "/p2p", "/p2p/send", "/p2p/confirm", "/settings", "/activity"]
BUTTONS = ["send_cta", "request_cta", "qr_cta", "confirm_cta", "cancel_cta", None]
BUTTON_WEIGHTS = [0.18, 0.10, 0.05, 0.08, 0.04, 0.55]
PLATFORMS = ["ios", "android", "web"]
PLATFORM_WEIGHTS = [0.44, 0.46, 0.10]

# Amounts: lognormal with these parameters, in cents, capped.
AMOUNT_MU = 3.1
AMOUNT_SIGMA = 0.75
AMOUNT_CAP = 2500
SIGNUP_IN_MONTH_SHARE = 0.75
DELETED_SHARE = 0.04
SELF_TRANSFER_REDRAW = 0.9


def plus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def dense_index(df: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Adds ``name``: the 0-based rank of each row by ``key`` (keys distinct).

    A range-partitioned sort, a count per partition, and the running sum of
    those counts (one row per partition) as each partition's offset.  The
    rank does not depend on where the range boundaries fall, but the offsets
    and the rows must come from the same sorted data, so the sorted rows are
    checkpointed (to the shared checkpoint folder) before both are read.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint()
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per partition: a proven-small side.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def synth_users(keys: DataFrame, month: str = DEFAULT_CONFIG.month, seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """One stand-in user per distinct non-NULL ``user_id`` of ``keys``."""
    start, end = month_bounds(month)
    span = int((end - start).total_seconds())
    k = F.col("user_id")
    t0 = ts_literal(start)
    inside = plus_seconds(t0, draws.uniform_int(seed, "signup_offset", k, 0, span - 1))
    before = plus_seconds(
        t0,
        -(draws.uniform_int(seed, "signup_days_before", k, 1, 90) * 86400
          + draws.uniform_int(seed, "signup_seconds_before", k, 0, 86400)),
    )
    signup = F.when(draws.uniform(seed, "signup_in_month", k) < SIGNUP_IN_MONTH_SHARE, inside).otherwise(before)
    deleted = draws.uniform(seed, "deleted", k) < DELETED_SHARE
    base = F.greatest(plus_seconds(F.col("signup_ts"), F.lit(3600)), t0)
    raw_del = plus_seconds(
        base,
        draws.uniform_int(seed, "deleted_days", k, 0, 25) * 86400
        + draws.uniform_int(seed, "deleted_seconds", k, 0, 86400),
    )
    clamped = F.least(F.greatest(raw_del, t0), plus_seconds(ts_literal(end), F.lit(-1)))
    ids = keys.select("user_id").filter(k.isNotNull()).distinct()
    return ids.select(
        "user_id",
        signup.alias("signup_ts"),
        draws.weighted_choice(seed, "country", k, COUNTRIES, COUNTRY_WEIGHTS).alias("country"),
        draws.weighted_choice(seed, "kyc_status", k, KYC, KYC_WEIGHTS).alias("kyc_status"),
        draws.weighted_choice(seed, "device_os", k, DEVICE_OS, DEVICE_OS_WEIGHTS).alias("device_os"),
        deleted.alias("is_deleted"),
    ).select(*USER_COLUMNS[:-1], F.when(F.col("is_deleted"), clamped).alias("deleted_ts"))


def indexed_users(users: DataFrame) -> DataFrame:
    """user_id and signup_ts with a dense index, computed once for reuse."""
    return dense_index(users.select("user_id", "signup_ts"), "user_id")


def _as(indexed: DataFrame, prefix: str) -> DataFrame:
    return indexed.select(
        F.col("idx").alias(f"{prefix}_idx"), F.col("user_id").alias(f"{prefix}_id"),
        F.col("signup_ts").alias(f"{prefix}_signup"),
    )


def synth_transactions(keys: DataFrame, users: DataFrame, month: str = DEFAULT_CONFIG.month,
                       seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """One stand-in transaction per distinct non-NULL ``transaction_id``
    between ``users`` (at least two), with no NULLs."""
    start, end = month_bounds(month)
    span = int((end - start).total_seconds())
    n = users.select("user_id").agg(F.count(F.lit(1))).scalar()
    k = F.col("transaction_id")
    sender = F.floor(draws.uniform(seed, "sender", k) * n).cast("long")
    first_pick = F.floor(draws.uniform(seed, "receiver", k) * n).cast("long")
    other = F.pmod(F.col("_s") + 1 + F.floor(draws.uniform(seed, "receiver_redraw", k) * (n - 1)).cast("long"), n)
    redraw = (first_pick == F.col("_s")) & (draws.uniform(seed, "self_transfer", k) < SELF_TRANSFER_REDRAW)
    ids = keys.select("transaction_id").filter(k.isNotNull()).distinct()
    picked = ids.withColumn("_s", sender).withColumn("_r", F.when(redraw, other).otherwise(first_pick))
    indexed = indexed_users(users)
    senders = _as(indexed, "snd")
    receivers = _as(indexed, "rcv").drop("rcv_signup")
    joined = picked.join(senders, F.col("_s") == F.col("snd_idx")).join(receivers, F.col("_r") == F.col("rcv_idx"))
    created = plus_seconds(ts_literal(start), draws.uniform_int(seed, "created_offset", k, 0, span - 1))
    repaired = plus_seconds(F.col("snd_signup"), draws.uniform_int(seed, "repair_minutes", k, 1, 60) * 60)
    z = draws.standard_normal(seed, "amount", k)
    amount = F.least(F.bround(F.exp(F.lit(AMOUNT_MU) + F.lit(AMOUNT_SIGMA) * z), 2), F.lit(float(AMOUNT_CAP)))
    return joined.withColumn("_created", created).select(
        "transaction_id",
        F.when(F.col("_created") < F.col("snd_signup"), repaired).otherwise(F.col("_created")).alias("created_ts"),
        F.col("snd_id").alias("sender_user_id"),
        F.col("rcv_id").alias("receiver_user_id"),
        amount.cast(AMOUNT_TYPE).alias("amount"),
        draws.weighted_choice(seed, "currency", k, CURRENCIES, CURRENCY_WEIGHTS).alias("currency"),
        draws.weighted_choice(seed, "status", k, STATUSES, STATUS_WEIGHTS).alias("status"),
        draws.weighted_choice(seed, "channel", k, CHANNELS, CHANNEL_WEIGHTS).alias("channel"),
    ).select(*TRANSACTION_COLUMNS)


def synth_app_events(keys: DataFrame, users: DataFrame, month: str = DEFAULT_CONFIG.month,
                     seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """One stand-in app event per distinct non-NULL ``event_id`` for ``users``."""
    start, end = month_bounds(month)
    span = int((end - start).total_seconds())
    n = users.select("user_id").agg(F.count(F.lit(1))).scalar()
    k = F.col("event_id")
    ids = keys.select("event_id").filter(k.isNotNull()).distinct()
    picked = ids.withColumn("_u", F.floor(draws.uniform(seed, "user", k) * n).cast("long"))
    indexed = _as(indexed_users(users), "usr").drop("usr_signup")
    etype = draws.weighted_choice(seed, "event_type", k, EVENT_TYPES, EVENT_TYPE_WEIGHTS)
    page_pick = F.element_at(F.array(*[F.lit(p) for p in PAGES]),
                             (draws.uniform_int(seed, "page", k, 1, len(PAGES))).cast("int"))
    button = draws.weighted_choice(seed, "button", k, BUTTONS, BUTTON_WEIGHTS)
    t = F.col("event_type")
    return picked.join(indexed, F.col("_u") == F.col("usr_idx")).withColumn("event_type", etype).select(
        "event_id",
        plus_seconds(ts_literal(start), draws.uniform_int(seed, "event_offset", k, 0, span - 1)).alias("event_ts"),
        F.col("usr_id").alias("user_id"),
        "event_type",
        F.concat(F.lit("s_"), draws.hex_digits(seed, "session", k, 12)).alias("session_id"),
        F.when(t.isin("page_view", "p2p_initiate", "p2p_confirm"), page_pick).alias("page"),
        F.when(t.isin("button_click", "p2p_initiate", "p2p_confirm"), button).alias("button_id"),
        draws.weighted_choice(seed, "platform", k, PLATFORMS, PLATFORM_WEIGHTS).alias("platform"),
    ).select(*EVENT_COLUMNS)
