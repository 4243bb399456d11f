"""Seeded fault injection, to exercise the cleaning rules.

Each injector picks rows with a given probability and corrupts one column.
A row's draws hash the seed with the row's whole value, so identical rows
are treated alike and the result does not depend on partitioning; every
input row gives exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG
from paytrail.functions import draws
from paytrail.schemas import AMOUNT_TYPE, EVENT_COLUMNS, TRANSACTION_COLUMNS
from paytrail.operators.users_index import first_signups

ORPHAN_PREFIX = "orphan-"
INVALID_HIGH = 250000


def _key(df: DataFrame):
    return draws.row_key(*df.columns)


def inject_invalid_amounts(txns: DataFrame, seed: int = DEFAULT_CONFIG.seed,
                           rate: float = DEFAULT_CONFIG.rate_invalid_amount) -> DataFrame:
    """A chosen amount becomes 0, a whole-cent value in [-50.00, -0.01] or
    250000, each with probability 1/3."""
    k = _key(txns)
    kind = draws.uniform_int(seed, "invalid_kind", k, 0, 2)
    negative = -(draws.uniform_int(seed, "invalid_cents", k, 1, 5000).cast(AMOUNT_TYPE) / 100)
    bad = F.when(kind == 0, F.lit(0)).when(kind == 1, negative).otherwise(F.lit(INVALID_HIGH)).cast(AMOUNT_TYPE)
    chosen = draws.uniform(seed, "invalid_pick", k) < rate
    return txns.withColumn("amount", F.when(chosen, bad).otherwise(F.col("amount")).cast(AMOUNT_TYPE)).select(
        *TRANSACTION_COLUMNS
    )


def unknown_ids(df: DataFrame, users: DataFrame, seed: int) -> F.Column:
    """A new id per distinct row value that equals no user id.

    A SHA-256 of the row's values under a reserved prefix, padded to be
    longer than the longest existing user id, so it cannot equal any of
    them (equal strings have equal lengths).
    """
    longest = users.agg(F.coalesce(F.max(F.length("user_id")), F.lit(0))).scalar()
    # JSON text would cut times to milliseconds.
    exact = [F.unix_micros(c).alias(c) if kind.startswith("timestamp") else F.col(c) for c, kind in df.dtypes]
    digest = F.sha2(F.to_json(F.struct(F.lit(seed).alias("seed"), *exact)), 256)
    candidate = F.concat(F.lit(ORPHAN_PREFIX), digest)
    return F.rpad(candidate, F.greatest(F.length(candidate), longest + 1), "-")


def inject_orphan_receivers(txns: DataFrame, users: DataFrame, seed: int = DEFAULT_CONFIG.seed,
                            rate: float = DEFAULT_CONFIG.rate_orphan_receiver) -> DataFrame:
    """A chosen receiver becomes an id that no user has."""
    chosen = draws.uniform(seed, "orphan_pick", _key(txns)) < rate
    return txns.withColumn(
        "receiver_user_id", F.when(chosen, unknown_ids(txns, users, seed)).otherwise(F.col("receiver_user_id"))
    ).select(*TRANSACTION_COLUMNS)


def inject_unknown_users(events: DataFrame, users: DataFrame, seed: int = DEFAULT_CONFIG.seed,
                         rate: float = DEFAULT_CONFIG.rate_unknown_user) -> DataFrame:
    """A chosen event's user becomes an id that no user has."""
    chosen = draws.uniform(seed, "unknown_user_pick", _key(events)) < rate
    return events.withColumn(
        "user_id", F.when(chosen, unknown_ids(events, users, seed)).otherwise(F.col("user_id"))
    ).select(*EVENT_COLUMNS)


def inject_time_shift(txns: DataFrame, seed: int = DEFAULT_CONFIG.seed,
                      rate: float = DEFAULT_CONFIG.rate_time_shift) -> DataFrame:
    """A chosen time (non-NULL) moves by d whole days, d uniform over -7..-1, 1..7."""
    k = _key(txns)
    m = draws.uniform_int(seed, "shift_days", k, 0, 13)
    days = F.when(m < 7, m - 7).otherwise(m - 6).cast("int")
    chosen = F.col("created_ts").isNotNull() & (draws.uniform(seed, "shift_pick", k) < rate)
    shifted = F.col("created_ts") + F.make_dt_interval(days=days)
    return txns.withColumn("created_ts", F.when(chosen, shifted).otherwise(F.col("created_ts"))).select(
        *TRANSACTION_COLUMNS
    )


def repair_before_signup(txns: DataFrame, users: DataFrame, seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """A transaction earlier than its sender's first signup moves to that
    signup plus 1-60 whole minutes; the receiver is ignored."""
    k = _key(txns)
    minutes = draws.uniform_int(seed, "repair_minutes", k, 1, 60).cast("int")
    firsts = first_signups(users).select(F.col("id").alias("_s_id"), F.col("first_signup").alias("_s_first"))
    joined = txns.withColumn("_m", minutes).join(firsts, F.col("sender_user_id") == F.col("_s_id"), "left")
    early = F.col("created_ts") < F.col("_s_first")
    moved = F.col("_s_first") + F.make_dt_interval(mins=F.col("_m"))
    return joined.withColumn(
        "created_ts", F.when(F.coalesce(early, F.lit(False)), moved).otherwise(F.col("created_ts"))
    ).select(*TRANSACTION_COLUMNS)
