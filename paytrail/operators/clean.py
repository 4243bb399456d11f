"""Silver layer: the cleaning rules as DataFrame operators.

Each operator takes Bronze-shaped DataFrames and returns a DataFrame with the
same columns, so results can be stored, registered as views or fed to the
Gold metrics.  The building blocks (``dedup_latest``, ``keep_valid``,
``require_parties``, ``within_lifetime``) take column names and work on any
fact and dimension table.

Semantics kept on purpose:

* Transactions are deduplicated *before* validation: when the latest retry of
  an id is invalid, the id disappears even if an older retry was valid.
* Users are not deduplicated.  A repeated ``user_id`` repeats every fact row
  that joins it; ``latest_user_records`` is the opt-in cure.
* Deletion limits events only; KYC status, self-transfers, currency spelling
  and the reporting month are not tested.  Amounts of different currencies
  are never converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import month_bounds, ts_literal
from paytrail.operators.users_index import same_id
from paytrail.schemas import EVENT_COLUMNS, TRANSACTION_COLUMNS, USER_COLUMNS

TXN_REQUIRED = ["created_ts", "sender_user_id", "receiver_user_id", "amount", "currency", "status"]
PARTIES = ["sender_user_id", "receiver_user_id"]
USER_REQUIRED = ["user_id", "signup_ts"]
EVENT_REQUIRED = ["event_id", "event_ts", "event_type", "user_id"]


# ---------------------------------------------------------------- users

def silver_users(users: DataFrame, fill_deleted: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Users with an id and a signup time; a NULL deletion flag reads as false.

    With ``fill_deleted=False`` the flag stays as loaded (the script variant).
    Repeated ids, deleted and KYC-rejected users are all kept. ``keep`` names further columns to pass through.
    """
    kept = users.filter(all_present(USER_REQUIRED))
    if fill_deleted:
        kept = kept.withColumn("is_deleted", F.coalesce(F.col("is_deleted"), F.lit(False)))
    return kept.select(*USER_COLUMNS, *keep)


def silver_users_raw_flag(users: DataFrame) -> DataFrame:
    """Script variant of ``silver_users`` that leaves ``is_deleted`` as loaded."""
    return silver_users(users, fill_deleted=False)


# ---------------------------------------------------------------- dedup

def dedup_latest(df: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the latest ``ts``.

    A NULL time counts as earlier than any time.  Identical rows count as one,
    and ties on the time are broken on the remaining columns, so the winner
    does not depend on partitioning.  Implemented as a max over a struct,
    which Spark aggregates partially before the shuffle: an id repeated on a
    huge number of rows costs no more than a few rows per map task.
    """
    others = [c for c in df.columns if c not in (key, ts)]
    version = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in others])
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("_latest"))
    )
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def latest_transaction_versions(txns: DataFrame) -> DataFrame:
    """The latest version of each transaction id (retries repeat ids)."""
    return dedup_latest(txns, "transaction_id", "created_ts")


def latest_user_records(users: DataFrame) -> DataFrame:
    """One row per user id, the latest by signup time; no flag is filled."""
    return dedup_latest(users, "user_id", "signup_ts")


# ---------------------------------------------------------------- rules

def valid_amount(amount: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """``lo < amount <= hi``; NULL for a NULL amount."""
    return (amount > F.lit(cfg.amount_lo)) & (amount <= F.lit(cfg.amount_hi))


def invalid_amount(amount: Column, cfg: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """``amount <= lo OR amount > hi``; NULL for a NULL amount."""
    return (amount <= F.lit(cfg.amount_lo)) | (amount > F.lit(cfg.amount_hi))


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def keep_valid(
    df: DataFrame,
    required: Sequence[str],
    amount: str | None = None,
    cfg: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rows whose required columns are all present and, if ``amount`` is
    given, whose amount lies in ``(amount_lo, amount_hi]``."""
    cond = all_present(required)
    if amount is not None:
        cond = cond & valid_amount(F.col(amount), cfg)
    return df.filter(cond)


def require_parties(
    fact: DataFrame, users: DataFrame, keys: Sequence[str], ts: str
) -> DataFrame:
    """Each key column must match a user row with ``signup_ts <= ts``.

    One output row per combination of matching user rows, so a repeated user
    id repeats the fact.  Spark chooses the join algorithm from the sizes it
    sees at run time; skewed keys are split by adaptive execution.
    """
    out = fact
    for i, key in enumerate(keys):
        uid, sig = f"_party{i}_id", f"_party{i}_signup"
        side = users.select(F.col("user_id").alias(uid), F.col("signup_ts").alias(sig))
        out = out.join(side, (F.col(key) == F.col(uid)) & (F.col(ts) >= F.col(sig)), "inner")
        out = out.drop(uid, sig)
    return out


def alive_at(ts: Column, strict_null_flag: bool = False) -> Column:
    """True unless the user row is deleted, has a deletion time and ``ts`` is
    after it.  With ``strict_null_flag`` a NULL flag counts as deleted."""
    flag = F.col("_u_deleted")
    deleted = (F.coalesce(flag, F.lit(True)) if strict_null_flag else F.coalesce(flag, F.lit(False)))
    return ~(deleted & F.col("_u_deleted_ts").isNotNull() & (ts > F.col("_u_deleted_ts")))


def _lifetime_side(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("user_id").alias("_u_id"),
        F.col("signup_ts").alias("_u_signup"),
        F.col("is_deleted").alias("_u_deleted"),
        F.col("deleted_ts").alias("_u_deleted_ts"),
    )


def lifetime_condition(key: str, ts: str, strict_null_flag: bool = False) -> Column:
    return (
        (F.col(key) == F.col("_u_id"))
        & (F.col(ts) >= F.col("_u_signup"))
        & alive_at(F.col(ts), strict_null_flag)
    )


def within_lifetime(
    events: DataFrame, users: DataFrame, key: str, ts: str,
    how: str = "inner", strict_null_flag: bool = False,
) -> DataFrame:
    """Keep fact rows whose user exists, had signed up, and was not deleted
    before the row's time.  ``how="inner"`` repeats a row once per matching
    user row; ``how="left_semi"`` keeps each qualifying row once and
    ``how="left_anti"`` keeps the rows with no qualifying user row."""
    joined = events.join(_lifetime_side(users), lifetime_condition(key, ts, strict_null_flag), how)
    if how == "inner":
        joined = joined.drop("_u_id", "_u_signup", "_u_deleted", "_u_deleted_ts")
    return joined


def lifetime_spans(users: DataFrame, strict_null_flag: bool = False) -> DataFrame:
    """The times at which some row of a user admits facts, as disjoint spans:
    _u_id, _u_from and _u_to in microseconds, both ends included."""
    deleted = F.coalesce(F.col("is_deleted"), F.lit(strict_null_flag))
    spans = (
        users.select(
            F.col("user_id").alias("_u_id"), F.unix_micros("signup_ts").alias("_u_from"),
            F.coalesce(F.when(deleted, F.unix_micros("deleted_ts")), F.lit(2**63 - 1)).alias("_u_to"))
        .filter(F.col("_u_id").isNotNull() & (F.col("_u_from") <= F.col("_u_to")))
        .groupBy("_u_id", "_u_from").agg(F.max("_u_to").alias("_u_to"))
    )
    in_order = Window.partitionBy("_u_id").orderBy("_u_from")
    before = F.max("_u_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before >= F.col("_u_from"), 0).otherwise(1)
    return (
        spans.withColumn("_opens", opens)
        .withColumn("_span", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_u_id", "_span").agg(F.min("_u_from").alias("_u_from"), F.max("_u_to").alias("_u_to"))
        .drop("_span")
    )


def with_lifetime_flag(facts: DataFrame, users: DataFrame, key: str, ts: str, name: str,
                       strict_null_flag: bool = False) -> DataFrame:
    """Adds boolean ``name``: some user row admits the fact row's time
    (signed up, not deleted before it).

    A user's spans are disjoint, so each fact row meets one at most and stays
    one row. An outer join, unlike an EXISTS subquery, lets adaptive execution
    split the rows of a user who holds a large share of them.
    """
    at = F.unix_micros(F.col(ts))
    inside = same_id(key, "_u_id") & (at >= F.col("_u_from")) & (at <= F.col("_u_to"))
    joined = facts.join(lifetime_spans(users, strict_null_flag), inside, "left")
    return joined.withColumn(name, F.col("_u_id").isNotNull()).drop("_u_id", "_u_from", "_u_to")


# ---------------------------------------------------------------- facts

def silver_transactions(txns: DataFrame, users: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean transactions.

    The latest version of each id, then the required fields and the amount
    range, then a sender and a receiver that are both Silver users signed up
    at the transaction time.  ``users`` are Silver users.
    """
    latest = latest_transaction_versions(txns)
    valid = keep_valid(latest, TXN_REQUIRED, amount="amount", cfg=cfg)
    return require_parties(valid, users, PARTIES, "created_ts").select(
        *TRANSACTION_COLUMNS
    )


def silver_transactions_unique_users(txns: DataFrame, bronze_users: DataFrame,
                                     cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """``silver_transactions`` checked against one row per user id (the latest
    record with a signup time), so each kept id appears exactly once."""
    users = latest_user_records(bronze_users).filter(F.col("signup_ts").isNotNull())
    return silver_transactions(txns, users, cfg)


def silver_app_events(events: DataFrame, users: DataFrame, strict_null_flag: bool = False) -> DataFrame:
    """Clean app events: required fields, a known user and an event time
    between the user's signup and deletion (both ends included).

    Not deduplicated; a repeated user id repeats the event.  With
    ``strict_null_flag`` (the script variant, over users whose flag was left
    NULL) an unknown flag with a past deletion time also drops later events.
    """
    valid = keep_valid(events, EVENT_REQUIRED)
    return within_lifetime(valid, users, "user_id", "event_ts", "inner", strict_null_flag).select(*EVENT_COLUMNS)


def silver_app_events_strict_deletion(events: DataFrame, bronze_users: DataFrame) -> DataFrame:
    """Script variant of event cleaning over ``silver_users_raw_flag``."""
    return silver_app_events(events, silver_users_raw_flag(bronze_users), strict_null_flag=True)


def active_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Each event row that yields at least one Silver event row, once.

    The same rows as ``silver_app_events`` without the repetition caused by
    repeated user ids; a semi join, so activity metrics that count distinct
    users never materialise the repeated pairs.
    """
    valid = keep_valid(events, EVENT_REQUIRED)
    return within_lifetime(valid, users, "user_id", "event_ts", "left_semi")


# ---------------------------------------------------------------- window

def window_side(ts: Column, month: str) -> Column:
    start, end = month_bounds(month)
    return (
        F.when(ts < ts_literal(start), F.lit("before"))
        .when(ts < ts_literal(end), F.lit("inside"))
        .when(ts.isNotNull(), F.lit("after"))
    )


def reporting_window(df: DataFrame, ts: str, month: str = DEFAULT_CONFIG.month, mode: str = "keep") -> DataFrame:
    """The reporting-month rule on any table: ``mode="keep"`` keeps rows with
    month start <= ts < next month's start (UTC); ``mode="flag"`` keeps every
    row and adds ``in_month`` and ``window_side`` (before, inside, after)."""
    start, end = month_bounds(month)
    col = F.col(ts)
    if mode == "keep":
        return df.filter((col >= ts_literal(start)) & (col < ts_literal(end)))
    if mode == "flag":
        side = window_side(col, month)
        return df.select("*", (side == F.lit("inside")).alias("in_month"), side.alias("window_side"))
    raise ValueError(f"unknown mode {mode!r}")


def transactions_in_reporting_month(silver_txns: DataFrame, month: str = DEFAULT_CONFIG.month) -> DataFrame:
    """Clean transactions with month start <= created_ts < next month's start (UTC)."""
    return reporting_window(silver_txns.select(*TRANSACTION_COLUMNS), "created_ts", month, "keep")


def transactions_window_flags(silver_txns: DataFrame, month: str = DEFAULT_CONFIG.month) -> DataFrame:
    """Flag each clean transaction as before, inside or after the month."""
    return reporting_window(silver_txns.select(*TRANSACTION_COLUMNS), "created_ts", month, "flag")


def revalidate(silver_users_df: DataFrame, silver_txns: DataFrame, silver_events: DataFrame,
               cfg: PipelineConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the cleaning rules again to Silver tables."""
    users2 = silver_users(silver_users_df)
    return users2, silver_transactions(silver_txns, users2, cfg), silver_app_events(silver_events, users2)
