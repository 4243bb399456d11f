"""Anomaly profiling over Bronze.

``anomaly_report`` keeps the historical report's counting rules exactly
(NULL amounts are not invalid, NULL parties are unknown, an unknown party is
counted once per user row matching the other party).  The other profiles add
NULL counts, id repetition and per-day rule rates.  All of them are single
aggregation passes; joins only ever go to one-row-per-key summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas
from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators import clean
from paytrail.operators.users_index import first_signups, same_id, user_row_counts

INVALID_AMOUNT_LABEL = "invalid_amount_(<=0_or_too_large)"
UNKNOWN_PARTY_LABEL = "sender_or_receiver_not_in_users"
UNKNOWN_EVENT_USER_LABEL = "event_user_not_in_users"


def _rows(table: str, pairs: list[tuple[str, Column]]) -> list[Column]:
    """A stack() expression turning named values into (table_name, label, value) rows."""
    args = []
    for label, value in pairs:
        args += [F.lit(table), F.lit(label), value.cast("long")]
    return [F.stack(F.lit(len(pairs)), *args).alias("table_name", "anomaly_type", "bad_rows")]


def row_counts(users: DataFrame, txns: DataFrame, events: DataFrame) -> DataFrame:
    """One 'total_rows' row per Bronze table, the count in ``bad_rows``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(*_rows(table, [("total_rows", F.col("n"))]))
        for table, df in [("users", users), ("transactions", txns), ("app_events", events)]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def txn_invalid_amount(txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions with ``amount <= lo`` or ``amount > hi``; NULL amounts do not count."""
    return txns.agg(
        F.count_if(F.coalesce(clean.invalid_amount(F.col("amount"), cfg), F.lit(False))).alias("n")
    ).select(*_rows("transactions", [(INVALID_AMOUNT_LABEL, F.col("n"))]))


def _party_weights(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions with the number of user rows matching each party."""
    per_user = user_row_counts(users)
    snd = per_user.select(F.col("id").alias("_s_id"), F.col("rows").alias("_s_rows"))
    rcv = per_user.select(F.col("id").alias("_r_id"), F.col("rows").alias("_r_rows"))
    return (
        txns.join(snd, F.col("sender_user_id") == F.col("_s_id"), "left")
        .join(rcv, F.col("receiver_user_id") == F.col("_r_id"), "left")
    )


def _unknown_party_weight() -> Column:
    """For a row with an unknown (or NULL) party: the number of user rows
    matching the other party, at least one; else NULL."""
    unknown = F.col("_s_rows").isNull() | F.col("_r_rows").isNull()
    return F.when(unknown, F.coalesce("_s_rows", F.lit(1)) * F.coalesce("_r_rows", F.lit(1)))


def txn_unknown_users(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions whose sender or receiver is NULL or matches no user row,
    counted once per user row matching the other party (left-join semantics),
    computed from per-user row counts so no transaction row is repeated."""
    return _party_weights(txns, users).agg(
        F.coalesce(F.sum(_unknown_party_weight()), F.lit(0)).alias("n")
    ).select(*_rows("transactions", [(UNKNOWN_PARTY_LABEL, F.col("n"))]))


def evt_unknown_user(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose non-NULL user matches no user row."""
    known = users.filter(F.col("user_id").isNotNull()).select("user_id")
    return events.filter(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    ).select(*_rows("app_events", [(UNKNOWN_EVENT_USER_LABEL, F.col("n"))]))


def anomaly_report(users: DataFrame, txns: DataFrame, events: DataFrame,
                   cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six rows (table_name, anomaly_type, bad_rows), sorted.

    The per-table counts share their scans: one pass over transactions gives
    the row count, the invalid amounts and the unknown parties, and one pass
    over events gives the row count and the unknown users.
    """
    t_agg = _party_weights(txns, users).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(clean.invalid_amount(F.col("amount"), cfg), F.lit(False))).alias("invalid"),
        F.coalesce(F.sum(_unknown_party_weight()), F.lit(0)).alias("unknown"),
    ).select(*_rows("transactions", [
        ("total_rows", F.col("total")),
        (INVALID_AMOUNT_LABEL, F.col("invalid")),
        (UNKNOWN_PARTY_LABEL, F.col("unknown")),
    ]))
    per_user = user_row_counts(users)
    e = events.join(per_user, F.col("user_id") == F.col("id"), "left")
    e_agg = e.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("user_id").isNotNull() & F.col("rows").isNull()).alias("unknown"),
    ).select(*_rows("app_events", [("total_rows", F.col("total")), (UNKNOWN_EVENT_USER_LABEL, F.col("unknown"))]))
    u_agg = users.agg(F.count(F.lit(1)).alias("total")).select(*_rows("users", [("total_rows", F.col("total"))]))
    return u_agg.unionByName(t_agg).unionByName(e_agg).orderBy("table_name", "anomaly_type")


def null_profile(users: DataFrame, txns: DataFrame, events: DataFrame) -> DataFrame:
    """NULL count and rate of every column of every Bronze table (23 rows)."""
    parts = []
    for table, df, cols in [
        ("users", users, schemas.USER_COLUMNS),
        ("transactions", txns, schemas.TRANSACTION_COLUMNS),
        ("app_events", events, schemas.EVENT_COLUMNS),
    ]:
        agg = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
        )
        args = []
        for c in cols:
            args += [F.lit(c), F.col(f"_null_{c}")]
        parts.append(agg.select(
            F.lit(table).alias("table_name"),
            F.col("_total").alias("total_rows"),
            F.stack(F.lit(len(cols)), *args).alias("column_name", "null_rows"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name", "column_name",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.when(F.col("total_rows") > 0, F.col("null_rows") / F.col("total_rows")).cast("double").alias("null_rate"),
    )


def duplicate_id_report(users: DataFrame, txns: DataFrame, events: DataFrame) -> DataFrame:
    """Per table: id repetition and exact copies.

    First the rows are counted per distinct whole row (NULLs equal), which
    collapses any group of copies map-side; then the distinct rows are counted
    per id.  Neither step holds a whole group in one task.
    """
    parts = []
    for table, df in [("users", users), ("transactions", txns), ("app_events", events)]:
        key = schemas.ID_COLUMN[table]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = per_row.groupBy(key).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        has_id = F.col(key).isNotNull()
        agg = per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(~has_id, F.col("_rows"))), F.lit(0)).alias("null_ids"),
            F.count_if(has_id).alias("distinct_ids"),
            F.count_if(has_id & (F.col("_rows") >= 2)).alias("repeated_ids"),
            F.coalesce(F.sum(F.when(has_id, F.col("_rows"))), F.lit(0)).alias("_id_rows"),
            F.coalesce(F.sum("_distinct_rows"), F.lit(0)).alias("_distinct_whole"),
        )
        parts.append(agg.select(
            F.lit(table).alias("table_name"),
            F.col("total_rows").cast("long"),
            F.col("null_ids").cast("long"),
            F.col("distinct_ids").cast("long"),
            F.col("repeated_ids").cast("long"),
            (F.col("_id_rows") - F.col("distinct_ids")).cast("long").alias("surplus_rows"),
            (F.col("total_rows") - F.col("_distinct_whole")).cast("long").alias("exact_copy_rows"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- rule flags

TXN_RULES = ["duplicate_id", "missing_field", "invalid_amount", "unknown_party", "before_signup"]
EVENT_RULES = ["duplicate_id", "missing_field", "unknown_user", "before_signup", "after_deletion"]


def _id_counts(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_dup_id")).agg(
        F.count(F.lit(1)).alias("_id_rows")
    )


def transaction_rule_flags(txns: DataFrame, silver_users_df: DataFrame,
                           cfg: PipelineConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze transactions with one boolean per rule, each rule tested alone.

    A rule that would need a NULL value or an unknown user is false. ``keep``
    names further columns to keep.
    """
    firsts = first_signups(silver_users_df)
    snd = firsts.select(F.col("id").alias("_s_id"), F.col("first_signup").alias("_s_first"))
    rcv = firsts.select(F.col("id").alias("_r_id"), F.col("first_signup").alias("_r_first"))
    t = (
        txns.join(_id_counts(txns, "transaction_id"), F.col("transaction_id") == F.col("_dup_id"), "left")
        .join(snd, F.col("sender_user_id") == F.col("_s_id"), "left")
        .join(rcv, F.col("receiver_user_id") == F.col("_r_id"), "left")
    )
    ts = F.col("created_ts")
    false = F.lit(False)
    return t.select(
        *schemas.TRANSACTION_COLUMNS, *keep,
        F.coalesce(F.col("_id_rows") >= 2, false).alias("duplicate_id"),
        (~clean.all_present(["transaction_id", *clean.TXN_REQUIRED])).alias("missing_field"),
        F.coalesce(clean.invalid_amount(F.col("amount"), cfg), false).alias("invalid_amount"),
        ((F.col("sender_user_id").isNotNull() & F.col("_s_id").isNull())
         | (F.col("receiver_user_id").isNotNull() & F.col("_r_id").isNull())).alias("unknown_party"),
        (F.coalesce(ts < F.col("_s_first"), false) | F.coalesce(ts < F.col("_r_first"), false)).alias("before_signup"),
    )


def event_rule_flags(events: DataFrame, silver_users_df: DataFrame, duplicates: bool = True,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Bronze events with one boolean per rule, each rule tested alone;
    ``duplicate_id`` only with ``duplicates``, as it takes a count per id.
    ``keep`` names further columns to keep.

    ``after_deletion`` holds when the user is known, the event is not before
    the first signup, and yet no user row admits the event time.
    """
    firsts = first_signups(silver_users_df).select(
        F.col("id").alias("_f_id"), F.col("first_signup").alias("_f_first")
    )
    counted = events
    if duplicates:
        counted = events.join(_id_counts(events, "event_id"), F.col("event_id") == F.col("_dup_id"), "left")
    flagged = clean.with_lifetime_flag(
        counted.join(firsts, same_id("user_id", "_f_id"), "left"),
        silver_users_df, "user_id", "event_ts", "_alive",
    )
    known = F.col("_f_id").isNotNull()
    ts = F.col("event_ts")
    false = F.lit(False)
    return flagged.select(
        *schemas.EVENT_COLUMNS, *keep,
        *([F.coalesce(F.col("_id_rows") >= 2, false).alias("duplicate_id")] if duplicates else []),
        (~clean.all_present(clean.EVENT_REQUIRED)).alias("missing_field"),
        (F.col("user_id").isNotNull() & ~known).alias("unknown_user"),
        F.coalesce(known & (ts < F.col("_f_first")), false).alias("before_signup"),
        F.coalesce(known & (ts >= F.col("_f_first")) & ~F.col("_alive"), false).alias("after_deletion"),
        F.col("_alive").alias("has_lifetime_match"),
    )


def _daily_rates(flags: DataFrame, table: str, ts: str, rules: list[str]) -> DataFrame:
    per_day = flags.groupBy(utc_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(r)).alias(r) for r in rules]
    )
    args = []
    for r in rules:
        args += [F.lit(r), F.col(r)]
    return per_day.select(
        F.lit(table).alias("table_name"), "day", F.col("total_rows").cast("long"),
        F.stack(F.lit(len(rules)), *args).alias("rule", "bad_rows"),
    ).select(
        "table_name", "day", "rule", "total_rows", F.col("bad_rows").cast("long"),
        (F.col("bad_rows") / F.col("total_rows")).cast("double").alias("bad_rate"),
    )


def anomaly_rates_daily(users: DataFrame, txns: DataFrame, events: DataFrame,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per table, UTC day (NULL for a NULL time) and rule: Bronze rows that day,
    rows breaking the rule and their share; zero counts included."""
    su = clean.silver_users(users)
    t = _daily_rates(transaction_rule_flags(txns, su, cfg), "transactions", "created_ts", TXN_RULES)
    e = _daily_rates(event_rule_flags(events, su), "app_events", "event_ts", EVENT_RULES)
    return t.unionByName(e)


def quality_alerts(users: DataFrame, txns: DataFrame, events: DataFrame, days: int = 7, deviations: float = 3.0,
                   cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which incoming rows break a rule far more often than in the ``days`` calendar days before.

    ``txns`` and ``events`` have ``ingested_ts``, whose UTC date dates them. ``base_rate`` is the share of bad rows over
    the days before; a day without any rows in them gives no alert. With that rate a day would have ``expected``
    bad rows, give or take the standard deviation of a binomial count; an alert has more than ``deviations`` of these on top.
    """
    su, came = clean.silver_users(users), "ingested_ts"
    rates = _daily_rates(transaction_rule_flags(txns, su, cfg, [came]), "transactions", came, TXN_RULES).unionByName(
        _daily_rates(event_rule_flags(events, su, keep=[came]), "app_events", came, EVENT_RULES))
    # One row per table, rule and day from here on.
    before = Window.partitionBy("table_name", "rule").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rated = rates.withColumn("base_rate", F.sum("bad_rows").over(before) / F.sum("total_rows").over(before))
    expected = F.col("total_rows") * F.col("base_rate")
    return rated.filter(F.col("bad_rows") > expected + deviations * F.sqrt(expected * (1 - F.col("base_rate")))).select(
        "table_name", "day", "rule", "total_rows", "bad_rows", "bad_rate", "base_rate")


# Bronze user columns compared across the rows of one user id, and how a
# value is written: times as ISO-8601 UTC with microseconds.
USER_CONFLICT_COLUMNS = ["signup_ts", "country", "kyc_status", "device_os", "is_deleted", "deleted_ts"]
_TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _as_text(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.TimestampType):
        return F.date_format(col, _TS_TEXT)
    return col.cast("string")


def user_record_conflicts(users: DataFrame) -> DataFrame:
    """Where repeated rows of one user id disagree: one row per (user_id,
    column_name, value) for each column holding two or more distinct values
    (NULL counts as a value) across that id's Bronze rows, with ``rows``
    (rows of the id with that value) and ``id_rows`` (all rows of the id).

    This is the input to a user-dedup decision: ids whose rows agree
    everywhere are plain copies, the others need a rule.  The rows are
    unpivoted and counted per (id, column, value) with a map-side combine;
    a hot id is never gathered in one task, and the listing is long (one row
    per distinct value) rather than an unbounded array per id.
    """
    args = []
    for name in USER_CONFLICT_COLUMNS:
        args += [F.lit(name), _as_text(users, name)]
    long = users.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.stack(F.lit(len(USER_CONFLICT_COLUMNS)), *args).alias("column_name", "value")
    )
    per_value = long.groupBy("user_id", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_column = per_value.groupBy(F.col("user_id").alias("_u"), F.col("column_name").alias("_c")).agg(
        F.count(F.lit(1)).alias("_values"), F.sum("rows").alias("id_rows")
    ).filter(F.col("_values") >= 2)
    return per_value.join(
        per_column, (per_value.user_id == per_column._u) & (per_value.column_name == per_column._c)
    ).select("user_id", "column_name", "value", F.col("rows").cast("long"), F.col("id_rows").cast("long"))
