"""Why Silver drops Bronze rows: the rejected rows with their first failing
rule, and the counts per rule.

The reasons follow the order in which the cleaning applies its rules, so
the rejected rows plus the Silver rows account for every Bronze row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import clean
from paytrail.operators.profile import event_rule_flags
from paytrail.operators.users_index import first_signups, same_id
from paytrail.functions.time import utc_date


def user_reject_reason() -> F.Column:
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("signup_ts").isNull(), F.lit("missing_signup_ts"))
    )


def user_rejects(users: DataFrame) -> DataFrame:
    """Bronze user rows without an id or a signup time, with the reason."""
    return users.select(*schemas.USER_COLUMNS, user_reject_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _version_reason(df: DataFrame, silver_users_df: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Adds ``reason`` to chosen transaction versions: the first rule the row
    fails, NULL when it reaches Silver."""
    firsts = first_signups(silver_users_df)
    snd = firsts.select(F.col("id").alias("_s_id"), F.col("first_signup").alias("_s_first"))
    rcv = firsts.select(F.col("id").alias("_r_id"), F.col("first_signup").alias("_r_first"))
    t = (
        df.join(snd, same_id("sender_user_id", "_s_id"), "left")
        .join(rcv, same_id("receiver_user_id", "_r_id"), "left")
    )
    ts = F.col("created_ts")
    reason = (
        F.when(~clean.all_present(clean.TXN_REQUIRED), F.lit("missing_field"))
        .when(~clean.valid_amount(F.col("amount"), cfg), F.lit("invalid_amount"))
        .when(F.col("_s_id").isNull() | F.col("_r_id").isNull(), F.lit("unknown_party"))
        .when((ts < F.col("_s_first")) | (ts < F.col("_r_first")), F.lit("before_signup"))
    )
    return t.withColumn("reason", reason).drop("_s_id", "_s_first", "_r_id", "_r_first")


#: Rows that one array can repeat; more copies take several arrays.
_REPEATS = 10_000


def _repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column."""
    left = F.col(times) - F.col("_part") * _REPEATS
    return (
        df.filter(F.col(times) > 0)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _REPEATS).cast("int"))))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(left, F.lit(_REPEATS)).cast("int"))))
        .drop(times, "_part", "_copy")
    )


def transaction_rejects(txns: DataFrame, silver_users_df: DataFrame,
                        cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze transaction rows that are not the chosen row of a Silver id.

    Identical rows are counted first. Of the rows equal to an id's latest version one
    is chosen, and is rejected only for a rule it fails; the others and all
    earlier versions are 'superseded'. Nothing depends on the order of rows.
    """
    key, cols = "transaction_id", schemas.TRANSACTION_COLUMNS
    rows = txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    version = F.struct("created_ts", *[c for c in cols if c not in (key, "created_ts")])
    latest = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_l_id")).agg(F.max(version).alias("_latest"))
    checked = _version_reason(rows.join(latest, same_id(key, "_l_id"), "left"), silver_users_df, cfg)

    def outcome(reason: F.Column, n: F.Column) -> F.Column:
        return F.struct(reason.alias("reason"), n.cast("long").alias("_times"))

    n = F.col("_copies")
    outcomes = (
        F.when(F.col(key).isNull(), F.array(outcome(F.lit("missing_transaction_id"), n)))
        .when(version.eqNullSafe(F.col("_latest")),
              F.array(outcome(F.col("reason"), F.lit(1)), outcome(F.lit("superseded"), n - 1)))
        .otherwise(F.array(outcome(F.lit("superseded"), n)))
    )
    rejected = checked.select(*cols, F.inline(outcomes)).filter(F.col("reason").isNotNull())
    return _repeated(rejected, "_times").select(*cols, "reason")


def event_reject_reason() -> F.Column:
    return (
        F.when(F.col("missing_field"), F.lit("missing_field"))
        .when(F.col("unknown_user"), F.lit("unknown_user"))
        .when(F.col("before_signup"), F.lit("before_signup"))
        .when(~F.col("has_lifetime_match"), F.lit("after_deletion"))
    )


def event_rejects(events: DataFrame, silver_users_df: DataFrame) -> DataFrame:
    """Bronze event rows that give no Silver event row, with the first rule they fail."""
    flags = event_rule_flags(events, silver_users_df, duplicates=False)
    return flags.select(*schemas.EVENT_COLUMNS, event_reject_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def reject_reason_counts(users: DataFrame, txns: DataFrame, events: DataFrame,
                         cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows Silver drops per table and first failing rule, with the table's size.

    Transactions need no row numbers here: the superseded rows are the rows
    with an id minus the number of ids, and the remaining reasons are
    decided on one latest version per id.  Each count arrives as signed
    contributions that a last aggregation adds up.
    """
    su = clean.silver_users(users)
    u = users.select(F.lit("users").alias("table_name"), user_reject_reason().alias("reason"), F.lit(1).alias("n"))

    versions = _version_reason(clean.latest_transaction_versions(txns), su, cfg)
    t_versions = versions.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    t = (
        t_versions.select(F.lit("transactions").alias("table_name"), "reason", "n")
        .unionByName(t_versions.select(F.lit("transactions").alias("table_name"),
                                       F.lit("superseded").alias("reason"), (-F.col("n")).alias("n")))
        .unionByName(txns.select(
            F.lit("transactions").alias("table_name"),
            F.when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
            .otherwise(F.lit("superseded")).alias("reason"),
            F.lit(1).alias("n"),
        ))
    )
    e = event_rule_flags(events, su, duplicates=False).select(
        F.lit("app_events").alias("table_name"), event_reject_reason().alias("reason"), F.lit(1).alias("n")
    )
    tallies = u.unionByName(t).unionByName(e).groupBy("table_name", "reason").agg(F.sum("n").alias("n"))
    totals = (
        users.select(F.lit("users").alias("table_name"))
        .unionByName(txns.select(F.lit("transactions").alias("table_name")))
        .unionByName(events.select(F.lit("app_events").alias("table_name")))
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("bronze_rows"))
    )
    return (
        tallies.filter(F.col("reason").isNotNull() & (F.col("n") > 0))
        .join(totals, "table_name")
        .select("table_name", "reason", F.col("n").cast("long").alias("rejected_rows"),
                F.col("bronze_rows").cast("long"))
    )


def _tally(df: DataFrame, table: str, ts: str, *, reason=None, bronze=0, kept=0, silver=0, rejected=0) -> DataFrame:
    """Signed contributions (table_name, day, reason, bronze, kept, silver, rejected)."""
    def n(v):
        return (v if isinstance(v, F.Column) else F.lit(v)).cast("long")
    return df.select(
        F.lit(table).alias("table_name"), utc_date(ts).alias("day"),
        (reason if reason is not None else F.lit(None).cast("string")).alias("reason"),
        n(bronze).alias("bronze"), n(kept).alias("kept"), n(silver).alias("silver"), n(rejected).alias("rejected"),
    )


def reconcile_by_day(users: DataFrame, txns: DataFrame, events: DataFrame,
                     cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per table and UTC day of the row's own time (NULL for a NULL time):
    Bronze rows, the Bronze rows that reach Silver (``kept_rows``), the rows
    Silver drops (``rejected_rows``, and per first failing rule in
    ``rejected_by_reason``), the Silver rows produced (``silver_rows``, more
    than ``kept_rows`` where repeated user ids multiply fact rows), and
    ``balanced``: every Bronze row is either kept or rejected.

    Every figure arrives as a signed contribution keyed by (table, day,
    reason) and one aggregation adds them up; superseded transactions are
    the rows with an id minus the chosen versions, so no row numbering or
    sort of an id group is needed.
    """
    su = clean.silver_users(users)
    u_reason = user_reject_reason()
    parts = [
        _tally(users, "users", "signup_ts", reason=u_reason, bronze=1,
               kept=F.when(u_reason.isNull(), 1).otherwise(0), silver=F.when(u_reason.isNull(), 1).otherwise(0),
               rejected=F.when(u_reason.isNotNull(), 1).otherwise(0)),
    ]

    has_id = F.col("transaction_id").isNotNull()
    parts.append(_tally(
        txns, "transactions", "created_ts", bronze=1,
        reason=F.when(has_id, F.lit("superseded")).otherwise(F.lit("missing_transaction_id")), rejected=1,
    ))
    versions = _version_reason(clean.latest_transaction_versions(txns), su, cfg)
    v_kept = F.col("reason").isNull()
    parts.append(_tally(versions, "transactions", "created_ts", reason=F.col("reason"),
                        kept=F.when(v_kept, 1).otherwise(0), rejected=F.when(v_kept, 0).otherwise(1)))
    parts.append(_tally(versions, "transactions", "created_ts", reason=F.lit("superseded"), rejected=-1))
    parts.append(_tally(clean.silver_transactions(txns, su), "transactions", "created_ts", silver=1))

    e_reason = event_reject_reason()
    flags = event_rule_flags(events, su, duplicates=False)
    parts.append(_tally(flags, "app_events", "event_ts", reason=e_reason, bronze=1,
                        kept=F.when(e_reason.isNull(), 1).otherwise(0),
                        rejected=F.when(e_reason.isNotNull(), 1).otherwise(0)))
    parts.append(_tally(clean.silver_app_events(events, su), "app_events", "event_ts", silver=1))

    tallies = parts[0]
    for p in parts[1:]:
        tallies = tallies.unionByName(p)
    per_reason = tallies.groupBy("table_name", "day", "reason").agg(
        *[F.sum(c).alias(c) for c in ("bronze", "kept", "silver", "rejected")]
    )
    counted = F.col("reason").isNotNull() & (F.col("rejected") > 0)
    per_day = per_reason.groupBy("table_name", "day").agg(
        F.sum("bronze").alias("bronze_rows"), F.sum("kept").alias("kept_rows"),
        F.sum("rejected").alias("rejected_rows"), F.sum("silver").alias("silver_rows"),
        F.map_from_entries(F.collect_list(F.when(counted, F.struct("reason", "rejected")))).alias("rejected_by_reason"),
    )
    return per_day.select(
        "table_name", "day", *[F.col(c).cast("long") for c in ("bronze_rows", "kept_rows", "rejected_rows",
                                                                  "silver_rows")],
        "rejected_by_reason",
        (F.col("bronze_rows") == F.col("kept_rows") + F.col("rejected_rows")).alias("balanced"),
    )
