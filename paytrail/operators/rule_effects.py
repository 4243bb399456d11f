"""How far each cleaning rule moves the headline figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators import clean
from paytrail.operators.metrics import succeeded
from paytrail.operators.users_index import same_id
from paytrail.schemas import AMOUNT_TYPE


def _without_each(rules: dict[str, Column]) -> dict[str, Column]:
    """Whether a row passes all rules ("clean") and all but each one."""
    return {left_out: reduce(Column.__and__, (c for r, c in rules.items() if r != left_out)) for left_out in ("clean", *rules)}


def _volumes(txns: DataFrame, users: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """One row: the volume under all rules and without each rule on amounts and parties."""
    rows = succeeded(clean.keep_valid(txns, ["transaction_id", *clean.TXN_REQUIRED]), cfg)
    known, signed_up = F.lit(True), F.lit(True)
    for i, key in enumerate(clean.PARTIES):
        side = users.select(F.col("user_id").alias(f"_id{i}"), F.col("signup_ts").alias(f"_signup{i}"))
        rows = rows.join(side, same_id(key, f"_id{i}"), "left")
        known &= F.col(f"_id{i}").isNotNull()
        # An unknown party has no signup to compare with.
        signed_up &= F.coalesce(F.col("created_ts") >= F.col(f"_signup{i}"), F.lit(True))
    passes = _without_each({"amount_range": clean.valid_amount(F.col("amount"), cfg), "known_parties": known, "after_signup": signed_up})
    return rows.agg(*(F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0)).cast(AMOUNT_TYPE).alias(name) for name, c in passes.items()))


def _active_days(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row: pairs of user and active day under all rules and without each."""
    until = F.when(F.col("is_deleted"), F.col("deleted_ts"))
    ever = users.groupBy(F.col("user_id").alias("_id")).agg(
        F.min("signup_ts").alias("_first"), F.when(F.count(until) == F.count(F.lit(1)), F.max(until)).alias("_last"))
    rows = clean.with_lifetime_flag(clean.keep_valid(events, clean.EVENT_REQUIRED), users, "user_id", "event_ts", "_alive")
    rows, at = rows.join(ever, same_id("user_id", "_id"), "left"), F.col("event_ts")
    known = F.col("_id").isNotNull()
    passes = {
        "clean": F.col("_alive"), "known_user": F.col("_alive") | ~known,
        "after_signup": known & (F.col("_last").isNull() | (at <= F.col("_last"))), "before_deletion": known & (at >= F.col("_first")),
    }
    per_day = rows.groupBy("user_id", utc_date("event_ts").alias("day")).agg(*(F.bool_or(c).alias(name) for name, c in passes.items()))
    return per_day.agg(*(F.count_if(F.col(name)).cast(AMOUNT_TYPE).alias(name) for name in passes))


def kpi_effect_by_rule(users: DataFrame, txns: DataFrame, events: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seven rows: figure, rule, clean_value (all rules), value_without (all but this one) and effect, their difference.

    total_volume is the clean succeeded volume, with parties checked against one row per user; active_user_days
    adds up the daily active users. Without ``latest_version`` every version of a transfer counts, copies
    included. Required fields stay required. Each figure takes one pass, whatever the number of rules.
    """
    one_each = clean.latest_user_records(users).filter("signup_ts IS NOT NULL")
    volume = _volumes(clean.latest_transaction_versions(txns), one_each, cfg)
    volume = volume.withColumn("latest_version", _volumes(txns, one_each, cfg).select("clean").scalar())
    out = []
    for figure, row, rules in (
        ("total_volume", volume, ["latest_version", "amount_range", "known_parties", "after_signup"]),
        ("active_user_days", _active_days(events, clean.silver_users(users)), ["known_user", "after_signup", "before_deletion"]),
    ):
        values = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("value_without")) for r in rules)))
        out.append(row.select(F.lit(figure).alias("figure"), F.col("clean").alias("clean_value"), values.alias("x")))
    return out[0].unionByName(out[1]).select(
        "figure", "x.rule", "clean_value", "x.value_without", (F.col("x.value_without") - F.col("clean_value")).cast(AMOUNT_TYPE).alias("effect"))
