"""What Silver and its figures were at each point of a table's growth.

Rows carry the step at which they came: a batch number or a date. A transaction's
version holds from the step at which it became the latest one until a later version replaces
it, so every figure of every step comes from one pass: a version adds its
amount where it begins and takes it back where it ends, and the sums of these changes up to a
step are the figures at that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators.clean import EVENT_REQUIRED, PARTIES, TXN_REQUIRED, keep_valid, lifetime_condition
from paytrail.schemas import AMOUNT_TYPE, TRANSACTION_COLUMNS

#: Amounts that differ or add up without losing decimals.
EXACT = "decimal(28,9)"


def version_spans(txns: DataFrame, step: str, tie_break: str | None = None) -> DataFrame:
    """Every version that was the latest of its id at some step, with the steps
    ``since`` (first) and ``until`` (when it was replaced; NULL if it still holds).

    The latest version is chosen as in ``clean.dedup_latest``; of equal times the greatest ``tie_break`` wins
    first. An id costs one row per step at which it came, however often it repeats.
    """
    others = [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "created_ts")]
    version = F.struct("created_ts", *([tie_break] if tie_break else []), *others)
    came = txns.filter("transaction_id IS NOT NULL").groupBy("transaction_id", F.col(step).alias("since")).agg(F.max(version).alias("v"))
    in_order = Window.partitionBy("transaction_id").orderBy("since")
    latest = F.max("v").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    replaced = came.withColumn("before", latest).filter("before IS NULL OR v > before")
    spans = replaced.withColumn("until", F.lead("since").over(in_order))
    return spans.select("transaction_id", "v.created_ts", *[f"v.{c}" for c in others], "since", "until")


def silver_spans(txns: DataFrame, users: DataFrame, step: str, tie_break: str | None = None,
                 cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of ``silver_transactions`` at every step, each once, with since and until.

    ``users`` are Silver users with the step ``known`` at which they came; a transfer
    counts from the step at which both parties are known, once per combination of their rows.
    """
    out = keep_valid(version_spans(txns, step, tie_break), TXN_REQUIRED, amount="amount", cfg=cfg)
    for key in PARTIES:
        side = users.select(F.col("user_id").alias("_id"), F.col("signup_ts").alias("_signup"), F.col("known").alias("_known"))
        out = out.join(side, (F.col(key) == F.col("_id")) & (F.col("created_ts") >= F.col("_signup"))).withColumn(
            "since", F.greatest("since", "_known")).drop("_id", "_signup", "_known")
    return out.filter("until IS NULL OR since < until")


def changes(spans: DataFrame, *keys: Column | str, **values: Column) -> DataFrame:
    """Per key and ``step``, how much the sums of ``values`` over the spans change there."""
    signed = spans.select(
        *keys, *(v.alias(name) for name, v in values.items()),
        F.explode(F.array(F.struct(F.col("since").alias("step"), F.lit(1).alias("sign")),
                          F.struct(F.col("until").alias("step"), F.lit(-1).alias("sign")))).alias("at"),
    ).filter("at.step IS NOT NULL")
    names = [k if isinstance(k, str) else signed.columns[i] for i, k in enumerate(keys)]
    return signed.groupBy(*names, F.col("at.step").alias("step")).agg(
        *(F.sum(F.when(F.col("at.sign") > 0, F.col(name)).otherwise(-F.col(name))).alias(name) for name in values))


def active_since(events: DataFrame, users: DataFrame, step: str, *keys: Column) -> DataFrame:
    """Per user (and key of the event), the first step at which a clean event of that user is there."""
    users = users.select(F.col("user_id").alias("_u_id"), F.col("signup_ts").alias("_u_signup"), F.col("is_deleted").alias("_u_deleted"),
                         F.col("deleted_ts").alias("_u_deleted_ts"), F.col("known").alias("_known"))
    lived = keep_valid(events, EVENT_REQUIRED).join(users, lifetime_condition("user_id", "event_ts"))
    return lived.groupBy(*keys, "user_id").agg(F.min(F.greatest(step, "_known")).alias("step"))


def metrics_by_step(txns: DataFrame, events: DataFrame, users: DataFrame, steps: DataFrame,
                    cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The headline metrics at each of ``steps`` (step), which may be any number: step,
    total_volume_transacted, avg_transaction_size_per_user and active_users.

    ``txns``, ``events`` and ``users`` (Silver) have their step in ``known``.
    """
    good = silver_spans(txns, users, "known", cfg=cfg).filter(F.col("status") == cfg.success_status)
    sent = changes(good, "sender_user_id", amount=F.col("amount").cast(EXACT), n=F.lit(1))
    so_far = Window.partitionBy("sender_user_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("sender_user_id").orderBy("step")
    mean = F.when(F.col("of") > 0, F.round(F.col("total") / F.col("of"), 9).cast(EXACT))
    means = (
        sent.select("sender_user_id", "step", "amount", F.sum("amount").over(so_far).cast(AMOUNT_TYPE).alias("total"), F.sum("n").over(so_far).alias("of"))
        .withColumn("mean", mean).withColumn("before", F.lag("mean").over(in_order))
    )
    zero = F.lit(0).cast(EXACT)
    paid = means.groupBy("step").agg(
        F.sum("amount").alias("volume"), F.sum(F.coalesce("mean", zero) - F.coalesce("before", zero)).alias("means"),
        F.sum(F.col("mean").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("senders"))
    active = active_since(events, users, "known").groupBy("step").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row a step.
    every = steps.join(paid, "step", "full_outer").join(active, "step", "full_outer")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    sums = every.select("step", total("volume").alias("volume"), total("means").alias("means"), total("senders").alias("senders"), total("active").alias("active"))
    return sums.join(steps, "step").select(
        "step", F.when(F.col("senders") > 0, F.col("volume")).cast(AMOUNT_TYPE).alias("total_volume_transacted"),
        F.when(F.col("senders") > 0, F.round(F.col("means") / F.col("senders"), 9)).cast(AMOUNT_TYPE).alias("avg_transaction_size_per_user"),
        F.col("active").cast("long").alias("active_users"))


def restatements(txns: DataFrame, events: DataFrame, users: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each day's reported figures changed while rows came in.

    ``txns`` and ``events`` have ``ingested_ts``; ``users`` are Silver users. One row
    per UTC day and ingestion date ``as_of`` at whose end the day's clean succeeded volume or active users differ from
    the date before: day, as_of, succeeded_volume, dau, volume_change and dau_change. The changes of a day add
    up to its figures over all rows. Of transaction versions with equal times the one ingested last counts.
    """
    arrived = utc_date("ingested_ts")
    always = users.withColumn("known", F.lit("0001-01-01").cast("date"))
    good = silver_spans(txns.withColumn("came", arrived), always, "came", "ingested_ts", cfg).filter(F.col("status") == cfg.success_status)
    paid = changes(good.withColumn("day", utc_date("created_ts")), "day", volume_change=F.col("amount").cast(EXACT))
    active = active_since(events.withColumn("came", arrived), always, "came", utc_date("event_ts").alias("day"))
    active = active.groupBy("day", "step").agg(F.count(F.lit(1)).alias("dau_change"))
    changed = paid.join(active, ["day", "step"], "full_outer").select(
        "day", F.col("step").alias("as_of"), F.coalesce("volume_change", F.lit(0)).cast(AMOUNT_TYPE).alias("volume_change"),
        F.coalesce("dau_change", F.lit(0)).cast("long").alias("dau_change")).filter("volume_change <> 0 OR dau_change <> 0")
    # A day has one row per date on which it changed.
    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return changed.select(
        "day", "as_of", F.sum("volume_change").over(so_far).cast(AMOUNT_TYPE).alias("succeeded_volume"),
        F.sum("dau_change").over(so_far).alias("dau"), "volume_change", "dau_change")
