"""Stored Silver and Gold tables rebuilt from Bronze in one run, and the
metrics script's re-validation of stored Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import clean, metrics
from paytrail.plans.store import VersionedStore
from paytrail.sources.tables import Bronze

SILVER = ["silver_users", "silver_transactions", "silver_app_events"]
GOLD = ["gold_total_volume_transacted", "gold_daily_active_users", "gold_avg_transaction_size_per_user"]


def medallion_refresh(spark: SparkSession, bronze: Bronze, root: str,
                      cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuilds the six stored tables under ``root`` and returns
    (table_name, row_count) of the committed run.

    Silver users are written first and read back, so the two fact tables
    join the stored users instead of recomputing them; Gold is computed from
    the stored Silver tables.  The run becomes visible only when its commit
    record is written (see ``VersionedStore``).
    """
    store = VersionedStore(spark, root)
    run = store.new_run()
    users = store.write("silver_users", run, clean.silver_users(bronze.users))
    txns = store.write("silver_transactions", run, clean.silver_transactions(bronze.transactions, users, cfg))
    events = store.write("silver_app_events", run, clean.silver_app_events(bronze.app_events, users))
    stored = {"silver_users": users, "silver_transactions": txns, "silver_app_events": events}
    stored["gold_total_volume_transacted"] = store.write(
        "gold_total_volume_transacted", run, metrics.gold_total_volume_transacted(txns, cfg))
    stored["gold_daily_active_users"] = store.write(
        "gold_daily_active_users", run, metrics.gold_daily_active_users(events))
    stored["gold_avg_transaction_size_per_user"] = store.write(
        "gold_avg_transaction_size_per_user", run, metrics.gold_avg_transaction_size_per_user(txns, cfg))
    store.commit(run, {name: df.count() for name, df in stored.items()})
    return store.summary(run)


def revalidate_silver(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Applies the cleaning rules again to the stored Silver tables.

    One row per table with the stored row count and the count after
    re-cleaning.  Users and transactions never change; events come back
    multiplied when a user id repeats in Silver users.
    """
    store = VersionedStore(spark, root)
    run = store.current_run()
    users, txns, events = (store.read(t, run) for t in SILVER)
    users2, txns2, events2 = clean.revalidate(users, txns, events, cfg)

    def counts(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        return spark.range(1).select(
            F.lit(table).alias("table_name"),
            b.scalar().cast("long").alias("rows_before"),
            a.scalar().cast("long").alias("rows_after"),
        )

    return (
        counts("users", users, users2)
        .unionByName(counts("transactions", txns, txns2))
        .unionByName(counts("app_events", events, events2))
    )
