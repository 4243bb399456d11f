"""A complete faulty test data set, generated and written in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import faults, synth
from paytrail.plans.store import VersionedStore
from paytrail.sources import export_csv


def build_faulty_bronze(spark: SparkSession, user_keys: DataFrame, txn_keys: DataFrame, event_keys: DataFrame,
                        root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the faulty set under ``root`` as Parquet tables (a committed
    version) and as CSV folders, and returns (table_name, row_count).

    The users are written first and read back, so transactions and events
    draw from the stored users rather than regenerating them.
    """
    store = VersionedStore(spark, root)
    run = store.new_run()
    users = store.write("bronze_users", run, synth.synth_users(user_keys, cfg.month, cfg.seed))
    txns = synth.synth_transactions(txn_keys, users, cfg.month, cfg.seed)
    txns = faults.inject_invalid_amounts(txns, cfg.seed, cfg.rate_invalid_amount)
    txns = faults.inject_orphan_receivers(txns, users, cfg.seed, cfg.rate_orphan_receiver)
    txns = faults.inject_time_shift(txns, cfg.seed, cfg.rate_time_shift)
    txns = store.write("bronze_transactions", run, faults.repair_before_signup(txns, users, cfg.seed))
    events = synth.synth_app_events(event_keys, users, cfg.month, cfg.seed)
    events = store.write("bronze_app_events", run, faults.inject_unknown_users(events, users, cfg.seed,
                                                                               cfg.rate_unknown_user))
    stored = {"bronze_users": users, "bronze_transactions": txns, "bronze_app_events": events}
    for name, df in stored.items():
        export_csv.write_csv(df, f"{root}/csv/{run}/{name}")
    store.commit(run, {name: df.count() for name, df in stored.items()})
    return store.summary(run)
