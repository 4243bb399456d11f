"""The monthly report's datasets written in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import reports
from paytrail.plans.store import VersionedStore
from paytrail.sources.tables import Bronze


def monthly_report_datasets(spark: SparkSession, bronze: Bronze, root: str,
                            cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes raw_daily_volume, raw_daily_active_users, amount_histogram and
    headline_metrics under ``root``, replacing the previous run as a whole,
    and returns (dataset, row_count)."""
    store = VersionedStore(spark, root)
    run = store.new_run()
    datasets = {
        "raw_daily_volume": reports.raw_daily_volume(bronze.transactions, cfg),
        "raw_daily_active_users": reports.raw_daily_active_users(bronze.app_events),
        "amount_histogram": reports.amount_histogram(bronze.transactions, cfg=cfg),
        "headline_metrics": reports.headline_metrics(bronze.transactions, bronze.app_events, cfg),
    }
    # Each dataset is a few hundred rows at most (days, bins, one headline row):
    # one file each.  repartition, not coalesce, so the aggregations above it
    # keep their parallelism and only the finished rows meet in one task.
    counts = {name: store.write(name, run, df.repartition(1)).count() for name, df in datasets.items()}
    store.commit(run, counts)
    return store.summary(run).withColumnRenamed("table_name", "dataset")
