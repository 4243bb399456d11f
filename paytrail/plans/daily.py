"""Daily upload batches worked through in order, with the metrics after each.

All waiting files are loaded in one go, since Bronze keeps which file each row came
with. The metrics after every batch then come from one pass over Bronze in which later
batches take back the versions that they replace (``operators.history``), not from one refresh a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import clean, history, metrics
from paytrail.plans import ingest, medallion
from paytrail.plans.store import VersionedStore, short_key
from paytrail.schemas import AMOUNT_TYPE

COLUMNS = ["batch", "rows_loaded", "rows_rejected", "total_volume_transacted", "avg_transaction_size_per_user", "active_users"]


def batch_of(file_name: str) -> F.Column:
    """The folder of an upload file, without its last slash."""
    return F.regexp_extract(file_name, r"^(.*)/", 1)


def number_batches(lines: DataFrame) -> DataFrame:
    """(batch, step): all batches of upload lines, numbered from 1 in byte order. One short row a folder."""
    return lines.select(batch_of("file_name").alias("batch")).distinct().withColumn("step", F.row_number().over(Window.orderBy("batch")))


def with_step(rows: DataFrame, came: DataFrame) -> DataFrame:
    """Adds ``known`` to stored rows: the step at which their file came (``came``: load, step), or 0 for those imported first.

    One short row a file goes to every task; dealt by ``load``, all rows imported first would meet in one.
    """
    return rows.join(F.broadcast(came), "load", "left").withColumn("known", F.coalesce("step", F.lit(0))).drop("load", "step")


def ingest_daily_uploads(spark: SparkSession, source_dir: str, lines: DataFrame, root: str,
                         cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loads new batches into the Bronze store under ``root`` and rebuilds Silver and Gold from it.

    The store starts as a copy of the Bronze tables under ``source_dir``. One row per batch: batch,
    rows_loaded, rows_rejected, and the two payment metrics and active users over Bronze up to that batch.

    Files enter Bronze once; Silver, Gold and the report are committed afterwards with the set of files they
    cover. A run after a stop takes up what is missing, and one with nothing new returns the report as it is.
    """
    ingest.import_bronze(spark, f"{root}/bronze", source_dir)
    files = ingest.append_upload_to_bronze(spark, f"{root}/bronze", lines)
    return refresh_from_bronze(spark, lines, files, root, cfg)


def refresh_from_bronze(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Brings Silver, Gold and the report of ``ingest_daily_uploads`` up to date with the Bronze store
    under ``root``, if it has changed. ``files`` are the ledger's figures of the files in ``lines``."""
    store = f"{root}/bronze"
    ledger, withdrawn = spark.read.parquet(f"{store}/{ingest.LEDGER}"), ingest.withdrawn_loads(spark, store)
    covered = ledger.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h")).first()
    covered = ":".join([str(covered.n), str(covered.h), *([short_key(" ".join(withdrawn))] if withdrawn else [])])
    reports = VersionedStore(spark, f"{root}/reports")
    done = reports.current_run()
    if done and not reports.read("daily_batches", done).filter(F.col("covered") == covered).isEmpty():
        return reports.read("daily_batches", done).select(*COLUMNS)

    bronze = ingest.read_store(spark, store)
    medallion.medallion_refresh(spark, bronze, f"{root}/medallion", cfg)

    batches = number_batches(lines)
    came = ledger.join(batches, batch_of("file_name") == F.col("batch")).select("load", "step")

    users, txns, events = (with_step(ingest.stored_rows(spark, store, short, withdrawn), came) for short in ("users", "transactions", "app_events"))
    silver_users = clean.silver_users(users, keep=["known"])
    figures = history.metrics_by_step(txns, events, silver_users, batches.select("step"), cfg)
    loaded = files.groupBy(batch_of("file_name").alias("batch")).agg(F.sum("rows_loaded").alias("rows_loaded"), F.sum("rows_rejected").alias("rows_rejected"))
    report = batches.join(figures, "step").join(loaded, "batch", "left").fillna(0, ["rows_loaded", "rows_rejected"])
    run = reports.new_run()
    rows = reports.write("daily_batches", run, report.select(*COLUMNS, F.lit(covered).alias("covered")))
    reports.commit(run, {"daily_batches": rows.count()})
    return rows.select(*COLUMNS)


def withdraw_upload_batch(spark: SparkSession, source_dir: str, lines: DataFrame, root: str, prefix: str,
                          cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Takes batches whose folder starts with ``prefix`` back out of Bronze, Silver and Gold, as if they had never come.

    Waiting ``lines`` are loaded first, as by ``ingest_daily_uploads``. One row per UTC day whose clean succeeded volume or
    active users this corrects: day, volume_before, volume_after, dau_before and dau_after.

    Withdrawing only adds the batch's files to a list, so a stop leaves nothing half removed; the next run
    refreshes what isn't up to date, and one with nothing to do changes no table.
    """
    store = f"{root}/bronze"
    ingest.import_bronze(spark, store, source_dir)
    files = ingest.append_upload_to_bronze(spark, store, lines)
    ingest.withdraw_files(spark, store, prefix)
    refresh_from_bronze(spark, lines, files, root, cfg)

    b, silver = ingest.read_store(spark, store, with_withdrawn=prefix), VersionedStore(spark, f"{root}/medallion")
    users, run = clean.silver_users(b.users), silver.current_run()
    sides = {
        "before": metrics.daily_payments_summary(clean.silver_transactions(b.transactions, users, cfg), clean.active_events(b.app_events, users), cfg),
        "after": metrics.daily_payments_summary(silver.read("silver_transactions", run), silver.read("silver_app_events", run), cfg),
    }
    before, after = (df.select("day", F.col("succeeded_volume").alias(f"volume_{side}"), F.col("dau").alias(f"dau_{side}")) for side, df in sides.items())
    both = before.join(after, "day", "full_outer").fillna(0, ["dau_before", "dau_after"])
    zero = F.lit(0).cast(AMOUNT_TYPE)
    both = both.withColumns({c: F.coalesce(c, zero) for c in ("volume_before", "volume_after")})
    return both.filter("volume_before <> volume_after OR dau_before <> dau_after").select(
        "day", "volume_before", "volume_after", "dau_before", "dau_after")
