"""Streaming jobs over Bronze tables read as file streams.

Every job keeps its progress in a checkpoint folder and writes through a sink
that is safe to replay, so a stop and restart reflects every input row
exactly once:

* row sinks use Spark's Parquet file sink, whose commit log ignores files of
  unfinished batches;
* aggregate sinks use ``foreachBatch`` and write each batch under its own
  ``batch=<id>`` partition with overwrite, so a replayed batch replaces its
  own output; readers combine the partitions.

Daily distinct counts deduplicate (day, user) pairs in streaming state with
a watermark on the day, so the state of old days is dropped once the stream
has moved past the allowed lateness; rows later than that may be left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paytrail import schemas
from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators import clean, reports
from paytrail.operators.profile import INVALID_AMOUNT_LABEL, UNKNOWN_EVENT_USER_LABEL, UNKNOWN_PARTY_LABEL
from paytrail.operators.users_index import user_row_counts
from paytrail.plans import upserts
from paytrail.plans.store import try_read_parquet
from paytrail.sources.tables import conform, table_path


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """Path for a file stream over a stored table: its folder, which may be called
    ``name.parquet``, or for a table stored as a single file of that name a glob matching
    exactly that file (file streams list folders or globs, not single files)."""
    path = table_path(spark, base, name)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.exists(stored) and files.getFileStatus(stored).isFile() else path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream over a stored table that comes back with the declared types, as from ``read_table``.

    Files are read with the types they were stored with, which may differ: times as text, for example.
    """
    path = stream_path(spark, base, name)
    table = try_read_parquet(spark, path)
    types = {f.name: f.dataType for f in table.schema} if table is not None else {}
    stored = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema])
    return conform(read_stream(spark, path, stored), schema)


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Starts a query; with ``available_now`` it handles what is there and ends."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _day_start(ts: Column) -> Column:
    """Start of the UTC day as a timestamp (watermarks need a timestamp)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 86400) * 86400)


def _day_lateness(lateness: str) -> str:
    """The watermark's delay on day starts: a day's start is up to a day older than its rows."""
    return f"{lateness} 24 hours"


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


# ---------------------------------------------------------------- rows

def stream_silver_app_events(spark: SparkSession, events: DataFrame, silver_users_df: DataFrame,
                             root: str, available_now: bool = True) -> DataFrame:
    """Cleans streamed events against static Silver users into a Parquet
    sink under ``root``; returns the sink's rows."""
    clean_events = clean.silver_app_events(events, silver_users_df)
    writer = clean_events.writeStream.format("parquet").option("path", f"{root}/sink").outputMode("append")
    run_stream(writer, f"{root}/checkpoint", available_now)
    return spark.read.schema(schemas.APP_EVENTS).parquet(f"{root}/sink")


# ---------------------------------------------------------------- distinct users per day

def _distinct_pairs(pairs: DataFrame, lateness: str) -> DataFrame:
    return pairs.withWatermark("_day", _day_lateness(lateness)).dropDuplicates(["_day", "user_id"])


def _stream_dau(spark: SparkSession, pairs: DataFrame, root: str, lateness: str,
                available_now: bool) -> DataFrame:
    new_pairs = _distinct_pairs(pairs, lateness)
    increments = f"{root}/increments"

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_date("_day").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
        counts.write.mode("overwrite").parquet(f"{increments}/batch={batch_id}")

    run_stream(new_pairs.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)
    return read_dau_increments(spark, increments)


def read_dau_increments(spark: SparkSession, increments: str) -> DataFrame:
    df = try_read_parquet(spark, increments)
    if df is None:
        return spark.createDataFrame([], "day date, dau bigint")
    return df.groupBy("day").agg(F.sum("new_users").cast("long").alias("dau"))


def stream_daily_active_users(spark: SparkSession, events: DataFrame, silver_users_df: DataFrame, root: str,
                              lateness: str = "3 days", available_now: bool = True) -> DataFrame:
    """Daily active users over streamed events cleaned against static users."""
    valid = clean.keep_valid(events, clean.EVENT_REQUIRED)
    lived = clean.within_lifetime(valid, silver_users_df, "user_id", "event_ts", "left_semi")
    pairs = lived.select(_day_start(F.col("event_ts")).alias("_day"), "user_id")
    return _stream_dau(spark, pairs, root, lateness, available_now)


def stream_raw_daily_active_users(spark: SparkSession, events: DataFrame, root: str,
                                  lateness: str = "3 days", available_now: bool = True) -> DataFrame:
    """Daily distinct users over streamed raw events, unknown users included."""
    pairs = events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        _day_start(F.col("event_ts")).alias("_day"), "user_id"
    )
    return _stream_dau(spark, pairs, root, lateness, available_now)


# ---------------------------------------------------------------- volume per day

def stream_raw_daily_volume(spark: SparkSession, txns: DataFrame, root: str, lateness: str = "4 days",
                            available_now: bool = True, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily succeeded volume of lightly cleaned streamed transactions.

    A streaming aggregation in update mode; each batch writes the days it
    changed with their running totals, and the newest value of each day wins.
    """
    rows = reports.cleanish_transactions(txns, cfg).filter(F.col("created_ts").isNotNull())
    sums = (
        rows.select(_day_start(F.col("created_ts")).alias("_day"), "amount")
        .withWatermark("_day", _day_lateness(lateness))
        .groupBy("_day").agg(F.sum("amount").alias("volume"))
    )
    updates = f"{root}/updates"
    writer = sums.writeStream.outputMode("update").foreachBatch(_batch_writer(updates))
    run_stream(writer, f"{root}/checkpoint", available_now)
    return read_latest_updates(spark, updates)


def read_latest_updates(spark: SparkSession, updates: str) -> DataFrame:
    df = try_read_parquet(spark, updates)
    if df is None:
        return spark.createDataFrame([], "day date, volume decimal(38,9)")
    latest = df.groupBy("_day").agg(F.max_by("volume", "batch").alias("volume"))
    return latest.select(utc_date("_day").alias("day"), F.col("volume").cast(schemas.AMOUNT_TYPE).alias("volume"))


# ---------------------------------------------------------------- anomaly counts

ANOMALY_LABELS = [
    ("app_events", UNKNOWN_EVENT_USER_LABEL), ("app_events", "total_rows"),
    ("transactions", INVALID_AMOUNT_LABEL), ("transactions", UNKNOWN_PARTY_LABEL),
    ("transactions", "total_rows"), ("users", "total_rows"),
]


def _contributions(table: str, pairs: list[tuple[str, Column]]) -> Column:
    args = []
    for label, value in pairs:
        args += [F.lit(table), F.lit(label), value.cast("long")]
    return F.stack(F.lit(len(pairs)), *args).alias("table_name", "anomaly_type", "n")


def stream_anomaly_counts(spark: SparkSession, txns: DataFrame, events: DataFrame, users: DataFrame, root: str,
                          available_now: bool = True, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running anomaly counts over streamed transactions and events, checked
    against static Bronze users, with the counting rules of
    ``anomaly_report``.  Each row contributes its counts, a streaming
    aggregation keeps the totals, and every batch writes the whole (six-row)
    table."""
    per_user = user_row_counts(users)
    snd = per_user.select(F.col("id").alias("_s_id"), F.col("rows").alias("_s_rows"))
    rcv = per_user.select(F.col("id").alias("_r_id"), F.col("rows").alias("_r_rows"))
    t = (txns.join(snd, F.col("sender_user_id") == F.col("_s_id"), "left")
         .join(rcv, F.col("receiver_user_id") == F.col("_r_id"), "left"))
    unknown = F.col("_s_rows").isNull() | F.col("_r_rows").isNull()
    weight = F.coalesce("_s_rows", F.lit(1)) * F.coalesce("_r_rows", F.lit(1))
    t_rows = t.select(_contributions("transactions", [
        ("total_rows", F.lit(1)),
        (INVALID_AMOUNT_LABEL, F.when(F.coalesce(clean.invalid_amount(F.col("amount"), cfg), F.lit(False)), 1).otherwise(0)),
        (UNKNOWN_PARTY_LABEL, F.when(unknown, weight).otherwise(0)),
    ]))
    e = events.join(per_user, F.col("user_id") == F.col("id"), "left")
    e_rows = e.select(_contributions("app_events", [
        ("total_rows", F.lit(1)),
        (UNKNOWN_EVENT_USER_LABEL, F.when(F.col("user_id").isNotNull() & F.col("rows").isNull(), 1).otherwise(0)),
    ]))
    totals = t_rows.unionByName(e_rows).groupBy("table_name", "anomaly_type").agg(F.sum("n").alias("n"))
    snapshots = f"{root}/snapshots"
    writer = totals.writeStream.outputMode("complete").foreachBatch(_batch_writer(snapshots))
    run_stream(writer, f"{root}/checkpoint", available_now)
    return read_anomaly_counts(spark, snapshots, users)


def read_anomaly_counts(spark: SparkSession, snapshots: str, users: DataFrame) -> DataFrame:
    zeros = spark.createDataFrame([(t, a, 0) for t, a in ANOMALY_LABELS], "table_name string, anomaly_type string, n long")
    parts = zeros.unionByName(
        users.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("users").alias("table_name"), F.lit("total_rows").alias("anomaly_type"), F.col("n").cast("long"))
    )
    snaps = try_read_parquet(spark, snapshots)
    if snaps is not None:
        last = snaps.agg(F.max("batch")).scalar()
        parts = parts.unionByName(
            snaps.filter(F.col("batch") == last).select("table_name", "anomaly_type", F.col("n").cast("long"))
        )
    return parts.groupBy("table_name", "anomaly_type").agg(F.sum("n").cast("long").alias("bad_rows")).orderBy(
        "table_name", "anomaly_type"
    )


# ---------------------------------------------------------------- upsert

def stream_upsert_silver_transactions(spark: SparkSession, txns: DataFrame, silver_users_df: DataFrame, root: str,
                                      available_now: bool = True, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps stored Silver transactions current as transaction rows stream in.

    Each batch is merged into the buckets of its ids (``plans.upserts``) and
    committed under a new name. Merging is idempotent, so a replayed batch
    changes nothing.
    """
    run_stream(
        txns.writeStream.foreachBatch(lambda batch, _: upserts.merge_transactions(upserts.silver_store(spark, root), batch, silver_users_df, cfg=cfg)),
        f"{root}/checkpoint", available_now)
    return upserts.silver_store(spark, root).read(upserts.SILVER)
