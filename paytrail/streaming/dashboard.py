"""A live payments dashboard over streams of transfers and app events.

No row is dropped for lateness. Each batch stores what it changes per day, and the
dashboard is the sum of these changes:

* Streaming state keeps the latest version of every transfer. When a later version comes, the earlier
  one is handed on with a minus sign, so that its amount is taken back on the day where it was counted.
* Users that were active on a day are stored by day. A batch counts those that no earlier batch has.
* Row counts just add up.

A batch that is run again overwrites its own changes. Joins with users run on each batch's rows after the
state, where Spark splits the rows of very active accounts.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.functions.time import utc_date
from paytrail.operators import clean, metrics
from paytrail.operators.users_index import same_id
from paytrail.plans.store import VersionedStore, try_read_parquet
from paytrail.schemas import AMOUNT_TYPE, TRANSACTION_COLUMNS
from paytrail.streaming.streams import run_stream

#: A version as the state keeps it: the time in microseconds, everything else as text.
_VERSION = ["created", *(c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "created_ts"))]
_STATE = ", ".join(f"{c} {'long' if c == 'created' else 'string'}" for c in _VERSION)
_NO_TIME = -(2**63)


def _order(version: tuple) -> tuple:
    """Later versions are greater; nulls are least, and ties go on to the other columns."""
    texts = [(v is not None, Decimal(v) if c == "amount" and v is not None else v or "") for c, v in zip(_VERSION[1:], version[1:])]
    return version[0], *texts


def _replace_version(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The new latest version of a transfer with sign 1 and the one it replaces with sign -1."""
    known = tuple(state.get) if state.exists else None
    latest = known
    for rows in batches:
        for row in rows[_VERSION].itertuples(index=False, name=None):
            version = (int(row[0]), *(None if pd.isna(v) else v for v in row[1:]))
            if latest is None or _order(version) > _order(latest):
                latest = version
    if latest != known:
        state.update(latest)
        changed = [(key[0], 1, *latest)] + ([(key[0], -1, *known)] if known else [])
        yield pd.DataFrame(changed, columns=["transaction_id", "sign", *_VERSION])


def version_changes(txns: DataFrame) -> DataFrame:
    """From a stream of transfers: each version that becomes the latest of its id, and each that ceases to be, by ``sign``."""
    text = [F.col(c).cast("string").alias(c) for c in _VERSION[1:]]
    created = F.coalesce(F.unix_micros("created_ts"), F.lit(_NO_TIME)).alias("created")
    changed = txns.filter("transaction_id IS NOT NULL").select("transaction_id", created, *text).groupBy("transaction_id").applyInPandasWithState(
        _replace_version, f"transaction_id string, sign int, {_STATE}", _STATE, "append", GroupStateTimeout.NoTimeout)
    when = F.when(F.col("created") != _NO_TIME, F.timestamp_micros("created"))
    return changed.withColumn("created_ts", when).withColumn("amount", F.col("amount").cast(AMOUNT_TYPE)).select(*TRANSACTION_COLUMNS, "sign")


def volume_changes(changed: DataFrame, silver_users: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, by how much the clean succeeded volume changes."""
    good = clean.keep_valid(metrics.succeeded(changed, cfg), clean.TXN_REQUIRED, amount="amount", cfg=cfg)
    good = clean.require_parties(good, silver_users, clean.PARTIES, "created_ts")
    amount = F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))
    return good.groupBy(utc_date("created_ts").alias("day")).agg(F.sum(amount).cast(AMOUNT_TYPE).alias("volume"))


def _known(rows: DataFrame, users: DataFrame, key: str, name: str) -> DataFrame:
    """Adds boolean ``name``: some user has the id in ``key``."""
    ids = users.filter("user_id IS NOT NULL").select(F.col("user_id").alias("_id")).distinct()
    return rows.join(ids, same_id(key, "_id"), "left").withColumn(name, F.col("_id").isNotNull()).drop("_id")


def transfer_counts(txns: DataFrame, users: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: transfer_rows, and bad_transfer_rows with an invalid amount or an unknown party."""
    invalid = F.coalesce(clean.invalid_amount(F.col("amount"), cfg), F.lit(False))
    rows = txns.filter("created_ts IS NOT NULL").select(utc_date("created_ts").alias("day"), *clean.PARTIES, invalid.alias("invalid"))
    for i, key in enumerate(clean.PARTIES):
        rows = _known(rows, users, key, f"known{i}")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("transfer_rows"), F.count_if(F.expr("invalid OR NOT known0 OR NOT known1")).alias("bad_transfer_rows"))


def event_counts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per day: event_rows, and bad_event_rows whose user is unknown."""
    rows = events.filter("event_ts IS NOT NULL").groupBy(utc_date("event_ts").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return _known(rows, users, "user_id", "known").groupBy("day").agg(
        F.sum("n").alias("event_rows"), F.sum(F.when(F.col("user_id").isNotNull() & ~F.col("known"), F.col("n")).otherwise(0)).alias("bad_event_rows"))


class Dashboard:
    """The stored changes of every batch, and the dashboard made of them."""

    MEASURES = {"volume": AMOUNT_TYPE.simpleString(), "transfer_rows": "long", "bad_transfer_rows": "long",
                "event_rows": "long", "bad_event_rows": "long", "new_users": "long"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.store = VersionedStore(spark, f"{root}/dashboard")

    def add(self, source: str, batch_id: int, changes: DataFrame) -> None:
        """Stores a batch's changes per day and brings the dashboard table up to date."""
        filled = [(F.col(m) if m in changes.columns else F.lit(None)).cast(t).alias(m) for m, t in self.MEASURES.items()]
        changes.select("day", *filled).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/changes/source={source}/batch={batch_id}")
        run = self.store.new_run()
        rows = self.store.write("payments_dashboard", run, self.sum_up().coalesce(1))
        self.store.commit(run, {"payments_dashboard": rows.count()})

    def new_users(self, batch_id: int, active: DataFrame) -> DataFrame:
        """Of (day, user_id), how many a day are in no earlier batch; they are stored for later ones."""
        path = f"{self.root}/active_users"
        days = [r.day for r in active.select("day").distinct().collect()]
        earlier = try_read_parquet(self.spark, path)
        if earlier is not None:  # reads the folders of these days only
            earlier = earlier.filter((F.col("batch") < batch_id) & F.col("day").isin(days)).select("day", "user_id")
            active = active.join(earlier, ["day", "user_id"], "left_anti")
        active.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
        stored = self.spark.read.schema("user_id string, day date").parquet(f"{path}/batch={batch_id}")
        return stored.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))

    def sum_up(self) -> DataFrame:
        schema = "day date, " + ", ".join(f"{m} {t}" for m, t in self.MEASURES.items())
        total = {m: F.coalesce(F.sum(m), F.lit(0)).cast(t) for m, t in self.MEASURES.items()}
        sums = self.spark.read.schema(schema).parquet(f"{self.root}/changes").groupBy("day").agg(*(c.alias(m) for m, c in total.items()))
        rate = lambda kind: F.when(F.col(f"{kind}_rows") > 0, F.col(f"bad_{kind}_rows") / F.col(f"{kind}_rows")).alias(f"{kind}_anomaly_rate")
        return sums.select(
            "day", F.col("volume").alias("succeeded_volume"), F.col("new_users").alias("dau"), "transfer_rows", "bad_transfer_rows",
            rate("transfer"), "event_rows", "bad_event_rows", rate("event"))


def stream_payments_dashboard(spark: SparkSession, txns: DataFrame, events: DataFrame, users: DataFrame, root: str,
                              available_now: bool = True, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps the dashboard under ``root`` current and returns it, one row per UTC day.

    Columns: day, succeeded_volume and dau (clean, as in the Gold tables), and for transfers
    and events the rows that came, the bad ones among them and their share. ``users`` are Bronze users.
    """
    board = Dashboard(spark, root)
    silver_users = clean.silver_users(users)

    def on_versions(batch: DataFrame, batch_id: int) -> None:
        board.add("versions", batch_id, volume_changes(batch, silver_users, cfg))

    def on_transfers(batch: DataFrame, batch_id: int) -> None:
        board.add("transfers", batch_id, transfer_counts(batch, users, cfg))

    def on_events(batch: DataFrame, batch_id: int) -> None:
        active = clean.active_events(batch, silver_users).select(utc_date("event_ts").alias("day"), "user_id").distinct()
        board.add("events", batch_id, event_counts(batch, users).join(board.new_users(batch_id, active), "day", "left"))

    for name, stream, handle in (("versions", version_changes(txns), on_versions), ("transfers", txns, on_transfers), ("events", events, on_events)):
        run_stream(stream.writeStream.foreachBatch(handle), f"{root}/checkpoints/{name}", available_now)
    return board.sum_up()
