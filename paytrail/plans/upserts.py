"""Silver transactions kept current while new rows arrive.

The store holds two tables dealt into buckets by the hash of the transaction id: the latest version of every
id, and the Silver rows that these give. New rows only concern the buckets of their own ids, and new users those of
the transfers that name them, so all other buckets stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators import clean
from paytrail.plans import ingest
from paytrail.plans.store import BucketedStore, VersionedStore, try_read_parquet
from paytrail.sources.tables import Bronze, conform

VERSIONS, SILVER = "latest_transaction_versions", "silver_transactions"


def silver_store(spark: SparkSession, root: str) -> BucketedStore:
    return BucketedStore(spark, root, "transaction_id", {VERSIONS: schemas.TRANSACTIONS, SILVER: schemas.TRANSACTIONS})


def merge_transactions(store: BucketedStore, txns: DataFrame, users: DataFrame, new_users: DataFrame | None = None,
                       afresh: bool = False, cfg: PipelineConfig = DEFAULT_CONFIG) -> set[int]:
    """Merges ``txns`` into the store and returns the buckets that were written.

    A later time replaces the stored version of an id, a NULL time never does. ``users`` are all Silver users and
    ``new_users`` (user_id) those added since the last merge. ``afresh`` drops all that is stored. Merging
    the same rows again gives the same tables.
    """
    txns = txns.select(*schemas.TRANSACTION_COLUMNS).filter("transaction_id IS NOT NULL")
    touched = set(range(store.buckets)) if afresh or not store.run else store.buckets_of(txns)
    if new_users is not None and len(touched) < store.buckets:
        parties = store.read(VERSIONS).select("transaction_id", F.explode(F.array(*clean.PARTIES)).alias("user_id"))
        touched |= store.buckets_of(parties.join(new_users, "user_id", "left_semi"))
    if not touched:
        return touched
    run = store.records.new_run()
    known = txns if afresh else store.read(VERSIONS, touched).unionByName(txns)
    versions = store.write(VERSIONS, run, clean.latest_transaction_versions(known), touched)
    store.write(SILVER, run, clean.silver_transactions(versions, users, cfg), touched)
    store.commit(run, touched)
    return touched


def upsert_silver_transactions(spark: SparkSession, bronze: Bronze, lines: DataFrame, root: str,
                               cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merges upload files into the stored Silver transactions under ``root``.

    Accepted rows of every file enter a store of uploads once, by file name, and are then merged. The result equals
    ``silver_transactions`` over the Bronze tables and all uploads so far: an id whose latest version breaks a rule
    disappears. Files that are merged already change nothing. When the Bronze tables themselves have
    changed, everything is merged afresh.
    """
    uploads = f"{root}/uploads"
    ingest.append_upload_to_bronze(spark, uploads, lines)
    store, merged = silver_store(spark, f"{root}/silver"), VersionedStore(spark, f"{root}/merged")
    users, txns = bronze.users.select(*schemas.USER_COLUMNS), bronze.transactions.select(*schemas.TRANSACTION_COLUMNS)
    source = f"{ingest.fingerprint(users)}/{ingest.fingerprint(txns)}"

    # Which files, of which state of Bronze, are merged: one short row a file.
    ledger = try_read_parquet(spark, f"{uploads}/{ingest.LEDGER}")
    files = spark.createDataFrame([], "load string") if ledger is None else ledger.select("load")
    files = files.withColumn("source", F.lit(source)).unionByName(spark.createDataFrame([("initial", source)], "load string, source string"))
    last = merged.current_run()
    new = files.join(merged.read("files", last), ["load", "source"], "left_anti") if last else files
    if new.isEmpty():
        return store.read(SILVER)
    afresh = not new.filter("load = 'initial'").isEmpty()

    def uploaded(short: str, only_new: bool) -> DataFrame:
        name, schema = schemas.BRONZE[short]
        rows = try_read_parquet(spark, f"{uploads}/{name}")
        if rows is None:
            return spark.createDataFrame([], schema)
        return conform(rows.join(F.broadcast(new.select("load")), "load", "left_semi") if only_new else rows, schema)

    all_users = clean.silver_users(users.unionByName(uploaded("users", False)))
    came = uploaded("transactions", not afresh)
    merge_transactions(store, txns.unionByName(came) if afresh else came, all_users,
                       uploaded("users", True).select("user_id"), afresh, cfg)
    run = merged.new_run()
    merged.commit(run, {"files": merged.write("files", run, files).count()})
    return store.read(SILVER)
