"""Loading upload batches into stored Bronze tables exactly once.

A Bronze store is a folder holding ``bronze_users``, ``bronze_transactions``
and ``bronze_app_events`` as Parquet tables partitioned by ``load`` (one
partition per loaded file, plus the initial import), a ``quarantine`` table
of rejected lines, and a ``loaded_files`` ledger.  Every write replaces only
its own load partitions, and a file enters the ledger only after its rows and
rejects are written, so a re-run skips loaded files and a restart after a
stop rewrites, rather than duplicates, the partitions of the files it had
not finished.  Files taken back later stay where they are and are listed in
``withdrawn_files``; readers of the store leave their partitions out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import schemas
from paytrail.plans.store import try_read_parquet, write_loads
from paytrail.sources import upload_csv
from paytrail.sources.tables import Bronze, conform, read_bronze

LEDGER = "loaded_files"
QUARANTINE = "quarantine"
WITHDRAWN = "withdrawn_files"
LEDGER_COLUMNS = ["file_name", "target_table", "data_lines", "rows_loaded", "rows_rejected"]


def load_id(file_name: F.Column) -> F.Column:
    """A file's partition in stored tables."""
    return F.concat(F.lit("f"), F.substring(F.sha2(file_name, 256), 1, 24))


def withdrawn_loads(spark: SparkSession, store: str, but: str | None = None) -> list[str]:
    """The partitions of withdrawn files, one short text a file; without those of files whose name starts with ``but``."""
    files = try_read_parquet(spark, f"{store}/{WITHDRAWN}")
    if files is None:
        return []
    return sorted(r[0] for r in (files if but is None else files.filter(~F.startswith("file_name", F.lit(but)))).select("load").collect())


def stored_rows(spark: SparkSession, store: str, short: str, without: list[str]) -> DataFrame:
    """A Bronze table of the store and each row's ``load``, leaving out the partitions ``without``."""
    name, schema = schemas.BRONZE[short]
    rows = spark.read.parquet(f"{store}/{name}").filter(~F.col("load").isin(without))
    return rows.select(*schema.fieldNames(), "load")


def read_store(spark: SparkSession, store: str, with_withdrawn: str | None = None) -> Bronze:
    """The Bronze tables of a store, with the Bronze schemas. Withdrawn files are left out, but for
    those whose name starts with ``with_withdrawn``."""
    without = withdrawn_loads(spark, store, with_withdrawn)
    return Bronze(*(
        conform(stored_rows(spark, store, short, without), schemas.BRONZE[short][1]) for short in ("users", "transactions", "app_events")))


def withdraw_files(spark: SparkSession, store: str, prefix: str) -> None:
    """Takes loaded files whose name starts with ``prefix`` out of the Bronze tables. Their rows stay in
    their partitions as a record (``read_withdrawn``), and the ledger keeps them from being loaded again."""
    files = spark.read.parquet(f"{store}/{LEDGER}").filter(F.startswith("file_name", F.lit(prefix)) & ~F.startswith("load", F.lit("initial")))
    new = files.filter(~F.col("load").isin(withdrawn_loads(spark, store))).select("file_name", "target_table", "load")
    if not new.isEmpty():
        write_loads(new, f"{store}/{WITHDRAWN}")


def read_withdrawn(spark: SparkSession, store: str, short: str) -> DataFrame:
    """The rows that withdrawn files had brought to a Bronze table, with file_name."""
    files = try_read_parquet(spark, f"{store}/{WITHDRAWN}")
    rows = stored_rows(spark, store, short, [])
    if files is None:
        return rows.limit(0).withColumnRenamed("load", "file_name")
    return rows.join(F.broadcast(files.select("load", "file_name")), "load").drop("load")


def fingerprint(df: DataFrame) -> str:
    """The number of rows and the sum of their hashes."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row.n}:{row.h}"


def import_bronze(spark: SparkSession, store: str, source_dir: str) -> list[str]:
    """Brings the store's copy of the Bronze tables under ``source_dir`` up to
    date and returns the names of the tables that had changed."""
    ledger = try_read_parquet(spark, f"{store}/{LEDGER}")
    known = set() if ledger is None else {r[0] for r in ledger.filter("load like 'initial%'").select("file_name").collect()}
    changed = []
    for short, df in zip(("users", "transactions", "app_events"), read_bronze(spark, source_dir)):
        table = schemas.BRONZE[short][0]
        name = f"{source_dir}/{table}#{fingerprint(df)}"
        if name in known:
            continue
        changed.append(table)
        # Written as its partition, which an empty table empties too.
        df.write.mode("overwrite").parquet(f"{store}/{table}/load=initial")
        write_loads(spark.createDataFrame([(name, table)], "file_name string, target_table string").select(
            "file_name", "target_table",
            *[F.lit(None).cast("long").alias(c) for c in ("data_lines", "rows_loaded", "rows_rejected")],
            F.lit(f"initial-{short}").alias("load"),
        ), f"{store}/{LEDGER}")
    return changed


def append_upload_to_bronze(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Loads every not-yet-loaded upload file into the store's Bronze tables.

    Accepted rows go to their Bronze table, then rejected lines of all kinds
    to the quarantine, then the files' figures to the ledger, which is what
    marks them loaded.  Returns one row per upload file of a known kind:
    file_name, target_table, data_lines, rows_loaded and rows_rejected, as
    recorded when the file was loaded (also on re-runs, which load nothing).
    """
    ledger = try_read_parquet(spark, f"{store}/{LEDGER}")
    pending = lines
    if ledger is not None:
        pending = lines.join(F.broadcast(ledger.select("file_name")), "file_name", "left_anti")
    # The kinds with pending files: at most three short strings.
    kind_of = F.lit(None).cast("string")
    for kind in upload_csv.KINDS:
        kind_of = F.when(F.col("file_name").endswith(kind.suffix), F.lit(kind.suffix)).otherwise(kind_of)
    waiting = {r[0] for r in pending.select(kind_of.alias("k")).filter(F.col("k").isNotNull()).distinct().collect()}
    parsed_kinds = []
    for kind in upload_csv.KINDS:
        if kind.suffix not in waiting:
            continue
        # Kept in memory for the writes below; a lost block is simply parsed
        # again from the same lines.
        parsed = upload_csv.parse_upload(pending, kind).persist()
        parsed_kinds.append((kind, parsed))
        accepted = upload_csv.accepted_rows(parsed, kind)
        write_loads(
            accepted.select(*kind.schema.fieldNames(), load_id(F.col("file_name")).alias("load")),
            f"{store}/{kind.table}",
        )
    if parsed_kinds:
        rejected = [upload_csv.rejected_lines(p) for _, p in parsed_kinds]
        stats = [upload_csv.file_stats(pending, p, k) for k, p in parsed_kinds]
        write_loads(_union(rejected).withColumn("load", load_id(F.col("file_name"))), f"{store}/{QUARANTINE}")
        write_loads(_union(stats).withColumn("load", load_id(F.col("file_name"))), f"{store}/{LEDGER}")
        for _, p in parsed_kinds:
            p.unpersist()
    ledger = try_read_parquet(spark, f"{store}/{LEDGER}")
    if ledger is None:  # no file of a known kind has come yet
        return spark.createDataFrame([], "file_name string, target_table string, data_lines long, rows_loaded long, rows_rejected long")
    batch = lines.select("file_name").distinct()
    return ledger.join(batch, "file_name").select(*LEDGER_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{QUARANTINE}").select("file_name", "line_no", "line", "reason")
