"""Stored tables in a shared folder, written so that readers never see a
half-written result and a stopped run can simply be run again.

Three layouts are used:

* **Versioned sets** (``VersionedStore``): every run writes each table to a
  new folder ``<root>/<table>/v=<run>`` and, only when all tables are
  written, one commit record ``<root>/_commits/v=<run>``.  Readers resolve
  the newest committed run, so they see either the old set or the new set,
  never a mix; a run that stops part-way leaves an uncommitted folder that
  is never read.
* **Bucketed sets** (``BucketedStore``): tables dealt into buckets by the hash
  of a key.  A run writes only the buckets that it changes, and its commit
  record names the newest folder of every bucket.
* **Load partitions** (``write_loads``): appends are written as partitions
  ``load=<id>`` with dynamic partition overwrite, so writing the same load
  again replaces it instead of duplicating it.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def short_key(text: str) -> str:
    """A stable folder-safe key for a name or path."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def try_read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def try_read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).json(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


COMMIT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
     T.StructField("v", T.StringType())]
)

#: Where a row of a bucketed table is stored.
PLACE = [T.StructField("v", T.StringType()), T.StructField("bucket", T.IntegerType())]


class VersionedStore:
    """A set of tables that is replaced as a whole by each committed run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        return f"r{time.time_ns():020d}"

    def table_path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/v={run}"

    def write(self, table: str, run: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as ``table`` of ``run`` and returns the stored table."""
        path = self.table_path(table, run)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, run: str, counts: dict[str, int]) -> None:
        rows = [(name, int(n)) for name, n in counts.items()]
        (self.spark.createDataFrame(rows, "table_name string, row_count long")
         .coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/v={run}"))

    def commits(self) -> DataFrame | None:
        return try_read_json(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA)

    def current_run(self) -> str | None:
        commits = self.commits()
        if commits is None:
            return None
        row = commits.agg(F.max("v")).first()
        return row[0] if row else None

    def read(self, table: str, run: str | None = None) -> DataFrame:
        run = run or self.current_run()
        if run is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(self.table_path(table, run))

    def summary(self, run: str | None = None) -> DataFrame:
        run = run or self.current_run()
        return self.commits().filter(F.col("v") == F.lit(run)).select("table_name", "row_count")


class BucketedStore:
    """Tables that share a key and are dealt into buckets by its hash, so that a small change rewrites few of them.

    ``columns`` gives each table's schema. The number of buckets is fixed when the store is first
    written; take so many that a bucket of the largest table is a file of 100 MB to 1 GB.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, columns: dict[str, T.StructType], buckets: int = 32):
        self.spark, self.root, self.key, self.columns = spark, root.rstrip("/"), key, columns
        self.records = VersionedStore(spark, f"{self.root}/buckets")
        self.run = self.records.current_run()
        # One short row a bucket: the run that wrote it last.
        self.newest = {r.bucket: r.run for r in self.records.read("newest", self.run).collect()} if self.run else {}
        self.buckets = len(self.newest) or buckets

    def bucket_of(self, key: str | None = None) -> F.Column:
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that rows with the store's key belong to."""
        return {r[0] for r in rows.select(self.bucket_of()).distinct().collect()}

    def _read(self, table: str, chosen: dict[int, str]) -> DataFrame:
        schema = self.columns[table]
        folders = [f"{run}/{bucket}" for bucket, run in chosen.items()]
        rows = try_read_parquet(self.spark, f"{self.root}/{table}", T.StructType(schema.fields + PLACE)) if folders else None
        if rows is None:
            return self.spark.createDataFrame([], schema)
        # Both are partition columns, so only the chosen folders are read.
        return rows.filter(F.concat_ws("/", "v", "bucket").isin(folders)).select(*schema.fieldNames())

    def read(self, table: str, buckets: set[int] | None = None) -> DataFrame:
        """A table as last committed, or some of its buckets."""
        return self._read(table, {b: run for b, run in self.newest.items() if buckets is None or b in buckets})

    def write(self, table: str, run: str, rows: DataFrame, buckets: set[int]) -> DataFrame:
        """Writes all rows of ``buckets`` as a part of ``run`` and returns them as stored."""
        dealt = rows.select(*self.columns[table].fieldNames(), self.bucket_of().alias("bucket"))
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{table}/v={run}")
        return self._read(table, dict.fromkeys(buckets, run))

    def commit(self, run: str, buckets: set[int]) -> None:
        """Makes ``buckets`` as written in ``run`` the current ones; the others stay."""
        newest = {b: self.newest.get(b, run) for b in range(self.buckets)} | dict.fromkeys(buckets, run)
        self.records.write("newest", run, self.spark.createDataFrame(list(newest.items()), "bucket int, run string").coalesce(1))
        self.records.commit(run, {"newest": len(newest)})
        self.run, self.newest = run, newest


def write_loads(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` partitioned by its ``load`` column, replacing only the
    loads present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").format(fmt).save(path))
