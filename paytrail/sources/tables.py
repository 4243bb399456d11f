"""Scans of stored tables.

Bronze tables are Parquet folders (or single Parquet files) named
``bronze_users``, ``bronze_transactions`` and ``bronze_app_events`` under one
base folder.  Reads apply the declared schema so that a stored table with a
slightly different physical type (for example a timestamp without time zone)
still comes back with the Bronze types.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas


class Bronze(NamedTuple):
    users: DataFrame
    transactions: DataFrame
    app_events: DataFrame


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of a stored table: ``name.parquet`` when it exists, else ``name``.

    Spark's own file systems are asked, so ``base`` can be in any store they reach.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return str(path)
    return f"{base.rstrip('/')}/{name}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(spark, base, name))
    return conform(df, schema) if schema is not None else df


def read_bronze(spark: SparkSession, base: str) -> Bronze:
    """The three Bronze tables stored under ``base``."""
    return Bronze(
        users=read_table(spark, base, "bronze_users", schemas.USERS),
        transactions=read_table(spark, base, "bronze_transactions", schemas.TRANSACTIONS),
        app_events=read_table(spark, base, "bronze_app_events", schemas.APP_EVENTS),
    )


UPLOAD_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_upload_lines(spark: SparkSession, base: str, name: str = "upload_lines") -> DataFrame:
    """Uploaded CSV files stored one row per line: file_name, line_no, line."""
    return read_table(spark, base, name, UPLOAD_LINES)


def create_bronze(spark: SparkSession, database: str) -> list[str]:
    """Creates (or replaces) the three empty, typed Bronze tables in a
    catalog database and returns their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in (schemas.BRONZE[t] for t in ("users", "transactions", "app_events")):
        qualified = f"`{database}`.`{name}`"
        spark.createDataFrame([], schema).write.mode("overwrite").format("parquet").saveAsTable(qualified)
        names.append(f"{database}.{name}")
    return names


def scan_layer(spark: SparkSession, name: str) -> DataFrame:
    """A named table or view of any layer from the catalog."""
    return spark.table(name)
