"""Session settings and intermediate tables of the document operators."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.session import prepare_session, workspace


def prepare(spark: SparkSession) -> SparkSession:
    """The library's settings, and Arrow batches small enough for long texts."""
    prepare_session(spark)
    # Joins with a small filtered table drop other rows by a Bloom filter before they are shuffled.
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold", "64MB")
    # Each step is stored, so its shuffle files can go when it is done instead of filling the executors' disks.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    # Python workers import this package; a source checkout may be on the driver's path alone.
    root, env = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(":"):
        env["PYTHONPATH"] = ":".join(filter(None, [root, env.get("PYTHONPATH", "")]))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder that all executors see."""
    return workspace(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def whole_rows(docs: DataFrame, **more: Column) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, and further columns beside it,
    which can't clash with the row's own whatever these are called."""
    return docs.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in more.items()))


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: what follows starts
    from the files, whatever executors are lost meanwhile. Each value of the columns ``folders`` has a folder of its own."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
