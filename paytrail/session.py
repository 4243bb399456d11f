"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job needs.

    The session time zone is UTC so that timestamps print and parse as UTC.
    Adaptive execution re-plans joins from the real shuffle sizes, coalesces
    small partitions and splits skewed join partitions: a few accounts carry
    a large share of events and transfers, and the skew split must be allowed
    even when it costs an extra exchange.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    shared = conf.get("spark.checkpoint.dir", None)
    if shared and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It comes from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for one job's stored output."""
    return "/".join([checkpoint_root(spark), "paytrail", *[p.strip("/") for p in parts]])
