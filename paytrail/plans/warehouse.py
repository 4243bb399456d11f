"""A database that every session can query: typed Bronze tables, and stored
Silver and Gold views over them.

Each run writes the Bronze rows to new folders inside the database's own folder and
then points the tables at them. Readers see the old rows or the new ones, never
half a table, and a run that stops on the way changes nothing. Rows that are inserted into a
table later show in the views at once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail import schemas
from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.plans.views import view_statements
from paytrail.sources.tables import Bronze, conform, scan_layer

DATABASE = "payments"


def _point_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Has the table ``name`` read the Parquet files under ``path``, creating it if need be."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(name):
        known = spark.catalog.getTable(name)
        same = [(f.name, f.dataType) for f in scan_layer(spark, name).schema] == [(f.name, f.dataType) for f in schema]
        if known.tableType == "EXTERNAL" and same:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP {'VIEW' if known.tableType == 'VIEW' else 'TABLE'} {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def deploy_warehouse(spark: SparkSession, bronze: Bronze, database: str = DATABASE,
                     cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Creates or replaces the database's three Bronze tables and six views.

    Returns one row per object: object_name, object_type ('table' or 'view') and
    row_count, the rows it gives at the end of the run. An equal run leaves the same objects with the same rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    run = time.time_ns()
    paths = {}
    for (name, schema), df in zip((schemas.BRONZE[t] for t in ("users", "transactions", "app_events")), bronze):
        paths[name] = f"{folder}/{name}/v={run}"
        conform(df, schema).write.parquet(paths[name])
    for name, schema in schemas.BRONZE.values():
        _point_table(spark, f"`{database}`.`{name}`", schema, paths[name])
    views = view_statements(cfg, f"`{database}`.")
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {body}")
    rows = [(name, kind, scan_layer(spark, f"`{database}`.`{name}`").agg(F.count(F.lit(1))).first()[0])
            for kind, names in (("table", paths), ("view", views)) for name in names]
    return spark.createDataFrame(rows, "object_name string, object_type string, row_count long")
