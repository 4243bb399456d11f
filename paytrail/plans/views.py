"""Silver and Gold published as SQL views over the Bronze tables.

The views are defined by SQL text, which Spark analyses again whenever a
view is read, and the Bronze views read their Parquet folders by path; so a
view always reflects Bronze as it is at read time, with no refresh job.
The statements state the same rules as the DataFrame operators in
``paytrail.operators.clean`` and ``paytrail.operators.metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators.clean import EVENT_REQUIRED, PARTIES, TXN_REQUIRED, USER_REQUIRED
from paytrail.schemas import EVENT_COLUMNS, TRANSACTION_COLUMNS, USER_COLUMNS
from paytrail.sources.tables import table_path


def _bronze_view(name: str, path: str) -> str:
    return f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`"


def _mean(column: str) -> str:
    """The exact mean of amounts, with their nine decimals."""
    return f"CAST(ROUND(SUM({column}) / COUNT({column}), 9) AS DECIMAL(38,9))"


def _present(columns: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


def _signed_up(key: str, users: str) -> str:
    """A join that keeps facts whose ``key`` is a user signed up by then, once per row of that user."""
    return f"JOIN (SELECT user_id AS {key}_id, signup_ts AS {key}_since FROM {users}) ON {key}_id = {key} AND {key}_since <= created_ts"


def view_statements(cfg: PipelineConfig = DEFAULT_CONFIG, database: str = "") -> dict[str, str]:
    """The six view definitions, in dependency order. Columns, required fields
    and parties are those of the cleaning operators. ``database`` goes before
    each table's name, with its dot."""
    ok = cfg.success_status.replace("'", "''")
    version = ", ".join(c for c in TRANSACTION_COLUMNS if c != "transaction_id")
    return {
        "silver_users": f"""
            SELECT {", ".join("COALESCE(is_deleted, FALSE) AS is_deleted" if c == "is_deleted" else c for c in USER_COLUMNS)}
            FROM {database}bronze_users
            WHERE {_present(USER_REQUIRED)}""",
        "silver_transactions": f"""
            SELECT {", ".join(TRANSACTION_COLUMNS)}
            FROM (SELECT transaction_id, latest.*
                  FROM (SELECT transaction_id, max(struct({version})) AS latest
                        FROM {database}bronze_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id))
            {" ".join(_signed_up(key, f"{database}silver_users") for key in PARTIES)}
            WHERE {_present(TXN_REQUIRED)} AND amount > {cfg.amount_lo} AND amount <= {cfg.amount_hi}""",
        "silver_app_events": f"""
            SELECT {", ".join(EVENT_COLUMNS)}
            FROM {database}bronze_app_events
            JOIN (SELECT user_id AS owner, signup_ts AS since, IF(is_deleted, deleted_ts, NULL) AS until FROM {database}silver_users)
              ON owner = user_id AND event_ts >= since AND COALESCE(event_ts <= until, TRUE)
            WHERE {_present(EVENT_REQUIRED)}""",
        "gold_total_volume_transacted": f"""
            SELECT CAST(SUM(amount) AS DECIMAL(38,9)) AS total_volume_transacted
            FROM {database}silver_transactions WHERE status = '{ok}'""",
        "gold_daily_active_users": f"""
            SELECT date_from_unix_date(CAST(floor(unix_seconds(event_ts) / 86400) AS INT)) AS day,
                   COUNT(DISTINCT user_id) AS dau
            FROM {database}silver_app_events GROUP BY 1""",
        "gold_avg_transaction_size_per_user": f"""
            SELECT {_mean("sent")} AS avg_transaction_size_per_user
            FROM (SELECT {_mean("amount")} AS sent FROM {database}silver_transactions WHERE status = '{ok}' GROUP BY sender_user_id)""",
    }


def publish_silver_gold_views(spark: SparkSession, bronze_dir: str,
                              cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registers (or replaces) the Bronze, Silver and Gold views and returns
    (view_name, row_count) of the six Silver and Gold views."""
    for name in ["bronze_users", "bronze_transactions", "bronze_app_events"]:
        spark.sql(_bronze_view(name, table_path(spark, bronze_dir, name)))
    statements = view_statements(cfg)
    for name, body in statements.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    parts = [
        spark.range(1).select(
            F.lit(name).alias("view_name"),
            spark.table(name).agg(F.count(F.lit(1))).scalar().cast("long").alias("row_count"),
        )
        for name in statements
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
