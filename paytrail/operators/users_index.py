"""Per-user summaries used by the referential and temporal rules.

A summary has one row per user id, so joining a fact table to it never
repeats fact rows; only the cleaning operators themselves join the full
user rows, where repetition is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def user_row_counts(users: DataFrame, prefix: str = "") -> DataFrame:
    """user_id -> number of rows with that id (NULL ids excluded)."""
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias(f"{prefix}id"))
        .agg(F.count(F.lit(1)).alias(f"{prefix}rows"))
    )


def first_signups(users: DataFrame, prefix: str = "") -> DataFrame:
    """user_id -> earliest signup time over the user's rows."""
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias(f"{prefix}id"))
        .agg(F.min("signup_ts").alias(f"{prefix}first_signup"))
    )


def same_id(fact_key: str, summary_key: str) -> Column:
    """Join condition of a fact table with a summary per id that lets adaptive
    execution split the fact rows of a hot id.

    Spark splits only joins whose sides both come straight from a shuffle. A
    summary is already laid out by its id and would be joined in place; the second
    key, which follows from the first, has it shuffled once more, a row per id.
    """
    return (F.col(fact_key) == F.col(summary_key)) & (F.length(fact_key) == F.length(summary_key))
