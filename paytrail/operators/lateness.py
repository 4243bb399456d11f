"""How late rows come in a feed, to set the allowed lateness of streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = (1, 6, 12, 24, 48, 72, 96)
HOUR = 3_600_000_000
#: Length of the stretches of ingestion time that are ordered separately, in microseconds.
STRETCH = 60_000_000


def row_lags(feed: DataFrame, time: str) -> DataFrame:
    """(lag, n): how many rows of ``feed`` lag that many microseconds behind the latest
    ``time`` taken in before them; 0 where nothing came before. Rows without a time are left out.

    The latest time so far is a running maximum over the whole feed. It is taken within each minute of
    ingestion and carried over from one minute to the next, so no task orders more than a minute's rows.
    """
    came, at = F.unix_micros("ingested_ts"), F.unix_micros(F.col(time))
    rows = feed.filter(F.col(time).isNotNull()).groupBy(came.alias("came"), at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("stretch", F.floor(F.col("came") / STRETCH))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    carried = rows.groupBy("stretch").agg(F.max("at").alias("latest")).select("stretch", F.max("latest").over(earlier).alias("carried"))
    before = Window.partitionBy("stretch").orderBy("came").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("at").over(before), F.col("carried"))
    return rows.join(carried, "stretch").select(F.coalesce(latest - F.col("at"), F.lit(0)).alias("lag"), "n")


def lateness_tradeoff(feed: DataFrame, time: str, table_name: str, hours: Sequence[int] = HOURS) -> DataFrame:
    """Per allowed lateness: how many rows of the feed would come too late, and their share."""
    late = [F.struct(F.lit(h).cast("int").alias("lateness_hours"),
                     F.coalesce(F.sum(F.when(F.col("lag") > h * HOUR, F.col("n"))), F.lit(0)).alias("late_rows")) for h in hours]
    sums = row_lags(feed, time).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.array(*late).alias("late"))
    return sums.select("total_rows", F.inline("late")).select(
        F.lit(table_name).alias("table_name"), "lateness_hours", "total_rows", "late_rows",
        F.when(F.col("total_rows") > 0, F.col("late_rows") / F.col("total_rows")).alias("late_share"))
