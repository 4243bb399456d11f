"""Forecast of daily active users from the clean daily series.

The model is a least-squares linear trend in the day number plus a mean
weekday effect of the residuals; the band is +-1.96 standard deviations of
what remains.  The fit uses only aggregates over the daily series (one row
per day, however many events it summarises): a few one-row results,
whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z95 = 1.96


def dau_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """``daily`` has columns day, dau.  Returns day, dau_forecast, dau_lower
    and dau_upper for the ``horizon`` days after the last day.

    The daily series (one row per day, however many events it summarises)
    is checkpointed first, so the fit's aggregates read it instead of
    recomputing the events pipeline each time.
    """
    daily = daily.select("day", "dau").checkpoint()
    # The fit needs a few one-row aggregates of the (checkpointed) series;
    # each is fetched as one row of numbers and used as literals, which
    # keeps the plans flat instead of nesting subqueries in every term.
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return daily.sparkSession.createDataFrame(
            [], "day date, dau_forecast double, dau_lower double, dau_upper double")
    series = daily.select(
        F.datediff("day", F.lit(first)).cast("double").alias("t"),
        F.dayofweek("day").alias("dow"),
        F.col("dau").cast("double").alias("y"),
    )
    n, st, sy, stt, sty = series.agg(
        F.count(F.lit(1)), F.sum("t"), F.sum("y"), F.sum(F.col("t") * F.col("t")), F.sum(F.col("t") * F.col("y"))
    ).first()
    denom = n * stt - st * st
    slope = (n * sty - st * sy) / denom if denom != 0 else 0.0
    intercept = (sy - slope * st) / n
    resid = series.select("t", "dow", (F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("t"))).alias("r"))
    weekday = resid.groupBy("dow").agg(F.avg("r").alias("effect")).checkpoint()
    spread = resid.join(weekday, "dow").agg(F.stddev_samp(F.col("r") - F.col("effect"))).first()[0] or 0.0
    future = (
        daily.sparkSession.range(1, horizon + 1)
        .select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
        .select("day", F.datediff("day", F.lit(first)).cast("double").alias("t"), F.dayofweek("day").alias("dow"))
        .join(weekday, "dow", "left")
    )
    point = F.lit(intercept) + F.lit(slope) * F.col("t") + F.coalesce(F.col("effect"), F.lit(0.0))
    return future.select(
        "day",
        F.greatest(point, F.lit(0.0)).alias("dau_forecast"),
        F.greatest(point - Z95 * spread, F.lit(0.0)).alias("dau_lower"),
        F.greatest(point + Z95 * spread, F.lit(0.0)).alias("dau_upper"),
    ).orderBy("day")
