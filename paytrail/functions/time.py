"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (NULL for NULL).

    Computed from epoch seconds, so the result is the same whatever the
    session time zone is.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Half-open UTC range [start, end) of a month given as YYYY-MM."""
    year, mon = (int(p) for p in month.split("-"))
    start = datetime(year, mon, 1, tzinfo=timezone.utc)
    end = datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=timezone.utc)
    return start, end


def ts_literal(value: datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(value).cast("timestamp")


def utc_week(ts: Column | str) -> Column:
    """The Monday starting the UTC calendar week of a timestamp."""
    return F.trunc(utc_date(ts), "week")
