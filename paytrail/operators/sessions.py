"""Activity sessions: each user's clean events split on inactivity gaps.

The stored ``session_id`` is new for every event, so sessions are rebuilt
from event times: events of one user, in time order, belong to the same
session until the gap to the previous event is longer than ``gap_minutes``.

A plain window over each user's events would sort all of a heavy user's
events in one task.  Instead, times are first cut into slots as wide as the
gap and aggregated per (user, slot) with a map-side combine.  Two events in
one slot are less than a gap apart, so only the first event of a slot can
start a session, and it does exactly when the previous non-empty slot of the
same user ended more than a gap earlier.  The window then runs over slot
summaries, at most one per user per gap-wide slot: its size is bounded by
the time span of the data, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.functions.time import utc_date


def _numbered_slots(events: DataFrame, gap_minutes: int) -> DataFrame:
    """(user_id, slot, first_ts, last_ts, n, session_index) per non-empty slot."""
    gap_us = gap_minutes * 60 * 1_000_000
    slots = (
        events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", _slot(gap_minutes).alias("slot"))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
             F.count(F.lit(1)).alias("n"))
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    prev_last = F.lag("last_ts").over(by_user)
    starts = F.when(
        prev_last.isNull() | ((F.unix_micros(F.col("first_ts")) - F.unix_micros(prev_last)) > F.lit(gap_us)),
        F.lit(1),
    ).otherwise(F.lit(0))
    return slots.withColumn("_start", starts).withColumn(
        "session_index",
        F.sum("_start").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
    ).drop("_start")


def _slot(gap_minutes: int):
    return F.floor(F.unix_micros(F.col("event_ts")) / F.lit(gap_minutes * 60 * 1_000_000))


def activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: user_id, session_index (1, 2, ... in time order),
    session_start, session_end, events and duration_seconds.

    ``events`` are clean event rows (each counted once); rows with a NULL
    user or time are ignored.  A gap of exactly ``gap_minutes`` stays inside
    the session; a longer one starts a new session.
    """
    sessions = _numbered_slots(events, gap_minutes).groupBy("user_id", "session_index").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").alias("events"),
    )
    return sessions.select(
        "user_id",
        "session_index",
        "session_start",
        "session_end",
        F.col("events").cast("long"),
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0))
        .alias("duration_seconds"),
    )


def sessionize(events: DataFrame, gap_minutes: int = 30, tag: DataFrame | None = None) -> DataFrame:
    """The events (user and time not NULL) with their ``session_index``:
    a join on (user, slot) to one row per slot, never a sort of raw events.

    Sessions are always cut from all of ``events``; when ``tag`` is given
    (a subset of the events, such as a few event types), only its rows are
    returned tagged.
    """
    numbered = _numbered_slots(events, gap_minutes).select(
        F.col("user_id").alias("_u"), F.col("slot").alias("_slot"), "session_index"
    )
    rows = events if tag is None else tag
    tagged = rows.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()) \
        .withColumn("_slot_of", _slot(gap_minutes))
    return tagged.join(
        numbered, (tagged.user_id == numbered._u) & (tagged._slot_of == numbered._slot)
    ).drop("_u", "_slot", "_slot_of")


# The funnel of a transfer inside one session, in order.
FUNNEL_STEPS = ["login", "p2p_initiate", "p2p_confirm"]


def session_funnel(events: DataFrame, gap_minutes: int = 30, steps: list[str] = FUNNEL_STEPS) -> DataFrame:
    """Per UTC day of the session start: sessions, and how many reach each
    step of ``steps`` in time order (a step counts when its event type
    occurs at or after the first time the previous step was reached, so
    the earliest qualifying event is always the one used), with the share
    of sessions reaching the first step that reach the last.

    Columns: day, sessions, reached_<step> for each step, completion_rate
    (NULL on a day where no session reached the first step).  Event types
    compare exactly.  Each step is a per-session minimum joined back as one
    row per session, so a long session is never sorted in one task.  Every
    step reads the events, so these are checkpointed once they are clean and
    again once they have sessions.
    """
    key = ["user_id", "session_index"]
    base = events.select("user_id", "event_ts", "event_type").checkpoint()
    tagged = sessionize(base, gap_minutes, tag=base.filter(F.col("event_type").isin(*steps)))
    tagged = tagged.select(*key, "event_ts", "event_type").checkpoint()
    reached = _numbered_slots(base, gap_minutes).groupBy(*key).agg(F.min("first_ts").alias("session_start"))
    prev = None
    for i, step in enumerate(steps):
        hits = tagged.filter(F.col("event_type") == F.lit(step))
        if prev is not None:
            hits = hits.join(prev, key).filter(F.col("event_ts") >= F.col("_t"))
        first = hits.groupBy(*key).agg(F.min("event_ts").alias(f"_t{i}"))
        prev = first.withColumnRenamed(f"_t{i}", "_t")
        reached = reached.join(first, key, "left")
    per_day = reached.groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(f"_t{i}").alias(f"reached_{step}") for i, step in enumerate(steps)],
    )
    first_col, last_col = f"reached_{steps[0]}", f"reached_{steps[-1]}"
    return per_day.select(
        "day", F.col("sessions").cast("long"),
        *[F.col(f"reached_{step}").cast("long") for step in steps],
        F.when(F.col(first_col) > 0, F.col(last_col) / F.col(first_col)).cast("double").alias("completion_rate"),
    )
