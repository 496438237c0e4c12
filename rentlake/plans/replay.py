"""Daily backfills computed in one pass from each key's version history.

Replaying the daily refresh day by day rebuilds every model from all rows
delivered so far, once per day, so its cost grows with days x history. The
result only depends on a few facts per key, which this module derives with
ordinary joins, windows and aggregates over the whole history at once:

* a raw table is a log of versions; for each key, the version that a build on
  day D sees as the newest is constant between arrivals, so each key has a
  short list of *states*: the newest version and the run of days it holds;
* the high-water mark read on day D is the greatest event time over the
  fact rows of every earlier day, a running maximum over a calendar;
* a key is upserted on day D when its state that day has an event time at or
  after that mark, with the row a build on day D makes from its state and the
  states of its searches, bookings or cancellations on that day.

So every day's upsert batch is computed at once; the replay then only applies
the batches in date order.

Every per-key window runs over at most one row per key and arrival day (the
versions of a day are reduced first), so a key with many deliveries cannot
swamp one task. The calendar is bounded by the days replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.operators import dedup_latest
from rentlake.plans import enrich, staging
from rentlake.schemas import BOOKING_FACT_COLUMNS, SESSION_FACT_COLUMNS
from rentlake.sinks import written
from rentlake.sources import RawTables

EMPTY_WATERMARK = dt.datetime(1900, 1, 1)


def version_states(raw: DataFrame, key: str, newest_first: list[str]) -> DataFrame:
    """Raw versions that are the newest delivered version of their key for a run of days.

    Adds ``__from`` (the arrival day from which a build sees it as newest) and
    ``__to`` (the first day it is superseded, exclusive; NULL while it is still
    the newest). Versions are ranked with the same order as staging, so the
    state on day D is exactly what staging keeps from the rows delivered by
    the end of day D.

    ``newest_first`` is the event time and ``ingested_at``. Of versions from
    different days, the one with the later event is newer; with equal events, the
    one that arrived later.
    """
    event_time, _ = newest_first
    arrived = raw.withColumn("__from", F.to_date("ingested_at")).filter(F.col("__from").isNotNull())
    per_day = dedup_latest(arrived, [key, "__from"], newest_first)
    by_day = Window.partitionBy(key).orderBy("__from")
    latest_before = F.max(event_time).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    states = per_day.withColumn("__latest_before", latest_before).filter(
        F.col("__latest_before").isNull() | (F.col(event_time) >= F.col("__latest_before")))
    return states.withColumn("__to", F.lead("__from").over(by_day)).drop("__latest_before")


def covers(day: Column) -> Column:
    """Whether a state holds on ``day``."""
    return (F.col("__from") <= day) & (F.col("__to").isNull() | (day < F.col("__to")))


def calendar_marks(states: DataFrame, ts: str, eligible: Column, start: dt.date, end: dt.date) -> DataFrame:
    """Each day replayed, as ``__day``, with the high-water mark that day's refresh reads, as ``__mark``.

    The mark is the greatest ``ts`` over the eligible states holding on any
    earlier replayed day (the empty target reads the floor value).
    """
    spark = states.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("__day"))
    first_day = F.greatest(F.col("__from"), F.lit(start))
    in_range = states.filter(eligible & (first_day <= F.lit(end))
                             & (F.col("__to").isNull() | (F.col("__to") > first_day)))
    per_day = in_range.groupBy(first_day.alias("__day")).agg(F.max(ts).alias("__m"))
    before = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(per_day, "__day", "left").select(
        "__day", F.coalesce(F.max("__m").over(before), F.lit(EMPTY_WATERMARK).cast("timestamp_ntz")).alias("__mark"))


def upsert_days(states: DataFrame, ts: str, eligible: Column, start: dt.date, end: dt.date) -> DataFrame:
    """Each state once per replayed day on which its key is upserted, that day as ``__day``.

    A key is upserted on day D (start <= D <= end) when its state that day is
    eligible and its ``ts`` is at or after the day's mark. From the day after a
    state's first one, the mark is at least its own ``ts``. So it is upserted
    on its first day if it reaches the mark, and later only while it is the mark.
    """
    marks = F.broadcast(written(calendar_marks(states, ts, eligible, start, end).coalesce(1), "marks"))
    held, day, mark = states.filter(eligible), F.col("__day"), F.col("__mark")
    first_day = F.greatest(F.col("__from"), F.lit(start))
    first = held.join(marks, (first_day == day) & covers(day) & (mark <= F.col(ts)))
    later = held.join(marks, (mark == F.col(ts)) & covers(day) & (first_day < day))
    return first.union(later).select(*states.columns, "__day")


def states_on_days(states: DataFrame, days: DataFrame, ref: str) -> DataFrame:
    """For each (key, ``__day``) of ``days``, the states holding that day whose ``ref`` column
    points at the key; columns of ``states`` plus ``__day``."""
    wanted = days.select(F.col(ref), "__day").filter(F.col(ref).isNotNull())
    return states.join(wanted, ref, "inner").filter(covers(F.col("__day"))).select(*states.columns, "__day")


def session_upserts(raw: RawTables, start: dt.date, end: dt.date) -> DataFrame:
    """Every session fact row the daily refresh upserts over ``start``..``end``, with its day as ``__day``."""
    sessions = written(version_states(raw.sessions, "session_id", ["started_at", "ingested_at"]), "states")
    loaded = upsert_days(sessions, "started_at", ~flag(F.col("is_bot")), start, end)
    searches = version_states(raw.searches, "search_id", ["searched_at", "ingested_at"])
    bookings = version_states(raw.bookings, "booking_id", ["booked_at", "ingested_at"])
    day = ("__day",)
    return enrich.enrich_sessions(
        staging.clean_sessions(loaded, keep=day),
        staging.stage_searches_from_latest(states_on_days(searches, loaded, "session_id"), keep=day),
        staging.clean_bookings(states_on_days(bookings, loaded, "session_id"), keep=day),
        by=day,
    ).select(*SESSION_FACT_COLUMNS, "__day")


def booking_upserts(raw: RawTables, start: dt.date, end: dt.date) -> DataFrame:
    """Every booking fact row the daily refresh upserts over ``start``..``end``, with its day as ``__day``."""
    bookings = written(version_states(raw.bookings, "booking_id", ["booked_at", "ingested_at"]), "states")
    loaded = upsert_days(bookings, "booked_at", F.lit(True), start, end)
    cancellations = version_states(raw.cancellations, "cancellation_id", ["cancelled_at", "ingested_at"])
    day = ("__day",)
    return enrich.collapsed_bookings(
        staging.clean_bookings(loaded, keep=day),
        staging.stage_partners(raw.partners),
        staging.clean_cancellations(states_on_days(cancellations, loaded, "booking_id"), keep=day),
        by=day,
    ).select(*BOOKING_FACT_COLUMNS, "__day")


def upsert_log(upserts: DataFrame, key: str, ts: str) -> DataFrame:
    """For each day and key of ``upserts``: the mark that day's refresh read, and what happened to the stored row.

    The target starts empty, so the row stored before is the one last upserted.
    ``change`` is 'inserted', 'updated' or 'unchanged'; NULL equals NULL.
    """
    row = F.struct(*[c for c in upserts.columns if c != "__day"])
    before = F.lag(row).over(Window.partitionBy(key).orderBy("__day"))
    change = F.when(before.isNull(), "inserted").when(before.eqNullSafe(row), "unchanged").otherwise("updated")
    # One row a day, so the window over all of them is bounded by the calendar.
    earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    marks = upserts.groupBy("__day").agg(F.max(ts).alias("latest")).select(
        "__day", F.coalesce(F.max("latest").over(earlier), F.lit(EMPTY_WATERMARK).cast("timestamp_ntz")).alias("high_water_mark"))
    return upserts.withColumn("change", change).join(marks, "__day").select(
        F.col("__day").alias("refresh_date"), key, ts, "high_water_mark", "change")
