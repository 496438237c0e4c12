"""The one-pass daily backfill against a brute-force replay that rebuilds every model each day.

The brute force applies the ordinary incremental load to the raw rows that
had arrived by each day, from an empty target. The last eight days of arrivals
(and, on the odd tables, a wider window) keep the brute force short while the
first replayed day still sees the whole history before it.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from rentlake.plans import facts, replay
from rentlake.sinks import overwrite_table


def _empty(table, rows):
    overwrite_table(table.prepare(rows).limit(0), table.path, table.partition)


def _brute_force(table, raw, rows_of, start, end):
    day = start
    while day <= end:
        table.load_incremental(rows_of(raw.arrived_before(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))))
        day += dt.timedelta(days=1)
    return table.read(table_spark(raw), rows_of(raw))


def table_spark(raw):
    return raw.sessions.sparkSession


def test_a_long_calendar_does_not_slow_down_every_state(spark):
    """100,000 keys over thirty years: each is loaded on the day it arrives, the latest ones on all later days too."""
    start, end, keys = dt.date(1995, 1, 1), dt.date(2025, 1, 1), 100_000
    day = F.date_add(F.lit(start), (F.col("id") % 100).cast("int"))
    states = spark.range(keys).select("id", day.cast("timestamp_ntz").alias("ts"), day.alias("__from"), F.lit(None).cast("date").alias("__to"))
    begun = time.monotonic()
    found = replay.upsert_days(states, "ts", F.lit(True), start, end).groupBy("__day").count().collect()
    assert time.monotonic() - begun < 60
    # On each day, the keys that arrived the day before are still at the mark.
    assert {r["__day"]: r["count"] for r in found} == {
        start + dt.timedelta(days=i): keys // 100 * (2 if 0 < i < 100 else 1) for i in range((end - start).days + 1)}


def test_a_load_leaves_the_files_of_other_days_alone(spark, scratch):
    path = f"{scratch}/by-day-{uuid.uuid4().hex}"
    table = facts.FactTable(path, "id", "at", "day", ["id", "at"], daily=True)
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

    def upsert(rows, old, new):
        table.upsert(spark.createDataFrame(rows, "id int, at timestamp_ntz"), old_partitions=old, new_partitions=new)
        return {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("day=")}

    early, late = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    before = upsert([(1, early), (2, early)], [], [first])
    after = upsert([(3, late)], [], [second])
    assert after["day=2025-01-01"] == before["day=2025-01-01"]
    upsert([(2, late)], [first], [second])
    rows = table.read(spark, spark.createDataFrame([], "id int, at timestamp_ntz")).collect()
    assert {tuple(r) for r in rows} == {(1, early), (2, late), (3, late)} and len(rows) == 3
