"""Loads that follow late rows, and the log of daily refreshes, against full builds and replays."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from rentlake.plans import jobs
from rentlake.plans.models import Models

LOADS = {"sessions": (jobs.load_fct_sessions_retroactive, jobs.load_fct_sessions_full),
         "bookings": (jobs.load_fct_bookings_retroactive, jobs.load_fct_bookings_full)}


def files_of(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("fact", sorted(LOADS))
def test_a_retroactive_load_equals_a_full_build(spark, small_dir, odd_dir, which, fact):
    path = small_dir if which == "small" else odd_dir
    retroactive, full = (job(spark, path) for job in LOADS[fact])
    assert retroactive.schema == full.schema
    assert retroactive.exceptAll(full).count() == full.exceptAll(retroactive).count() == 0


def test_logged_sessions_are_those_of_the_daily_backfill(spark, small_dir):
    log = jobs.backfill_fct_sessions_daily_changes(spark, small_dir)
    raw = Models.from_dir(spark, small_dir).raw
    inserted = log.where("change = 'inserted'").select("session_id")
    assert inserted.count() == inserted.distinct().count() == log.select("session_id").distinct().count() > 0
    assert log.where("started_at < high_water_mark").count() == 0
    assert log.columns == ["refresh_date", "session_id", "started_at", "high_water_mark", "change"]
    assert inserted.join(raw.sessions, "session_id", "left_anti").count() == 0
