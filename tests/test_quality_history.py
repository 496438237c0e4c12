"""The check suite over what had arrived at several moments, built in one pass."""

from __future__ import annotations

import os

from rentlake.plans import quality
from rentlake.plans.models import Models
from rentlake.plans.quality_history import models_as_of
from tests.made_up import moment, raw_tables


def test_runs_built_together_equal_runs_built_one_by_one(spark, scratch):
    def session(id, start, arrival, **more):
        return {"session_id": id, "user_id": "u", "started_at": moment(start), "ended_at": moment(start, 1), "device": "mobile", "country": "ES",
                "is_bot": False, "ingested_at": arrival and moment(arrival)} | more

    def search(id, session, arrival, time=1, pickup=20, dropoff=21, **more):
        return {"search_id": id, "session_id": session, "searched_at": moment(time), "pickup_date": moment(pickup).date(),
                "dropoff_date": moment(dropoff).date(), "ingested_at": moment(arrival)} | more

    def booking(id, session, arrival, **more):
        return {"booking_id": id, "session_id": session, "partner_id": "p", "booked_at": moment(2), "currency": "EUR", "status": "confirmed",
                "ingested_at": moment(arrival)} | more

    def cancellation(id, booking, arrival):
        return {"cancellation_id": id, "booking_id": booking, "cancelled_at": moment(3), "ingested_at": moment(arrival)}

    raw = raw_tables(
        spark,
        # Session b turns out to be a bot later, c has an older version that arrives late, and d has no time of arrival.
        sessions=[session("a", 1, 1), session("a", 1, 1), session("b", 1, 1, device="fridge"), session("b", 1, 7, is_bot=True), session("c", 4, 4),
                  session("c", 3, 12, country=None), session("d", 1, None), session(None, 1, 1), session(None, 2, 7),
                  session("e", 2, 6, ended_at=moment(1), device="Toaster")],
        searches=[search("1", "a", 1), search("2", "e", 1), search("3", "d", 2, partner_id_clicked="x"), search("4", "b", 2),
                  search("4", "b", 7, time=2, dropoff=19), search("5", None, 7), search(None, "a", 7)],
        bookings=[booking("k", "b", 2), booking("l", "a", 2), booking("l", "z", 8, partner_id="x", status="lost"), booking("m", "d", 12, currency=None)],
        cancellations=[cancellation("1", "k", 3), cancellation("2", "k", 7), cancellation("3", "m", 3), cancellation("4", None, 7)],
        partners=[{"partner_id": "p", "partner_name": "P", "status": "active", "created_at": moment(1)}])
    moments = [moment(5), moment(10), None]
    models = models_as_of(raw, moments, os.path.join(scratch, "models_as_of"))
    together = quality.quality_reports(models, len(moments)).collect()
    assert len(together) == 3 * 61
    for run, until in enumerate(moments, 1):
        alone = Models(raw if until is None else raw.arrived_before(until)).materialized(quality.checked_columns())
        assert ({tuple(r)[1:] for r in together if r["run"] == run} == {tuple(r) for r in quality.quality_report(alone.all_models()).collect()})

    # Rows that stay the newest are stored once, not once a run: only search 4 changes, and its last version is dropped.
    assert models["stg_searches"].count() == 6
