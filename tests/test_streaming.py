"""Streaming jobs that are stopped at bad moments, and files with bad values; all rows are made up."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest

from rentlake.plans import analyses, enrich, staging
from rentlake.schemas import RAW_SEARCHES
from rentlake.sources import land_delivered_csv
from rentlake.streaming import alerts, dashboards, funnel, monitors, refresh
from tests.made_up import moment, raw_tables


@pytest.fixture
def folder(scratch) -> str:
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex}")


def booking(i: str, day: int, arrived: int, amount: str, **more) -> dict:
    return {"booking_id": i, "booked_at": moment(day), "ingested_at": moment(arrived), "total_amount": Decimal(amount), "currency": "brl"} | more


def test_a_stop_between_the_two_writes_loses_and_doubles_nothing(spark, folder, monkeypatch):
    source, keyed, hourly, progress, journal = (f"{folder}/{n}" for n in ("source", "keyed", "hourly", "progress", "journal"))

    def deliver(*rows):
        raw_tables(spark, bookings=rows).bookings.coalesce(1).write.mode("append").parquet(source)

    def run():
        dashboards.run_hourly_bookings(spark, source, keyed, hourly, progress, journal)

    deliver(booking("a", 3, 3, "10"), booking("b", 3, 3, "5"))
    run()
    # The new version of a moves it to another month; the job stops after the keyed table was written.
    deliver(booking("a", 40, 41, "12"))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(dashboards, "replace_partitions", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert {r.booking_id: r.booked_at for r in refresh.read_keyed(spark, keyed, refresh.BOOKINGS).collect()}["a"] == moment(40)
    run()
    found = {(r.booked_hour, r.currency): (r.bookings, r.gross_amount) for r in dashboards.read_hourly_bookings(spark, hourly).collect()}
    assert found == {(moment(3), "BRL"): (1, Decimal(5)), (moment(40), "BRL"): (1, Decimal(12))}


def test_the_funnel_follows_moved_and_late_records_and_any_stop(spark, folder, monkeypatch):
    names = ["sessions", "searches", "bookings"]
    folders = {kind: {n: f"{folder}/{kind}-{n}" for n in names} for kind in ("source", "keyed", "progress")}
    seen = {n: [] for n in names}

    def session(i, day, arrived, country="br", bot=False):
        return {"session_id": i, "started_at": moment(day), "ingested_at": moment(arrived), "country": country, "device": "App", "is_bot": bot}

    def search(i, of, day, pickup=60):
        return {"search_id": i, "session_id": of, "searched_at": moment(day), "ingested_at": moment(day),
                "pickup_date": moment(pickup).date(), "dropoff_date": moment(61).date()}

    def deliver(**rows):
        for n in names:
            seen[n] += rows.get(n, [])
            getattr(raw_tables(spark, **{n: rows.get(n, [])}), n).coalesce(1).write.mode("append").parquet(folders["source"][n])

    def run():
        funnel.run_funnel(spark, folders["source"], folders["keyed"], f"{folder}/state", f"{folder}/dashboard", folders["progress"])

    def check():
        raw = raw_tables(spark, **seen)
        expected = analyses.funnel_by_country_device(enrich.enrich_sessions(
            staging.stage_sessions(raw.sessions), staging.stage_searches(raw.searches), staging.stage_bookings(raw.bookings)))
        assert funnel.read_funnel(spark, f"{folder}/dashboard").collect() == expected.collect()

    # A search comes before its session, one belongs to none, and one is hidden for its dates.
    deliver(sessions=[session("a", 3, 3), session("b", 4, 4), session("bot", 4, 4, bot=True)],
            searches=[search("1", "a", 3), search("2", "late", 3), search("3", None, 3), search("4", "b", 4, pickup=70), search("5", "bot", 4)],
            bookings=[booking("x", 3, 3, "10", session_id="a")])
    run()
    check()
    for k, step in enumerate(("fold_batch", "change_activity", "delete_scratch"), 1):
        # The late session comes; a changes country and month; search 1 and booking x move back and forth.
        day = 10 * k
        to, other = ("b", "late") if k % 2 else ("a", "b")
        deliver(sessions=[session("late", 2, day), session("a", 30 + day, 31 + day, f"c{k}")], searches=[search("1", to, day)] * 2,
                bookings=[booking("x", day, day, "10", session_id=other), booking(f"y{k}", day, day, "10", session_id="b")])
        for stop_at in (0, 1, 1):  # once in the batch of each table; the next run repeats that batch first
            calls, real = iter(range(9)), getattr(funnel, step)

            def stopping(*args, real=real, calls=calls, stop_at=stop_at, **more):
                result = real(*args, **more)
                if next(calls) == stop_at:
                    raise RuntimeError("stopped")
                return result

            with monkeypatch.context() as patch:
                patch.setattr(funnel, step, stopping)
                with pytest.raises(Exception, match="stopped"):
                    run()
        run()
        check()


def test_a_funnel_batch_rewrites_no_stored_record(spark, folder):
    names = ["sessions", "searches", "bookings"]
    source, stored, progress = ({n: f"{folder}/{kind}-{n}" for n in names} for kind in ("source", "stored", "progress"))

    def run(*ids):
        rows = [{"session_id": i, "started_at": moment(3), "ingested_at": moment(3), "country": "br", "device": "app", "is_bot": False} for i in ids]
        for n in names:
            getattr(raw_tables(spark, sessions=rows), n).coalesce(1).write.mode("append").parquet(source[n])
        funnel.run_funnel(spark, source, stored, f"{folder}/state", f"{folder}/dashboard", progress)
        return set(spark.read.parquet(stored["sessions"]).inputFiles())

    before = run("a", "b")
    assert before < run("a", "c")
    assert [r.total_sessions for r in funnel.read_funnel(spark, f"{folder}/dashboard").collect()] == [3]


def test_a_keyed_table_is_stored_clean_and_takes_versions_in_any_order(spark, folder):
    def search(day, arrived, pickup, dropoff):
        return {"search_id": "s", "searched_at": moment(day), "ingested_at": moment(arrived), "car_category": "SUV",
                "pickup_date": moment(pickup).date(), "dropoff_date": moment(dropoff).date()}

    # The newest version has reversed dates, so the search is hidden; an older one that comes later must not bring it back.
    rows = [search(1, 1, 5, 6), search(9, 9, 8, 7), search(2, 10, 5, 6)]
    for row, shown in zip(rows, (1, 0, 0), strict=True):
        refresh.fold_batch(raw_tables(spark, searches=[row]).searches, folder, refresh.SEARCHES)
        table = refresh.read_keyed(spark, folder, refresh.SEARCHES)
        assert table.count() == shown
    assert table.columns == staging.stage_searches(raw_tables(spark).searches).columns
    assert [r.car_category for r in spark.read.parquet(folder).collect()] == ["suv"]


def test_alerts_of_bursts_and_none_without_a_table(spark, folder):
    assert alerts.read_alerts(spark, f"{folder}/alerts").collect() == []
    rows = [{"search_id": str(i), "session_id": "fast", "searched_at": moment(2)} for i in range(12)] * 2
    raw_tables(spark, searches=[*rows, {"search_id": "x", "session_id": "slow", "searched_at": moment(2)}]).searches.write.parquet(f"{folder}/in")
    alerts.run_burst_alerts(spark, f"{folder}/in", f"{folder}/alerts", f"{folder}/progress", threshold=10)
    assert [(r.session_id, r.searches) for r in alerts.read_alerts(spark, f"{folder}/alerts").collect()] == [("fast", 12)]


def test_a_burst_that_arrives_in_parts_counts_each_search_once(spark, folder):
    def deliver(ids):
        rows = [{"search_id": str(i), "session_id": "fast", "searched_at": moment(2)} for i in ids]
        raw_tables(spark, searches=rows).searches.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        alerts.run_burst_alerts(spark, f"{folder}/in", f"{folder}/alerts", f"{folder}/progress", threshold=10)
        return [(r.session_id, r.searches) for r in alerts.read_alerts(spark, f"{folder}/alerts").collect()]

    assert deliver(range(8)) == []
    assert deliver(range(4, 10)) == []
    assert deliver(range(9, 12)) == [("fast", 12)]
    assert not os.path.exists(f"{folder}/progress/state")


def test_rows_that_differ_by_a_microsecond_are_not_repeats(spark):
    one = booking("a", 1, 1, "10")
    rows = [one, one, one | {"booked_at": one["booked_at"].replace(microsecond=1)}]
    partials = monitors.arrival_partials(raw_tables(spark, bookings=rows).bookings)
    assert [r.repeated_rows for r in monitors.monitor_rows(partials).collect()] == [1]


def test_a_bad_value_fails_the_load_whoever_reads_it(spark, folder):
    os.makedirs(folder)
    names = RAW_SEARCHES.names
    with open(f"{folder}/searches.csv", "w") as f:
        f.write(",".join(names) + "\n" + ",".join("many" if n == "num_results" else "" for n in names) + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        land_delivered_csv(spark, folder, RAW_SEARCHES, f"{folder}-landed")
