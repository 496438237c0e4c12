"""Business results over a few made-up rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from rentlake.plans import bridge, demand, retention, review, settlement
from rentlake.plans.models import Models
from tests.made_up import moment, raw_tables

PARTNERS = [{"partner_id": p, "status": "Active", "commission_rate": Decimal(rate), "created_at": moment(1)} for p, rate in (("p", "0.1"), ("q", "0.2"))]


def booking(i: str, day: int, amount: str | None, arrived: int | None = None, **more) -> dict:
    return {"booking_id": i, "booked_at": moment(day), "ingested_at": moment(arrived or day), "total_amount": amount and Decimal(amount),
            "currency": "brl", "partner_id": "p", "status": "Confirmed"} | more


def cancellation(i: str, of: str, day: int, **more) -> dict:
    return {"cancellation_id": i, "booking_id": of, "cancelled_at": moment(day), "ingested_at": moment(day)} | more


def session(i: str, day: int, user: str | None = None, **more) -> dict:
    return {"session_id": i, "user_id": user, "started_at": moment(day), "ingested_at": moment(day), "is_bot": False} | more


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_each_delivered_row_falls_under_the_first_rule_that_excludes_it(spark):
    raw = raw_tables(spark, partners=PARTNERS, cancellations=[cancellation("c", "gone", 5)], bookings=[
        booking("a", 1, "10"), booking("a", 1, "10"), booking("a", 2, "12", currency="usd"), booking("pending", 1, "-5", status="pending"),
        booking("nobody", 1, "7", partner_id="?"), booking("none", 1, None), booking("zero", 1, "0"), booking("gone", 1, "30")])
    assert rows(bridge.revenue_bridge(raw.bookings, Models(raw).fct_bookings)) == [
        ("BRL", 1, "superseded", 2, Decimal(20)), ("BRL", 2, "status", 1, Decimal(-5)), ("BRL", 3, "partner", 1, Decimal(7)),
        ("BRL", 5, "missing_amount", 1, Decimal(0)), ("BRL", 7, "zero_amount", 1, Decimal(0)), ("BRL", 8, "cancelled", 1, Decimal(30)),
        ("USD", 9, "counted", 1, Decimal(12))]


def test_users_are_followed_through_quiet_months(spark):
    # u first comes in February but had booked in January; v comes once; the bot isn't a user. The data end in April.
    m = Models(raw_tables(spark, partners=PARTNERS, sessions=[session("1", 33, "u"), session("2", 34, "v"), session("3", 33, "w", is_bot=True)],
                          bookings=[booking("a", 2, "10", user_id="u"), booking("b", 95, "5", user_id="u"), booking("c", 95, "5", user_id="v", status="pending")]))
    month = dt.date(2025, 2, 1)
    assert rows(retention.user_retention(m.stg_sessions, m.fct_bookings)) == [
        (month, 0, 2, 2, 0, 0, Decimal(10)), (month, 1, 2, 0, 0, 0, Decimal(10)), (month, 2, 2, 0, 2, 1, Decimal(15))]


def test_searches_fall_into_price_bands(spark):
    def search(i, of, price, category="suv", clicked=None):
        return {"search_id": i, "session_id": of, "searched_at": moment(1), "ingested_at": moment(1), "car_category": category,
                "price_shown": price and Decimal(price), "partner_id_clicked": clicked}

    m = Models(raw_tables(spark, sessions=[session("s", 1), session("bot", 1, is_bot=True)],
                          searches=[search("1", "s", "99.99", clicked="p"), search("2", "s", "50"), search("3", "s", "100", category=None),
                                    search("4", "bot", "100"), search("5", "unknown", "100"), search("6", "s", None)],
                          bookings=[booking(i, 1, "1", session_id="s", car_category=c) for i, c in (("a", "SUV"), ("b", "SUV"), ("c", None))]))
    assert {tuple(r) for r in demand.price_response(m.fct_sessions, m.stg_searches, m.stg_bookings).collect()} == {
        ("suv", 50, 2, 1, 2, 0.5, 1.0), (None, 100, 1, 0, 0, 0.0, 0.0)}


def test_signs_of_fraud(spark):
    paid = {"refund_status": "Processed", "refund_amount": Decimal(6)}
    m = Models(raw_tables(spark, sessions=[session("bot", 1, is_bot=True)], bookings=[
        booking("fine", 1, "10"), booking("bot", 1, "20000", session_id="bot"), booking("twice", 1, "10"), booking("open", 1, "5")], cancellations=[
        cancellation("1", "twice", 2, days_before_pickup=-1, **paid), cancellation("2", "twice", 3, days_before_pickup=1, **paid),
        cancellation("3", "open", 3, refund_status="pending", refund_amount=Decimal(6)), cancellation("4", "fine", 3, **paid)]))
    assert rows(review.fraud_review_queue(m.stg_bookings, m.stg_sessions, m.stg_cancellations)) == [
        ("bot", "p", Decimal(20000), True, True, False, False, False, 2, Decimal(0)),
        ("open", "p", Decimal(5), False, False, True, False, False, 1, Decimal(0)),
        ("twice", "p", Decimal(10), False, False, False, True, True, 2, Decimal(12))]


def test_signs_of_bots(spark):
    def searches(of, n, seconds):
        return [{"search_id": f"{of}{i}", "session_id": of, "ingested_at": moment(1), "searched_at": moment(1) + dt.timedelta(seconds=seconds * i)} for i in range(n)]

    m = Models(raw_tables(spark, sessions=[session(s, 1, page_views=3) for s in ("burst", "steady", "slow", *"abcdef")] + [session("reader", 1, page_views=90)],
                          searches=searches("burst", 51, 6) + searches("steady", 10, 9) + searches("slow", 10, 10)))
    found = {r.session_id: (r.search_burst, r.fast_searches, r.many_page_views, round(r.bot_score, 3))
             for r in review.score_bot_sessions(m.stg_sessions, m.stg_searches).collect() if r.bot_score > 0}
    assert found == {"burst": (True, True, False, 0.667), "steady": (False, True, False, 0.333), "reader": (False, False, True, 0.333)}


def test_later_news_goes_into_the_next_commission_statement(spark, scratch):
    """Booking a is cancelled in March, b moves to another partner in February, c of January arrives in March."""
    ledger = os.path.join(scratch, f"ledger-{uuid.uuid4().hex}")
    early = [booking("a", 1, "100"), booking("b", 2, "50.25")]
    late = [booking("b", 2, "50.25", arrived=40, partner_id="q"), booking("c", 3, "10", arrived=65)]
    first = [(dt.date(2025, 1, 1), "p", "BRL", 2, Decimal("15.03"), Decimal(0), Decimal("15.03"))]
    assert rows(settlement.close_months(raw_tables(spark, partners=PARTNERS, bookings=early), ledger)) == first
    everything = raw_tables(spark, partners=PARTNERS, bookings=early + late, cancellations=[cancellation("x", "a", 66)])
    february = [(dt.date(2025, 2, 1), p, "BRL", 1, Decimal(0), Decimal(d), Decimal(d)) for p, d in (("p", "-5.03"), ("q", "10.05"))]
    assert rows(settlement.close_months(everything, ledger, through=dt.date(2025, 2, 1))) == first + february
    march = [(dt.date(2025, 3, 1), "p", "BRL", 2, Decimal(0), Decimal(-9), Decimal(-9))]
    for _ in range(2):  # closing again changes nothing
        assert rows(settlement.close_months(everything, ledger)) == first + february + march
