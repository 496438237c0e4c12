"""Booking revenue credited to the marketing that last brought the user in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import with_decimal38
from rentlake.operators import latest_until
from rentlake.plans.enrich import non_bot

CAMPAIGN = ["channel", "utm_source", "utm_campaign"]


def revenue_by_last_touch(stg_sessions: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """Uncancelled bookings with valid revenue, and their revenue, by channel and campaign of the credited session.

    Credit goes to the user's latest session up to the booking that came through
    a channel other than 'direct'; of sessions that start together, to the
    greatest session_id. Bots earn none. Without such a session, or without a
    known user, the session of the booking itself is credited. ``moved_bookings``
    counts the bookings credited to another session than their own.
    """
    counted = fct_bookings.filter(~F.col("has_cancellation") & F.col("valid_revenue_amount").isNotNull()).select(
        "user_id", "session_id", "booked_at", "valid_revenue_amount")
    marketing = non_bot(stg_sessions).filter(F.col("channel") != "direct").select("user_id", "started_at", "session_id", *CAMPAIGN)
    touched = latest_until(counted, marketing, "user_id", "booked_at", "started_at", "touch")
    own = stg_sessions.select("session_id", F.struct(*CAMPAIGN).alias("own"))
    moved = F.col("touch").isNotNull() & ~F.col("touch.session_id").eqNullSafe(F.col("session_id"))

    def credited(c: str):
        return F.when(F.col("touch").isNotNull(), F.col(f"touch.{c}")).otherwise(F.col(f"own.{c}")).alias(c)

    return touched.join(own, "session_id", "left").groupBy(*[credited(c) for c in CAMPAIGN]).agg(
        F.count("*").alias("bookings"), with_decimal38(F.sum("valid_revenue_amount")).alias("revenue"), F.count_if(moved).alias("moved_bookings"))
