"""Bookings put into segments by their risk of being cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.operators import totals_before
from rentlake.plans.metrics import is_cancelled
from rentlake.plans.staging import HIGH_AMOUNT

SEGMENT = ["partner_history", "amount_band", "lead_time"]


def partner_history(fct_bookings: DataFrame) -> DataFrame:
    """For each partner and booking time: the partner's ``earlier`` bookings, and how many of them had been
    cancelled ``late`` by then."""
    booked = fct_bookings.select("partner_id", "booked_at", F.lit(1).alias("earlier"), F.lit(0).alias("late"))
    # A late cancellation counts once both it and its booking lie in the past.
    cancelled = fct_bookings.filter(flag(F.col("is_late_cancellation")) & F.col("cancelled_at").isNotNull() & F.col("booked_at").isNotNull()).select(
        "partner_id", F.greatest("booked_at", "cancelled_at").alias("booked_at"), F.lit(0).alias("earlier"), F.lit(1).alias("late"))
    return totals_before(booked.union(cancelled), "partner_id", "booked_at", ["earlier", "late"])


def segment_cancellation_risk(fct_bookings: DataFrame) -> DataFrame:
    """Each booking's risk segment, with the number of bookings in it and the share of them that was cancelled.

    ``partner_history``: share of the partner's earlier bookings that had been
    cancelled after pick-up: 'none', 'low' (up to 5 %) or 'high', and 'new' for a
    partner's first bookings. ``amount_band``: 'invalid' (missing, zero or
    negative), 'high' (above the limit of staging) or 'normal'. ``lead_time``: 'short' (up
    to 2 days before pick-up), 'medium' (up to 14) or 'long'.
    """
    earlier, late, amount = F.coalesce("earlier", F.lit(0)), F.coalesce("late", F.lit(0)), F.col("total_amount")
    days = F.date_diff("pickup_date", F.to_date("booked_at"))
    segmented = fct_bookings.join(partner_history(fct_bookings), ["partner_id", "booked_at"], "left").select(
        "booking_id",
        F.when(earlier == 0, "new").when(late == 0, "none").when(20 * late <= earlier, "low").otherwise("high").alias("partner_history"),
        F.when(amount.isNull() | (amount <= 0), "invalid").when(amount > HIGH_AMOUNT, "high").otherwise("normal").alias("amount_band"),
        F.when(days <= 2, "short").when(days <= 14, "medium").otherwise("long").alias("lead_time"),
        is_cancelled().alias("cancelled"))
    segments = segmented.groupBy(*SEGMENT).agg(F.count("*").alias("segment_bookings"), F.count_if("cancelled").alias("cancelled"))
    rates = segments.select(*SEGMENT, "segment_bookings", (F.col("cancelled") / F.col("segment_bookings")).alias("segment_cancellation_rate"))
    # There are at most 36 segments.
    return segmented.drop("cancelled").join(F.broadcast(rates), SEGMENT).select("booking_id", *SEGMENT, "segment_bookings", "segment_cancellation_rate")
