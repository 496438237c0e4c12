"""Dimensions: partners (small, current state) and users (one row per known user)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.plans.enrich import non_bot
from rentlake.schemas import DIM_PARTNERS_COLUMNS, DIM_USERS_COLUMNS


def dim_partners(stg_partners: DataFrame) -> DataFrame:
    """Current partner attributes with partner_-prefixed names and an exact-'active' flag."""
    return stg_partners.select(
        "partner_id", "partner_name",
        F.col("country").alias("partner_country"),
        F.col("tier").alias("partner_tier"),
        F.col("status").alias("partner_status"),
        "commission_rate", "created_at", "updated_at", "contact_email", "is_invalid_commission_rate",
        flag(F.col("status") == "active").alias("is_active_partner"),
    ).select(*DIM_PARTNERS_COLUMNS)


def dim_users(stg_sessions: DataFrame, stg_bookings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each non-NULL user_id seen in a non-bot session or in any booking, with first/last/count
    of each activity; times NULL and counts 0 where the user has none.

    Both sides are aggregated per user first (partial aggregation absorbs a user
    owning many sessions), then full-outer-joined one-to-one on user_id. ``by``
    names extra columns of both inputs that split each user's activity; they are
    kept at the end.
    """
    sessions = (
        non_bot(stg_sessions).filter(F.col("user_id").isNotNull())
        .groupBy("user_id", *by)
        .agg(F.min("started_at").alias("first_session_at"), F.max("started_at").alias("last_session_at"),
             F.count(F.lit(1)).alias("total_sessions"))
    )
    bookings = (
        stg_bookings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", *by)
        .agg(F.min("booked_at").alias("first_booking_at"), F.max("booked_at").alias("last_booking_at"),
             F.count(F.lit(1)).alias("total_bookings"))
    )
    zero = F.lit(0).cast("long")
    return (
        sessions.join(bookings, ["user_id", *by], "full")
        .withColumn("total_sessions", F.coalesce("total_sessions", zero))
        .withColumn("total_bookings", F.coalesce("total_bookings", zero))
        .select(*DIM_USERS_COLUMNS, *by)
    )
