"""Intermediate models: sessions with their activity, bookings with partner and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.operators import attach_counts, dedup_latest, left_join_fanout
from rentlake.schemas import ENRICHED_BOOKING_COLUMNS, SESSION_FACT_COLUMNS

VALID_REVENUE_STATUSES = ("confirmed", "completed")


def non_bot(df: DataFrame) -> DataFrame:
    """Rows whose ``is_bot`` is not true; a NULL label is kept."""
    return df.filter(~flag(F.col("is_bot")))


def enrich_sessions(stg_sessions: DataFrame, stg_searches: DataFrame, stg_bookings: DataFrame,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Non-bot sessions with their number of searches and bookings and has_* flags.

    Each child table is counted per session before the join, so searches and
    bookings never multiply each other. Bookings of any status count. ``by``
    names extra columns, present in all three inputs, that children must also
    match on (a snapshot day, say); they are kept at the end.
    """
    keys = ["session_id", *by]
    sessions = non_bot(stg_sessions).select(*SESSION_FACT_COLUMNS[:11], *by)
    with_counts = attach_counts(sessions, stg_searches.select(*keys), keys, "total_searches")
    with_counts = attach_counts(with_counts, stg_bookings.select(*keys), keys, "total_bookings")
    return with_counts.select(
        *SESSION_FACT_COLUMNS[:13],
        (F.col("total_searches") > 0).alias("has_search"),
        (F.col("total_bookings") > 0).alias("has_booking"),
        *by,
    )


def partner_attributes(stg_partners: DataFrame) -> DataFrame:
    """The partner columns carried on every booking."""
    return stg_partners.select(
        "partner_id", "partner_name",
        F.col("country").alias("partner_country"),
        F.col("tier").alias("partner_tier"),
        F.col("status").alias("partner_status"),
        "commission_rate",
    )


def cancellation_attributes(stg_cancellations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cancellation columns carried on a booking, keyed by booking_id."""
    return stg_cancellations.select(*keep,
        "booking_id", "cancellation_id", "cancelled_at",
        F.col("reason").alias("cancellation_reason"),
        "cancelled_by", "refund_amount", "refund_status", "days_before_pickup", "is_late_cancellation",
    )


def valid_revenue(df: DataFrame) -> DataFrame:
    """Add ``is_valid_revenue_booking`` and ``valid_revenue_amount``.

    Valid: status confirmed or completed, partner active, and no reversed
    dates, negative or zero amount. Cancellation events and the high-amount
    flag do not matter. The amount is NULL when the booking is not valid.
    """
    rule = flag(
        F.col("booking_status").isin(*VALID_REVENUE_STATUSES)
        & (F.col("partner_status") == "active")
        & ~F.col("is_invalid_trip_dates")
        & ~F.col("is_negative_total_amount")
        & ~F.col("is_zero_total_amount")
    )
    return (
        df.withColumn("is_valid_revenue_booking", rule)
        .withColumn("valid_revenue_amount", F.when(rule, F.col("total_amount")))
    )


def _bookings_with_partner(stg_bookings: DataFrame, stg_partners: DataFrame) -> DataFrame:
    # Partners are one row per partner_id; the join never fans out. Spark picks a
    # broadcast only when the measured partner side is under the broadcast limit.
    return stg_bookings.withColumnRenamed("status", "booking_status").join(
        partner_attributes(stg_partners), "partner_id", "left"
    )


def enrich_bookings(stg_bookings: DataFrame, stg_partners: DataFrame, stg_cancellations: DataFrame,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Bookings with their partner's attributes, every matching cancellation and valid revenue.

    One row per booking and matching cancellation, or one row with NULL
    cancellation columns; ``is_late_cancellation`` is NULL without one. ``by`` names
    extra columns of bookings and cancellations that must also match; they are kept
    at the end.
    """
    joined = left_join_fanout(
        _bookings_with_partner(stg_bookings, stg_partners),
        cancellation_attributes(stg_cancellations, by),
        ["booking_id", *by],
    )
    joined = joined.withColumn("has_cancellation", F.col("cancellation_id").isNotNull())
    return valid_revenue(joined).select(*ENRICHED_BOOKING_COLUMNS, *by)


def preferred_cancellation(stg_cancellations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One cancellation per booking (and ``by`` columns): the latest cancelled_at, then the
    smallest cancellation_id."""
    c = cancellation_attributes(stg_cancellations, by)
    skip = ("booking_id", "cancelled_at", "cancellation_id", *by)
    return dedup_latest(
        c.filter(F.col("booking_id").isNotNull()),
        ["booking_id", *by],
        ["cancelled_at"],
        tiebreak=["cancellation_id"] + [x for x in c.columns if x not in skip],
    )


def collapsed_bookings(stg_bookings: DataFrame, stg_partners: DataFrame, stg_cancellations: DataFrame,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Enriched bookings collapsed to one row per booking_id, in enriched column order.

    Equal to collapsing ``enrich_bookings`` by keeping, per booking, the row with
    the latest cancelled_at and then the smallest cancellation_id; it picks the
    cancellation first (a partial-aggregated dedup), so the join is one-to-one
    and never fans out. ``by`` names extra columns of bookings and
    cancellations that must also match (a snapshot day, say); they are kept at
    the end.
    """
    joined = _bookings_with_partner(stg_bookings, stg_partners).join(
        preferred_cancellation(stg_cancellations, by), ["booking_id", *by], "left"
    )
    joined = joined.withColumn("has_cancellation", F.col("cancellation_id").isNotNull())
    return valid_revenue(joined).select(*ENRICHED_BOOKING_COLUMNS, *by)
