"""What was known when: partner attributes over time, and revenue as each month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import with_decimal38
from rentlake.operators import dedup_latest
from rentlake.plans import enrich, staging
from rentlake.sources import RawTables

PARTNER_HISTORY = ["partner_name", "country", "tier", "status", "commission_rate", "contact_email"]


def snapshot_partners(raw_partners: DataFrame) -> DataFrame:
    """Partner attributes with the period in which they held: a row for each change.

    A delivered version takes effect at its update time, or at its creation where
    that is missing. Versions that change none of the attributes are left out.
    ``valid_to`` is the start of the next period, NULL for the current one. The
    current rows have the attributes that staging gives a partner.
    """
    changed = F.coalesce("updated_at", "created_at")
    others = [c for c in raw_partners.columns if c != "partner_id"]
    # Of versions with the same change time, the one that staging would choose.
    versions = dedup_latest(raw_partners.withColumn("valid_from", changed), ["partner_id", "valid_from"], [], tiebreak=others)
    cleaned = staging.clean_partners(versions, keep=("valid_from",))
    in_order = Window.partitionBy("partner_id").orderBy("valid_from")
    attributes = F.struct(*PARTNER_HISTORY)
    before = F.lag(attributes).over(in_order)
    changes = cleaned.withColumn("same", before.isNotNull() & before.eqNullSafe(attributes)).filter("not same")
    return changes.select("partner_id", *PARTNER_HISTORY, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                          F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))


def bookings_at_close(raw: RawTables) -> DataFrame:
    """Booking facts as known when the month in which they were booked closed, that month as ``close_month``.

    A month closes as the next one begins; only bookings and cancellations that
    had arrived by then count. All months are built in one pass: each record
    is looked at for the months that it concerns alone.
    """
    month = ["close_month"]
    closing = (F.col("ingested_at") < F.add_months("close_month", 1))
    booked_month = F.trunc("booked_at", "month")
    months = raw.bookings.select("booking_id", booked_month.alias("close_month")).distinct().filter("close_month is not null")
    bookings = dedup_latest(raw.bookings.join(months, "booking_id").filter(closing), ["booking_id", *month], ["booked_at", "ingested_at"])
    # A later version known at the close may have moved the booking to another month.
    bookings = bookings.filter(booked_month == F.col("close_month"))
    concerned = (raw.cancellations.select("cancellation_id", "booking_id").distinct()
                 .join(bookings.select("booking_id", *month), "booking_id").select("cancellation_id", *month).distinct())
    cancellations = dedup_latest(raw.cancellations.join(concerned, "cancellation_id").filter(closing), ["cancellation_id", *month],
                                 ["cancelled_at", "ingested_at"])
    return enrich.collapsed_bookings(staging.clean_bookings(bookings, keep=tuple(month)), staging.stage_partners(raw.partners),
                                     staging.clean_cancellations(cancellations, keep=tuple(month)), by=tuple(month))


def revenue_restatement(raw: RawTables, fct_bookings: DataFrame) -> DataFrame:
    """Bookings and uncancelled valid revenue of each month, as known at its close and now.

    ``restated_bookings`` counts the bookings whose revenue in the month has
    changed since; one that is missing or not counted has none.
    """
    def side(facts: DataFrame, month, name: str) -> DataFrame:
        revenue = F.when(~F.col("has_cancellation"), F.col("valid_revenue_amount"))
        return facts.select("booking_id", month.alias("booked_month"), F.lit(1).alias(f"bookings_{name}"),
                            F.coalesce(revenue, F.lit(0)).cast("decimal(18,2)").alias(f"revenue_{name}"))

    now = side(fct_bookings.filter("booked_at is not null"), F.trunc("booked_at", "month"), "now")
    both = side(bookings_at_close(raw), F.col("close_month"), "at_close").unionByName(now, allowMissingColumns=True)
    columns = [f"{what}_{name}" for what in ("bookings", "revenue") for name in ("at_close", "now")]
    per_booking = both.groupBy("booking_id", "booked_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    months = per_booking.groupBy("booked_month").agg(
        *[F.sum(c).alias(c) for c in columns], F.count_if(F.col("revenue_now") != F.col("revenue_at_close")).alias("restated_bookings"))
    at_close, now_total = with_decimal38(F.col("revenue_at_close")), with_decimal38(F.col("revenue_now"))
    return months.select("booked_month", "bookings_at_close", "bookings_now", at_close.alias("revenue_at_close"), now_total.alias("revenue_now"),
                         with_decimal38(now_total - at_close).alias("revenue_change"), "restated_bookings")
