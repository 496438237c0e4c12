"""Governed business metrics at any grain, and the revenue shares and gross amount beside them.

An empty ``dims`` list gives the total. Fractions are unrounded doubles; money
sums are decimal(38,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag, with_decimal38
from rentlake.operators import attach_scalars

BOOKING_DIMS = ["partner_tier", "partner_country", "booking_status"]
SESSION_DIMS = ["country", "device"]


def is_cancelled() -> Column:
    """A booking counts as cancelled when its status is 'cancelled' or it has a cancellation event."""
    return flag((F.col("booking_status") == "cancelled") | F.col("has_cancellation"))


def ratio(n: Column, d: Column) -> Column:
    """n / d as a double; NULL when d is 0 or NULL."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def metric_valid_revenue(fct_bookings: DataFrame, dims: list[str] = BOOKING_DIMS) -> DataFrame:
    """Valid revenue per group, with no cancellation filter; NULL when no row has a valid amount."""
    return fct_bookings.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("bookings"),
        with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"),
    )


def metric_session_conversion(fct_sessions: DataFrame, dims: list[str] = SESSION_DIMS) -> DataFrame:
    """Share of non-bot sessions that booked."""
    return (
        fct_sessions.groupBy(*dims)
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("has_booking")).alias("sessions_with_booking"))
        .withColumn("session_conversion", ratio(F.col("sessions_with_booking"), F.col("sessions")))
    )


def metric_search_conversion(fct_sessions: DataFrame, dims: list[str] = SESSION_DIMS) -> DataFrame:
    """Sessions that booked over sessions that searched; can exceed 1 since stages are not nested."""
    return (
        fct_sessions.groupBy(*dims)
        .agg(F.count_if(F.col("has_search")).alias("sessions_with_search"),
             F.count_if(F.col("has_booking")).alias("sessions_with_booking"))
        .withColumn("search_conversion", ratio(F.col("sessions_with_booking"), F.col("sessions_with_search")))
    )


def metric_cancellation_rate(fct_bookings: DataFrame, dims: list[str] = BOOKING_DIMS[:2],
                             base: str = "all") -> DataFrame:
    """Cancelled bookings over all bookings (``base='all'``) or over confirmed ones (``'confirmed'``)."""
    if base == "all":
        denominator = F.count(F.lit(1)).alias("bookings")
    elif base == "confirmed":
        denominator = F.count_if(flag(F.col("booking_status") == "confirmed")).alias("confirmed_bookings")
    else:
        raise ValueError("base must be 'all' or 'confirmed'")
    den_name = "bookings" if base == "all" else "confirmed_bookings"
    return (
        fct_bookings.groupBy(*dims)
        .agg(denominator, F.count_if(is_cancelled()).alias("cancelled_bookings"))
        .withColumn("cancellation_rate", ratio(F.col("cancelled_bookings"), F.col(den_name)))
    )


def metric_late_cancellation_rate(fct_bookings: DataFrame, dims: list[str] = BOOKING_DIMS[:2]) -> DataFrame:
    """Share of cancellation events after pick-up. A booking that only has the status 'cancelled' has no event."""
    return (
        fct_bookings.groupBy(*dims)
        .agg(F.count_if(F.col("has_cancellation")).alias("cancellation_events"),
             F.count_if(F.col("has_cancellation") & F.col("is_late_cancellation")).alias("late_cancellations"))
        .withColumn("late_cancellation_rate", ratio(F.col("late_cancellations"), F.col("cancellation_events")))
    )


def metric_avg_ticket(fct_bookings: DataFrame, dims: list[str] = BOOKING_DIMS) -> DataFrame:
    """Mean valid revenue per valid booking; cancellation events are not excluded."""
    return (
        fct_bookings.groupBy(*dims)
        .agg(F.count("valid_revenue_amount").alias("valid_bookings"),
             F.sum("valid_revenue_amount").alias("__sum"))
        .withColumn("avg_ticket", ratio(F.col("__sum"), F.col("valid_bookings")))
        .drop("__sum")
    )


def gross_booking_amount(fct_bookings: DataFrame, dims: list[str] = BOOKING_DIMS) -> DataFrame:
    """Gross booked value (every row, NULL amounts skipped) beside valid revenue."""
    return fct_bookings.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("bookings"),
        with_decimal38(F.sum("total_amount")).alias("gross_amount"),
        with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"),
    )


def revenue_share(fct_bookings: DataFrame, by: list[str]) -> DataFrame:
    """Valid revenue per group and its share of the fact's total valid revenue.

    The total is a one-row aggregate attached by broadcast.
    """
    grouped = fct_bookings.groupBy(*by).agg(with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"))
    total = fct_bookings.agg(F.sum("valid_revenue_amount").alias("__total"))
    return attach_scalars(grouped, total).withColumn(
        "revenue_share", ratio(F.col("valid_revenue"), F.col("__total"))).drop("__total")


def revenue_share_by_partner(fct_bookings: DataFrame) -> DataFrame:
    """Each partner's valid revenue and share; one row per partner_id with its name."""
    grouped = fct_bookings.groupBy("partner_id").agg(
        F.max("partner_name").alias("partner_name"),
        with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"))
    total = fct_bookings.agg(F.sum("valid_revenue_amount").alias("__total"))
    return attach_scalars(grouped, total).withColumn(
        "revenue_share", ratio(F.col("valid_revenue"), F.col("__total"))).drop("__total")


def metric_totals(fct_sessions: DataFrame, fct_bookings: DataFrame, ltv: DataFrame) -> DataFrame:
    """All six governed business metrics at total grain, in one row."""
    bookings = fct_bookings.agg(
        with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"),
        ratio(F.count_if(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate"),
        ratio(F.sum("valid_revenue_amount"), F.count("valid_revenue_amount")).alias("avg_ticket"),
    )
    sessions = fct_sessions.agg(
        ratio(F.count_if(F.col("has_booking")), F.count(F.lit(1))).alias("session_conversion"),
        ratio(F.count_if(F.col("has_booking")), F.count_if(F.col("has_search"))).alias("search_conversion"),
    )
    users = ltv.agg(with_decimal38(F.sum("observed_ltv")).alias("observed_ltv_total"))
    return attach_scalars(attach_scalars(bookings, sessions), users).select(
        "valid_revenue", "session_conversion", "search_conversion", "cancellation_rate", "avg_ticket",
        "observed_ltv_total")
