"""Business analyses over the facts: funnel, top partners, cohort value, bot bursts, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag, money_avg_half_up, month_start, pct_half_up, with_decimal38
from rentlake.operators import attach_scalars, range_counts, zscore_outliers

BOT_WINDOW_SECONDS = 300
BOT_THRESHOLD = 50


def stage_counts(fct_sessions: DataFrame, dims: list[str]) -> DataFrame:
    """Sessions, sessions with a search and sessions with a booking per group."""
    return fct_sessions.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("has_search")).alias("sessions_with_search"),
        F.count_if(F.col("has_booking")).alias("sessions_with_booking"),
    )


def conversion_rates(counts: DataFrame) -> DataFrame:
    """``stage_counts`` with the three conversion rates (percent, exact half-up to two decimals,
    NULL on a zero denominator)."""
    return (
        counts.withColumn("session_to_search_rate_pct", pct_half_up("sessions_with_search", "total_sessions"))
        .withColumn("search_to_booking_rate_pct", pct_half_up("sessions_with_booking", "sessions_with_search"))
        .withColumn("session_to_booking_rate_pct", pct_half_up("sessions_with_booking", "total_sessions"))
    )


def funnel_counts(fct_sessions: DataFrame, dims: list[str]) -> DataFrame:
    """The conversion funnel per group: counts of its stages and the rates between them."""
    return conversion_rates(stage_counts(fct_sessions, dims))


def funnel_by_country_device(fct_sessions: DataFrame) -> DataFrame:
    """Conversion funnel of non-bot sessions by country and device, biggest groups first.

    Stages are not nested: a booking needs no search, so search-to-booking can exceed 100.
    """
    return funnel_counts(fct_sessions, ["country", "device"]).orderBy(
        F.col("total_sessions").desc(), F.col("country").asc_nulls_last(), F.col("device").asc_nulls_last()
    )


def trailing_days_filter(fct_bookings: DataFrame, ts: str, days: int) -> DataFrame:
    """Rows whose date lies in the last ``days`` calendar dates of the data, inclusive.

    The anchor is the latest date over all rows, found by a one-row aggregate
    attached to every row by broadcast.
    """
    anchor = fct_bookings.agg(F.max(F.to_date(ts)).alias("__anchor"))
    return (
        attach_scalars(fct_bookings, anchor)
        .filter(F.to_date(ts) >= F.date_sub(F.col("__anchor"), days - 1))
        .drop("__anchor")
    )


def top_partners_by_revenue(fct_bookings: DataFrame, days: int = 90, k: int = 10) -> DataFrame:
    """Top-k partners by valid, uncancelled revenue over the last ``days`` dates of the data."""
    recent = trailing_days_filter(fct_bookings, "booked_at", days).filter(
        ~flag(F.col("has_cancellation")) & F.col("valid_revenue_amount").isNotNull()
    )
    grouped = recent.groupBy("partner_id", "partner_name", "partner_country", "partner_tier").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        with_decimal38(F.sum("valid_revenue_amount")).alias("total_revenue"),
    )
    return (
        grouped.withColumn("avg_booking_value", money_avg_half_up("total_revenue", "total_bookings"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("total_bookings").desc(),
                 F.col("partner_id").asc_nulls_last())
        .limit(k)
    )


def observed_ltv(dim_users: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """(user_id, first_session_at, observed_ltv) for users with a non-bot session: the sum of
    their valid revenue from bookings without a cancellation event, 0.00 when none."""
    revenue = (
        fct_bookings.filter(~flag(F.col("has_cancellation")) & F.col("valid_revenue_amount").isNotNull()
                            & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("valid_revenue_amount").alias("__ltv"))
    )
    return (
        dim_users.filter(F.col("first_session_at").isNotNull())
        .select("user_id", "first_session_at")
        .join(revenue, "user_id", "left")
        .select("user_id", "first_session_at",
                with_decimal38(F.coalesce(F.col("__ltv"), F.lit(0))).alias("observed_ltv"))
    )


def cohort_ltv(dim_users: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """Observed lifetime value per month of first non-bot session."""
    users = observed_ltv(dim_users, fct_bookings)
    return (
        users.groupBy(month_start("first_session_at").alias("first_access_cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            with_decimal38(F.sum("observed_ltv")).alias("cohort_total_ltv"),
            F.count_if(F.col("observed_ltv") > 0).alias("__with_revenue"),
        )
        .withColumn("avg_ltv_per_user", money_avg_half_up("cohort_total_ltv", "total_users"))
        .withColumn("pct_users_with_revenue", pct_half_up("__with_revenue", "total_users"))
        .drop("__with_revenue")
        .orderBy(F.col("first_access_cohort_month").asc_nulls_last())
    )


def search_window_counts(stg_searches: DataFrame, width_seconds: int = BOT_WINDOW_SECONDS) -> DataFrame:
    """Per session and distinct search time t: searches at t and searches in [t, t + width]."""
    return range_counts(stg_searches, "session_id", "searched_at", width_seconds).select(
        "session_id", "window_start",
        F.col("at_start").alias("searches_at_start"),
        F.col("in_window").alias("searches_in_window"),
    )


def suspected_bot_sessions(stg_searches: DataFrame, stg_sessions: DataFrame, count: str = "pairs",
                           threshold: int = BOT_THRESHOLD, width_seconds: int = BOT_WINDOW_SECONDS) -> DataFrame:
    """Sessions whose searches burst above ``threshold`` within ``width_seconds``.

    ``count='pairs'`` scores a start time t by (searches at t) x (searches in
    [t, t + width]), which inflates ties; ``count='events'`` scores it by the
    searches in the window alone. Bot sessions are included.
    """
    if count not in ("pairs", "events"):
        raise ValueError("count must be 'pairs' or 'events'")
    windows = search_window_counts(stg_searches, width_seconds)
    score = (F.col("searches_at_start") * F.col("searches_in_window")) if count == "pairs" else F.col("searches_in_window")
    peaks = (
        windows.withColumn("__c", score.cast("long"))
        .groupBy("session_id")
        .agg(F.max("__c").alias("max_searches_in_5min"),
             F.min(F.when(F.col("__c") > threshold, F.col("window_start"))).alias("first_suspicious_window_start"))
        .filter(F.col("max_searches_in_5min") > threshold)
    )
    totals = (
        stg_searches.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("total_searches_in_session"),
             F.min("searched_at").alias("first_search_at"), F.max("searched_at").alias("last_search_at"))
    )
    attrs = stg_sessions.select("session_id", "user_id", "country", "device", "channel", "is_bot")
    return (
        peaks.join(totals, "session_id", "inner")
        .join(attrs, "session_id", "left")
        .select("session_id", "user_id", "country", "device", "channel", "is_bot",
                "total_searches_in_session", "max_searches_in_5min", "first_suspicious_window_start",
                "first_search_at", "last_search_at")
        .orderBy(F.col("max_searches_in_5min").desc(), F.col("total_searches_in_session").desc(),
                 F.col("session_id").asc_nulls_last())
    )


def partner_cancellation_outliers(fct_bookings: DataFrame, k: float = 2.0) -> DataFrame:
    """Per-partner cancellation rate against all partners, with z-score and a > k sigma flag.

    Cancelled means status 'cancelled' or a cancellation event. Statistics are
    unweighted over the rounded partner rates and use the sample deviation.
    """
    cancelled = (F.col("booking_status") == "cancelled") | F.col("has_cancellation")
    rates = (
        fct_bookings.groupBy("partner_id", "partner_name", "partner_country", "partner_tier")
        .agg(F.count(F.lit(1)).alias("total_bookings"), F.count_if(flag(cancelled)).alias("cancelled_bookings"))
        .withColumn("cancellation_rate_pct", pct_half_up("cancelled_bookings", "total_bookings"))
    )
    return (
        zscore_outliers(rates, "cancellation_rate_pct", k, prefix="cancellation_rate_pct")
        .withColumnRenamed("is_outlier", "is_outlier_gt_2sigma")
        .select("partner_id", "partner_name", "partner_country", "partner_tier", "total_bookings",
                "cancelled_bookings", "cancellation_rate_pct", "avg_cancellation_rate_pct",
                "stddev_cancellation_rate_pct", "z_score", "is_outlier_gt_2sigma")
        .orderBy(F.col("is_outlier_gt_2sigma").desc(), F.col("cancellation_rate_pct").desc_nulls_last(),
                 F.col("total_bookings").desc(), F.col("partner_id").asc_nulls_last())
    )
