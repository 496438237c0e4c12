"""Marts written as tables for dashboards: conversion by segment and partner KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import with_decimal38
from rentlake.operators import attach_scalars
from rentlake.plans.analyses import funnel_counts
from rentlake.plans.metrics import is_cancelled, ratio


def agg_conversion_by_segment(fct_sessions: DataFrame) -> DataFrame:
    """The session funnel by country, device, channel and signed-in versus anonymous visitors."""
    segmented = fct_sessions.withColumn(
        "user_type", F.when(F.col("user_id").isNotNull(), F.lit("signed_in")).otherwise(F.lit("anonymous")))
    return funnel_counts(segmented, ["country", "device", "channel", "user_type"])


def _partner_measures(fct_bookings: DataFrame) -> DataFrame:
    return fct_bookings.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(is_cancelled()).alias("cancelled_bookings"),
        F.count_if(F.col("has_cancellation")).alias("cancellation_events"),
        F.count_if(F.col("is_late_cancellation")).alias("late_cancellations"),
        with_decimal38(F.sum("valid_revenue_amount")).alias("valid_revenue"),
        ratio(F.sum("valid_revenue_amount"), F.count("valid_revenue_amount")).alias("avg_ticket"),
    )


def agg_partner_kpis(dim_partners: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """Every partner of the dimension with bookings, valid revenue, cancellation rate, ticket and
    volume share (over all fact rows, unknown partners included)."""
    measures = _partner_measures(fct_bookings)
    all_rows = fct_bookings.agg(F.count(F.lit(1)).alias("__all"))
    joined = dim_partners.select("partner_id", "partner_name", "partner_tier", "partner_status").join(
        measures, "partner_id", "left")
    return (
        attach_scalars(joined, all_rows)
        .select(
            "partner_id", "partner_name", "partner_tier", "partner_status",
            F.coalesce(F.col("total_bookings"), F.lit(0).cast("long")).alias("total_bookings"),
            "valid_revenue",
            ratio(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate"),
            "avg_ticket",
            ratio(F.coalesce(F.col("total_bookings"), F.lit(0)), F.col("__all")).alias("volume_share"),
        )
    )


def agg_partner_operational_quality(fct_bookings: DataFrame) -> DataFrame:
    """Per partner_id in the fact (unknown partners included): bookings, cancellations, cancellation and
    late-cancellation rates, valid revenue and ticket."""
    return _partner_measures(fct_bookings).select(
        "partner_id", "total_bookings", "cancelled_bookings",
        ratio(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate"),
        "cancellation_events", "late_cancellations",
        ratio(F.col("late_cancellations"), F.col("cancellation_events")).alias("late_cancellation_rate"),
        "valid_revenue", "avg_ticket",
    )
