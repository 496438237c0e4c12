"""How the users of each first-access month come back, book and pay in later months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import flag, with_decimal38
from rentlake.plans.enrich import non_bot

COUNTS = ["active_users", "booking_users", "new_repeaters", "revenue"]


def _month_number(c: str | Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def user_months(stg_sessions: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """What each user did in each month: whether they had a session, how many bookings, and the revenue that counts."""
    visits = non_bot(stg_sessions).select("user_id", F.col("started_at").alias("at"), F.lit(1).alias("visited"))
    counted = F.when(~flag(F.col("has_cancellation")), F.col("valid_revenue_amount"))
    booked = fct_bookings.select("user_id", F.col("booked_at").alias("at"), F.lit(1).alias("bookings"), counted.alias("revenue"))
    return visits.unionByName(booked, allowMissingColumns=True).filter("user_id is not null and at is not null").groupBy(
        "user_id", F.trunc("at", "month").alias("month")).agg(
        F.max("visited").alias("visited"), F.coalesce(F.sum("bookings"), F.lit(0)).alias("bookings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def user_retention(stg_sessions: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """For each month of first access and each month since: users who visit, who book, and who have booked twice by
    then, with the revenue so far.

    Every month up to the last one in the data has a row. Bookings from before the
    user's first session count as made in its month, but only towards the running
    figures.

    Records are summed up per user and month first, so no task sees more than the
    months of a user, however much they did.
    """
    by_user = Window.partitionBy("user_id")
    so_far = F.sum("bookings").over(by_user.orderBy("month"))
    first = F.min(F.when(F.col("visited") == 1, F.col("month"))).over(by_user)
    months = user_months(stg_sessions, fct_bookings).select(
        "*", first.alias("cohort_month"), ((so_far >= 2) & (so_far - F.col("bookings") < 2)).alias("repeats")).filter("cohort_month is not null")
    month = F.greatest("month", "cohort_month")
    since = (_month_number(month) - _month_number("cohort_month")).alias("months_since")
    in_cohort = F.col("month") >= F.col("cohort_month")
    did = months.groupBy("cohort_month", since).agg(
        F.count("visited").alias("active_users"), F.count_if(in_cohort & (F.col("bookings") > 0)).alias("booking_users"),
        F.count_if("repeats").alias("new_repeaters"), F.sum("revenue").alias("revenue"))

    # One row per calendar month from here on. Everyone has a session in their first month, so active_users is then the cohort's size.
    last = non_bot(stg_sessions).select(F.col("started_at").alias("at")).union(fct_bookings.select("booked_at")).agg(F.max("at").alias("last"))
    cohorts = did.filter("months_since = 0").select("cohort_month", F.col("active_users").alias("users"))
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort_month", "users", F.explode(
        F.sequence(F.lit(0), _month_number("last") - _month_number("cohort_month"))).alias("months_since"))
    until = Window.partitionBy("cohort_month").orderBy("months_since")
    filled = grid.join(did, ["cohort_month", "months_since"], "left").fillna(0, COUNTS)
    return filled.select("cohort_month", "months_since", "users", "active_users", "booking_users",
                         F.sum("new_repeaters").over(until).alias("repeat_users"),
                         with_decimal38(F.sum("revenue").over(until)).alias("cumulative_revenue"))
