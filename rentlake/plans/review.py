"""Bookings and sessions that deserve a look by a person, with the signals that speak against them."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions import epoch_micros, flag, with_decimal38
from rentlake.operators import attach_scalars, range_counts
from rentlake.plans.analyses import BOT_THRESHOLD, BOT_WINDOW_SECONDS

FRAUD_SIGNALS = ["from_bot_session", "high_amount", "refund_above_total", "refund_after_pickup", "repeated_refund"]
BOT_SIGNALS = ["search_burst", "fast_searches", "many_page_views"]
# From so many searches on, a pace of less than so many seconds a search is a machine's.
FAST_SEARCHES, FAST_SECONDS = 10, 10


def _number_true(signals: list[str]) -> Column:
    return reduce(add, [F.col(s).cast("int") for s in signals])


def fraud_review_queue(stg_bookings: DataFrame, stg_sessions: DataFrame, stg_cancellations: DataFrame) -> DataFrame:
    """Bookings with at least one sign of fraud: each sign, their number, and what was refunded.

    ``from_bot_session``: the booking was made in a session labelled as a bot's.
    ``high_amount``: the total is above the limit of staging. ``refund_above_total``:
    a refund, paid or not, is greater than the total. Of paid refunds,
    ``refund_after_pickup`` tells that one came with a cancellation after pick-up,
    and ``repeated_refund`` that there were several.
    """
    paid = flag((F.col("refund_status") == "processed") & (F.col("refund_amount") > 0))
    refunds = stg_cancellations.filter("booking_id is not null").groupBy("booking_id").agg(
        F.max("refund_amount").alias("greatest"), F.count_if(paid).alias("paid"),
        F.count_if(paid & F.col("is_late_cancellation")).alias("paid_late"),
        F.sum(F.when(paid, F.col("refund_amount"))).alias("refunded"))
    bots = stg_sessions.filter("is_bot").select("session_id", F.lit(True).alias("by_bot"))
    judged = stg_bookings.join(bots, "session_id", "left").join(refunds, "booking_id", "left").select(
        "booking_id", "partner_id", "total_amount",
        flag(F.col("by_bot")).alias("from_bot_session"),
        F.col("is_high_total_amount").alias("high_amount"),
        flag(F.col("greatest") > F.col("total_amount")).alias("refund_above_total"),
        flag(F.col("paid_late") > 0).alias("refund_after_pickup"),
        flag(F.col("paid") > 1).alias("repeated_refund"),
        with_decimal38(F.coalesce("refunded", F.lit(0))).alias("refunded_amount"))
    return judged.withColumn("signals", _number_true(FRAUD_SIGNALS)).filter("signals > 0").select(
        "booking_id", "partner_id", "total_amount", *FRAUD_SIGNALS, "signals", "refunded_amount")


def score_bot_sessions(stg_sessions: DataFrame, stg_searches: DataFrame) -> DataFrame:
    """Every session with three signs of a bot and the share of them that is true.

    ``search_burst``: more than 50 searches within five minutes. ``fast_searches``:
    at least ten searches, on average less than ten seconds apart.
    ``many_page_views``: more than two standard deviations above the mean of all
    sessions. The upstream label ``is_bot`` is shown beside them and changes nothing.
    """
    # One row per session and search time comes out of the window counts, so a crawler's session is summed up in parts.
    pace = range_counts(stg_searches, "session_id", "searched_at", BOT_WINDOW_SECONDS).groupBy("session_id").agg(
        F.sum("at_start").alias("searches"), F.max("in_window").alias("densest"),
        (epoch_micros(F.max("window_start")) - epoch_micros(F.min("window_start"))).alias("micros"))
    usual = stg_sessions.agg((F.avg("page_views") + 2 * F.stddev_samp("page_views")).alias("many"))
    fast = (F.col("searches") >= FAST_SEARCHES) & (F.col("micros") < FAST_SECONDS * 1_000_000 * (F.col("searches") - 1))
    signals = attach_scalars(stg_sessions.select("session_id", "is_bot", "page_views").join(pace, "session_id", "left"), usual).select(
        "session_id", "is_bot", flag(F.col("densest") > BOT_THRESHOLD).alias("search_burst"), flag(fast).alias("fast_searches"),
        flag(F.col("page_views") > F.col("many")).alias("many_page_views"))
    return signals.withColumn("bot_score", _number_true(BOT_SIGNALS) / F.lit(3))
