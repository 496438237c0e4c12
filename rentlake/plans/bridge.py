"""From delivered booking value down to the revenue that counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag, upper_text, with_decimal38
from rentlake.plans.enrich import VALID_REVENUE_STATUSES

STEPS = ["superseded", "status", "partner", "dates", "missing_amount", "negative_amount", "zero_amount", "cancelled", "counted"]


def revenue_bridge(raw_bookings: DataFrame, fct_bookings: DataFrame) -> DataFrame:
    """Delivered booking rows and their amounts per currency, by the first rule that excludes them.

    'superseded' rows are repeats and older versions of a booking. Those left are
    excluded by status, inactive partner, reversed dates or amount, or were
    'cancelled'; the rest is 'counted'. The rows of all steps add up to the rows
    delivered.

    The fact has one row for each booking's newest version. So the superseded
    rows are all those delivered less these, and no version needs a rank.
    """
    def rules():
        yield "status", ~flag(F.col("booking_status").isin(*VALID_REVENUE_STATUSES))
        yield "partner", ~flag(F.col("partner_status") == "active")
        yield "dates", F.col("is_invalid_trip_dates")
        yield "missing_amount", F.col("total_amount").isNull()
        yield "negative_amount", F.col("is_negative_total_amount")
        yield "zero_amount", F.col("is_zero_total_amount")
        yield "cancelled", F.col("has_cancellation")

    step = F
    for name, excludes in rules():
        step = step.when(excludes, name)

    def totals(rows: DataFrame, step) -> DataFrame:
        return rows.groupBy(upper_text("currency").alias("currency"), step.alias("step")).agg(
            F.count("*").alias("delivered_rows"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount"))

    newest = totals(fct_bookings, step.otherwise("counted"))
    less = newest.select("currency", F.lit("superseded").alias("step"), -F.col("delivered_rows"), -F.col("amount"))
    summed = totals(raw_bookings, F.lit("superseded")).union(less).union(newest).groupBy("currency", "step").agg(
        F.sum("delivered_rows").alias("delivered_rows"), with_decimal38(F.sum("amount")).alias("amount"))
    number = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step")).cast("int")
    return summed.filter("delivered_rows > 0").select("currency", number.alias("step_number"), "step", "delivered_rows", "amount")
