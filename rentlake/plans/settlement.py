"""Monthly commission statements, kept in a ledger whose earlier months never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import with_decimal38
from rentlake.operators import dedup_latest
from rentlake.plans import enrich, staging
from rentlake.sinks import overwrite_table, read_table, table_exists
from rentlake.sources import RawTables

MONTH = "close_month"


def _newest_of_month(raw: DataFrame, key: str, event_time: str) -> DataFrame:
    """The newest version of each record among those that arrived in the same month."""
    return dedup_latest(raw.withColumn("arrived", F.trunc("ingested_at", "month")), [key, "arrived"], [event_time, "ingested_at"])


def bookings_when_changed(raw: RawTables) -> DataFrame:
    """Booking facts as known at the close of each month in which something about the booking arrived.

    A cancellation concerns every booking that it ever named. Between these
    months a booking stays as it was, so quiet months cost nothing.
    """
    bookings = _newest_of_month(raw.bookings, "booking_id", "booked_at")
    cancellations = _newest_of_month(raw.cancellations, "cancellation_id", "cancelled_at")
    named = cancellations.filter("booking_id is not null").select("cancellation_id", "booking_id").distinct()
    # Versions of one month that lost to a newer one don't matter at any close.
    by_cancellation = named.join(cancellations.select("cancellation_id", F.col("arrived").alias(MONTH)), "cancellation_id")
    months = bookings.select("booking_id", F.col("arrived").alias(MONTH)).union(by_cancellation.select("booking_id", MONTH)).distinct()

    def at_close(versions: DataFrame, closes: DataFrame, key: str, event_time: str) -> DataFrame:
        known = versions.join(closes, key).filter(F.col("arrived") <= F.col(MONTH)).drop("arrived")
        return dedup_latest(known, [key, MONTH], [event_time, "ingested_at"])

    concerned = named.join(months, "booking_id").select("cancellation_id", MONTH).distinct()
    return enrich.collapsed_bookings(
        staging.clean_bookings(at_close(bookings, months, "booking_id", "booked_at"), keep=(MONTH,)),
        staging.stage_partners(raw.partners),
        staging.clean_cancellations(at_close(cancellations, concerned, "cancellation_id", "cancelled_at"), keep=(MONTH,)), by=(MONTH,))


def commission_statements(raw: RawTables) -> DataFrame:
    """What each partner owes for each month and currency: commission on new bookings, and corrections of earlier ones.

    The commission of a booking is its valid revenue times the partner's rate, and
    none once it is cancelled. A statement has the changes since the month before.
    They are ``new_commission`` for bookings made in the month and ``adjustments``
    for others. A booking that moves to another partner or currency is taken
    from one statement and added to the other.
    """
    due = F.when(~F.col("has_cancellation"), F.round(F.col("valid_revenue_amount") * F.col("commission_rate"), 2))
    states = bookings_when_changed(raw).select(
        "booking_id", MONTH, F.coalesce(F.trunc("booked_at", "month") == F.col(MONTH), F.lit(False)).alias("is_new"),
        F.struct("partner_id", "currency", with_decimal38(F.coalesce(due, F.lit(0))).alias("change")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("booking_id").orderBy(MONTH))
    taken_back = F.struct(before["partner_id"].alias("partner_id"), before["currency"].alias("currency"), with_decimal38(-before["change"]).alias("change"))
    entries = states.select("booking_id", MONTH, "is_new", F.when(before.isNull(), F.array("now")).otherwise(F.array(F.col("now"), taken_back)).alias("entries"))
    changes = (entries.select("booking_id", F.col(MONTH).alias("statement_month"), "is_new", F.inline("entries"))
               .groupBy("booking_id", "statement_month", "is_new", "partner_id", "currency").agg(F.sum("change").alias("change")).filter("change <> 0"))

    def total(condition: Column) -> Column:
        return with_decimal38(F.coalesce(F.sum(F.when(condition, F.col("change"))), F.lit(0)))

    return changes.groupBy("statement_month", "partner_id", "currency").agg(
        F.count("*").alias("changed_bookings"), total(F.col("is_new")).alias("new_commission"),
        total(~F.col("is_new")).alias("adjustments"), total(F.lit(True)).alias("amount_due"))


def close_months(raw: RawTables, ledger: str, through: dt.date | None = None) -> DataFrame:
    """Add the statements of months that the ledger doesn't have yet, up to ``through``, and return the ledger.

    Statements that are in the ledger stay as they were written, so closing a month again changes nothing.
    """
    spark = raw.bookings.sparkSession
    statements = commission_statements(raw)
    if through is not None:
        statements = statements.filter(F.col("statement_month") <= F.lit(through))
    if not table_exists(spark, ledger):
        overwrite_table(statements, ledger, "statement_month")
    else:
        closed = [r[0] for r in read_table(spark, ledger, statements.schema).select("statement_month").distinct().collect()]
        statements.filter(~F.col("statement_month").isin(closed)).write.mode("append").partitionBy("statement_month").parquet(ledger)
    return read_table(spark, ledger, statements.schema).select(statements.columns)
