"""Hourly booking counts and amounts kept current from arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import hour_start, with_decimal38
from rentlake.sinks import in_partitions, overwrite_table, replace_partitions, table_exists
from rentlake.streaming.refresh import BOOKINGS, run_refresh

HOURLY_PARTITION = "booked_month"


def hourly_bookings(stg_bookings: DataFrame) -> DataFrame:
    """Bookings and gross amount per booked hour and currency of staged bookings."""
    return stg_bookings.groupBy(hour_start("booked_at").alias("booked_hour"), "currency").agg(
        F.count("booking_id").alias("bookings"),
        with_decimal38(F.sum("total_amount")).alias("gross_amount"),
    )


def _hourly_with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(HOURLY_PARTITION, F.trunc(F.col("booked_hour"), "month"))


def run_hourly_bookings(spark: SparkSession, source: str, keyed: str, hourly: str, checkpoint: str, journal: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep the hourly booking table current as booking records arrive.

    Each micro-batch is folded into the keyed booking table; the months it
    touched (where old and new versions of its bookings lie) are then
    re-aggregated from the keyed table and replace those months of the hourly
    table, so a later version moves a booking between hours exactly. ``journal``
    keeps the touched months of each batch, so that both tables agree even if the job
    stops between the two writes.
    """
    def refresh_months(touched: list) -> None:
        if not touched:
            return
        months = BOOKINGS.read(spark, keyed).filter(in_partitions(BOOKINGS.partition, touched))
        rows = _hourly_with_month(hourly_bookings(months))
        if not table_exists(spark, hourly):
            overwrite_table(rows, hourly, HOURLY_PARTITION)
        else:
            replace_partitions(spark, rows, hourly, HOURLY_PARTITION, touched, rows.schema)

    run_refresh(spark, source, keyed, checkpoint, BOOKINGS, refresh_months, max_files_per_trigger, journal)


def read_hourly_bookings(spark: SparkSession, hourly: str) -> DataFrame:
    schema = "booked_hour timestamp_ntz, currency string, bookings bigint, gross_amount decimal(38,2), " \
             f"{HOURLY_PARTITION} date"
    return spark.read.schema(schema).parquet(hourly).drop(HOURLY_PARTITION)
