"""How visitors respond to what their searches show them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_STEP = 50


def price_response(fct_sessions: DataFrame, stg_searches: DataFrame, stg_bookings: DataFrame) -> DataFrame:
    """Clicks and bookings per search, by car category and price band.

    ``price_from`` is where a band of 50 begins. Only searches with a price in
    known sessions of people count. A search counts as booked when a car of its
    category was booked in its session.

    Searches are counted per session before anything is joined, so a session with
    very many of them joins as a few rows.
    """
    per_session = stg_searches.filter("price_shown is not null and session_id is not null").groupBy(
        "session_id", "car_category", (F.floor(F.col("price_shown") / PRICE_STEP) * PRICE_STEP).cast("long").alias("price_from")).agg(
        F.count("*").alias("searches"), F.count("partner_id_clicked").alias("clicks"))
    booked = stg_bookings.select("session_id", "car_category").distinct().withColumn("booked", F.lit(True))
    known = per_session.join(fct_sessions.select("session_id"), "session_id", "left_semi").join(booked, ["session_id", "car_category"], "left")
    bands = known.groupBy("car_category", "price_from").agg(
        F.sum("searches").alias("searches"), F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("booked"), F.col("searches")).otherwise(0)).alias("booked_searches"))
    return bands.withColumn("click_rate", F.col("clicks") / F.col("searches")).withColumn("booking_rate", F.col("booked_searches") / F.col("searches"))
