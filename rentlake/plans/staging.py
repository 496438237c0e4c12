"""Staging models: one clean, deduplicated row per natural key of each raw table.

Every raw table is a log of deliveries, so a key can arrive several times:
exact repeats, re-sent versions and late corrections. Staging keeps the newest
version (latest event time, then latest arrival, then the smallest remaining
columns so the choice is deterministic), normalizes casing and adds
two-valued quality flags. Flagged rows are kept except reversed searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag, lower_text, seconds_between, trim_spaces, upper_text
from rentlake.operators import dedup_latest

HIGH_AMOUNT = 15000
COMMISSION_RANGE = (0.05, 0.30)


def latest_sessions(raw: DataFrame) -> DataFrame:
    """Newest delivered version of each session, raw values and ``ingested_at`` kept."""
    return dedup_latest(raw, "session_id", ["started_at", "ingested_at"])


def clean_sessions(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Casing, timing flag and duration on already deduplicated raw session rows; ``keep``
    names extra columns passed through."""
    return latest.select(*keep,
        "session_id", "user_id", "started_at", "ended_at",
        lower_text("device").alias("device"),
        upper_text("country").alias("country"),
        lower_text("channel").alias("channel"),
        "page_views", "utm_source", "utm_campaign", "is_bot",
        flag(F.col("ended_at") < F.col("started_at")).alias("is_invalid_session_timing"),
        seconds_between("started_at", "ended_at").alias("session_duration_seconds"),
    )


def stage_sessions(raw: DataFrame) -> DataFrame:
    """Latest version per session_id; device and channel lower-cased, country upper-cased,
    nothing trimmed; timing flag and whole-second duration added; bots kept."""
    return clean_sessions(latest_sessions(raw))


def stage_searches(raw: DataFrame) -> DataFrame:
    """Latest version per search_id; locations trimmed of spaces and lower-cased, category
    lower-cased; a search whose latest version has reversed trip dates is dropped."""
    return stage_searches_from_latest(dedup_latest(raw, "search_id", ["searched_at", "ingested_at"]))


def stage_searches_from_latest(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaning and the reversed-trip filter on already deduplicated raw search rows; ``keep``
    names extra columns passed through."""
    return clean_searches(latest, keep).filter(~F.col("is_invalid_trip_dates"))


def clean_searches(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same cleaning with reversed trips flagged but kept."""
    return latest.select(*keep,
        "search_id", "session_id", "searched_at",
        lower_text(trim_spaces("pickup_location")).alias("pickup_location"),
        lower_text(trim_spaces("dropoff_location")).alias("dropoff_location"),
        "pickup_date", "dropoff_date",
        lower_text("car_category").alias("car_category"),
        "num_results", "partner_id_clicked", "price_shown",
        flag(F.col("dropoff_date") < F.col("pickup_date")).alias("is_invalid_trip_dates"),
    )


def latest_bookings(raw: DataFrame) -> DataFrame:
    """Newest delivered version of each booking, raw values and ``ingested_at`` kept."""
    return dedup_latest(raw, "booking_id", ["booked_at", "ingested_at"])


def clean_bookings(latest: DataFrame, high_amount: float = HIGH_AMOUNT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Casing and amount/date flags on already deduplicated raw booking rows; ``keep`` names
    extra columns passed through."""
    amount = F.col("total_amount")
    return latest.select(*keep,
        "booking_id", "session_id", "user_id", "partner_id", "booked_at",
        "pickup_date", "dropoff_date",
        lower_text(trim_spaces("pickup_location")).alias("pickup_location"),
        lower_text("car_category").alias("car_category"),
        "daily_rate", "total_amount",
        upper_text("currency").alias("currency"),
        lower_text("status").alias("status"),
        lower_text("payment_method").alias("payment_method"),
        flag(F.col("dropoff_date") < F.col("pickup_date")).alias("is_invalid_trip_dates"),
        flag(amount < 0).alias("is_negative_total_amount"),
        flag(amount == 0).alias("is_zero_total_amount"),
        flag(amount > F.lit(high_amount)).alias("is_high_total_amount"),
    )


def stage_bookings(raw: DataFrame, high_amount: float = HIGH_AMOUNT) -> DataFrame:
    """Latest version per booking_id; location trimmed and lower-cased; category, status and
    payment method lower-cased but not trimmed; currency upper-cased; four flags added."""
    return clean_bookings(latest_bookings(raw), high_amount)


def stage_cancellations(raw: DataFrame) -> DataFrame:
    """Latest version per cancellation_id; categories lower-cased; late flag when the
    cancellation came after pick-up (negative days)."""
    return clean_cancellations(dedup_latest(raw, "cancellation_id", ["cancelled_at", "ingested_at"]))


def clean_cancellations(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Casing and the late flag on already deduplicated raw cancellation rows; ``keep`` names
    extra columns passed through."""
    return latest.select(*keep,
        "cancellation_id", "booking_id", "cancelled_at",
        lower_text("reason").alias("reason"),
        lower_text("cancelled_by").alias("cancelled_by"),
        "refund_amount",
        lower_text("refund_status").alias("refund_status"),
        "days_before_pickup",
        flag(F.col("days_before_pickup") < 0).alias("is_late_cancellation"),
    )


def stage_partners(raw: DataFrame, commission_range: tuple[float, float] = COMMISSION_RANGE) -> DataFrame:
    """Current record per partner_id (latest of updated_at, else created_at); country
    upper-cased; tier, status and email lower-cased; commission flagged outside the range."""
    changed = F.coalesce(F.col("updated_at"), F.col("created_at"))
    latest = dedup_latest(raw, "partner_id", [changed], tiebreak=[c for c in raw.columns if c != "partner_id"])
    return clean_partners(latest, commission_range)


def clean_partners(latest: DataFrame, commission_range: tuple[float, float] = COMMISSION_RANGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Casing and the commission flag on already deduplicated raw partner rows; ``keep`` names
    extra columns passed through."""
    lo, hi = commission_range
    rate = F.col("commission_rate")
    return latest.select(*keep,
        "partner_id", "partner_name",
        upper_text("country").alias("country"),
        lower_text("tier").alias("tier"),
        lower_text("status").alias("status"),
        "commission_rate", "created_at", "updated_at",
        lower_text("contact_email").alias("contact_email"),
        flag(~rate.between(F.lit(str(lo)).cast("decimal(9,4)"), F.lit(str(hi)).cast("decimal(9,4)"))).alias("is_invalid_commission_rate"),
    )
