"""Declared schemas of the five raw delivery tables and of the models built from them.

Raw tables are read with these schemas instead of inferring types, so a
malformed delivery fails the load rather than silently changing a type.
"""

from pyspark.sql import types as T

RAW_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("page_views", T.IntegerType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_SEARCHES = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("searched_at", T.TimestampNTZType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("dropoff_location", T.StringType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("dropoff_date", T.DateType()),
    T.StructField("car_category", T.StringType()),
    T.StructField("num_results", T.IntegerType()),
    T.StructField("partner_id_clicked", T.StringType()),
    T.StructField("price_shown", T.DecimalType(18, 2)),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_BOOKINGS = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("dropoff_date", T.DateType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("car_category", T.StringType()),
    T.StructField("daily_rate", T.DecimalType(18, 2)),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_CANCELLATIONS = T.StructType([
    T.StructField("cancellation_id", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("cancelled_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cancelled_by", T.StringType()),
    T.StructField("refund_amount", T.DecimalType(18, 2)),
    T.StructField("refund_status", T.StringType()),
    T.StructField("days_before_pickup", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_PARTNERS = T.StructType([
    T.StructField("partner_id", T.StringType()),
    T.StructField("partner_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("commission_rate", T.DecimalType(9, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("contact_email", T.StringType()),
])

RAW_SCHEMAS = {
    "raw_sessions": RAW_SESSIONS,
    "raw_searches": RAW_SEARCHES,
    "raw_bookings": RAW_BOOKINGS,
    "raw_cancellations": RAW_CANCELLATIONS,
    "raw_partners": RAW_PARTNERS,
}

# Natural key of each raw table.
RAW_KEYS = {
    "raw_sessions": "session_id",
    "raw_searches": "search_id",
    "raw_bookings": "booking_id",
    "raw_cancellations": "cancellation_id",
    "raw_partners": "partner_id",
}

# Column order of the session fact and its enriched source.
SESSION_FACT_COLUMNS = [
    "session_id", "user_id", "started_at", "ended_at", "channel", "device", "country",
    "page_views", "utm_source", "utm_campaign", "is_bot",
    "total_searches", "total_bookings", "has_search", "has_booking",
]

BOOKING_COLUMNS = [
    "booking_id", "session_id", "user_id", "partner_id", "booked_at", "pickup_date",
    "dropoff_date", "pickup_location", "car_category", "daily_rate", "total_amount",
    "currency", "booking_status", "payment_method",
]
BOOKING_FLAGS = [
    "is_invalid_trip_dates", "is_negative_total_amount", "is_zero_total_amount",
    "is_high_total_amount",
]
PARTNER_ATTRIBUTES = [
    "partner_name", "partner_country", "partner_tier", "partner_status", "commission_rate",
]
CANCELLATION_COLUMNS = [
    "cancellation_id", "cancelled_at", "cancellation_reason", "cancelled_by", "refund_amount",
    "refund_status", "days_before_pickup", "is_late_cancellation", "has_cancellation",
]
REVENUE_COLUMNS = ["is_valid_revenue_booking", "valid_revenue_amount"]

# Enriched bookings keep flags right after the booking columns; the fact moves them after
# the cancellation columns.
ENRICHED_BOOKING_COLUMNS = (
    BOOKING_COLUMNS + BOOKING_FLAGS + PARTNER_ATTRIBUTES + CANCELLATION_COLUMNS[:-1]
    + ["has_cancellation"] + REVENUE_COLUMNS
)
BOOKING_FACT_COLUMNS = (
    BOOKING_COLUMNS + PARTNER_ATTRIBUTES + CANCELLATION_COLUMNS + BOOKING_FLAGS + REVENUE_COLUMNS
)

DIM_USERS_COLUMNS = [
    "user_id", "first_session_at", "last_session_at", "total_sessions",
    "first_booking_at", "last_booking_at", "total_bookings",
]
DIM_PARTNERS_COLUMNS = [
    "partner_id", "partner_name", "partner_country", "partner_tier", "partner_status",
    "commission_rate", "created_at", "updated_at", "contact_email",
    "is_invalid_commission_rate", "is_active_partner",
]
