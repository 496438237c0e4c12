"""Reference SQL for DuckDB over the raw tables, registered as views under their names.

Each constant states, independently of the Spark plans, what one job returns;
the tests run both and compare. Building blocks are common table expressions
for the models; each query constant is a complete statement.
"""

from __future__ import annotations

import re as _re


def pct(n: str, d: str) -> str:
    """100 n / d rounded half up to two decimals with integer arithmetic; NULL when d = 0."""
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(((20000 * ({n}) + ({d})) // (2 * ({d}))) AS DOUBLE) / 100 END)"


def money_avg(total: str, n: str) -> str:
    """total / n rounded half away from zero to two decimals, as DECIMAL(38,2)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"((2 * abs({cents}) + ({n})) // (2 * ({n})))"
    return (f"(CASE WHEN ({n}) <> 0 THEN CAST(CAST(sign({cents}) * {q} AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(38,2)) END)")


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


STG_SESSIONS = f"""
stg_sessions AS (
  SELECT session_id, user_id, started_at, ended_at, lower(device) AS device, upper(country) AS country,
         lower(channel) AS channel, page_views, utm_source, utm_campaign, is_bot,
         coalesce(ended_at < started_at, false) AS is_invalid_session_timing,
         CASE WHEN ended_at >= started_at THEN CAST(date_diff('second', started_at, ended_at) AS BIGINT) END
           AS session_duration_seconds
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY started_at DESC NULLS LAST,
          ingested_at DESC NULLS LAST,
          {_asc("user_id, ended_at, device, country, channel, page_views, utm_source, utm_campaign, is_bot")}) AS rn
        FROM raw_sessions)
  WHERE rn = 1)"""

STG_SEARCHES = f"""
stg_searches AS (
  SELECT search_id, session_id, searched_at, lower(trim(pickup_location, ' ')) AS pickup_location,
         lower(trim(dropoff_location, ' ')) AS dropoff_location, pickup_date, dropoff_date,
         lower(car_category) AS car_category, num_results, partner_id_clicked, price_shown,
         false AS is_invalid_trip_dates
  FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY searched_at DESC NULLS LAST,
          ingested_at DESC NULLS LAST,
          {_asc("session_id, pickup_location, dropoff_location, pickup_date, dropoff_date, car_category, "
                "num_results, partner_id_clicked, price_shown")}) AS rn
        FROM raw_searches)
  WHERE rn = 1 AND NOT coalesce(dropoff_date < pickup_date, false))"""

STG_BOOKINGS = f"""
stg_bookings AS (
  SELECT booking_id, session_id, user_id, partner_id, booked_at, pickup_date, dropoff_date,
         lower(trim(pickup_location, ' ')) AS pickup_location, lower(car_category) AS car_category,
         daily_rate, total_amount, upper(currency) AS currency, lower(status) AS status,
         lower(payment_method) AS payment_method,
         coalesce(dropoff_date < pickup_date, false) AS is_invalid_trip_dates,
         coalesce(total_amount < 0, false) AS is_negative_total_amount,
         coalesce(total_amount = 0, false) AS is_zero_total_amount,
         coalesce(total_amount > 15000, false) AS is_high_total_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at DESC NULLS LAST,
          ingested_at DESC NULLS LAST,
          {_asc("session_id, user_id, partner_id, pickup_date, dropoff_date, pickup_location, car_category, "
                "daily_rate, total_amount, currency, status, payment_method")}) AS rn
        FROM raw_bookings)
  WHERE rn = 1)"""

STG_CANCELLATIONS = f"""
stg_cancellations AS (
  SELECT cancellation_id, booking_id, cancelled_at, lower(reason) AS reason, lower(cancelled_by) AS cancelled_by,
         refund_amount, lower(refund_status) AS refund_status, days_before_pickup,
         coalesce(days_before_pickup < 0, false) AS is_late_cancellation
  FROM (SELECT *, row_number() OVER (PARTITION BY cancellation_id ORDER BY cancelled_at DESC NULLS LAST,
          ingested_at DESC NULLS LAST,
          {_asc("booking_id, reason, cancelled_by, refund_amount, refund_status, days_before_pickup")}) AS rn
        FROM raw_cancellations)
  WHERE rn = 1)"""

STG_PARTNERS = f"""
stg_partners AS (
  SELECT partner_id, partner_name, upper(country) AS country, lower(tier) AS tier, lower(status) AS status,
         commission_rate, created_at, updated_at, lower(contact_email) AS contact_email,
         coalesce(NOT (commission_rate BETWEEN 0.05 AND 0.30), false) AS is_invalid_commission_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST,
          {_asc("partner_name, country, tier, status, commission_rate, created_at, updated_at, contact_email")}) AS rn
        FROM raw_partners)
  WHERE rn = 1)"""

INT_SESSIONS = """
int_sessions_enriched AS (
  SELECT s.session_id, s.user_id, s.started_at, s.ended_at, s.channel, s.device, s.country, s.page_views,
         s.utm_source, s.utm_campaign, s.is_bot,
         CAST(coalesce(q.n, 0) AS BIGINT) AS total_searches, CAST(coalesce(b.n, 0) AS BIGINT) AS total_bookings,
         coalesce(q.n, 0) > 0 AS has_search, coalesce(b.n, 0) > 0 AS has_booking
  FROM stg_sessions s
  LEFT JOIN (SELECT session_id, count(*) AS n FROM stg_searches GROUP BY session_id) q ON q.session_id = s.session_id
  LEFT JOIN (SELECT session_id, count(*) AS n FROM stg_bookings GROUP BY session_id) b ON b.session_id = s.session_id
  WHERE NOT coalesce(s.is_bot, false)),
fct_sessions AS (SELECT * FROM int_sessions_enriched)"""

_VALID = ("coalesce(bp.booking_status IN ('confirmed', 'completed') AND bp.partner_status = 'active' "
          "AND NOT bp.is_invalid_trip_dates AND NOT bp.is_negative_total_amount AND NOT bp.is_zero_total_amount, false)")

BOOKING_FACT_COLS = (
    "booking_id, session_id, user_id, partner_id, booked_at, pickup_date, dropoff_date, pickup_location, "
    "car_category, daily_rate, total_amount, currency, booking_status, payment_method, partner_name, "
    "partner_country, partner_tier, partner_status, commission_rate, cancellation_id, cancelled_at, "
    "cancellation_reason, cancelled_by, refund_amount, refund_status, days_before_pickup, is_late_cancellation, "
    "has_cancellation, is_invalid_trip_dates, is_negative_total_amount, is_zero_total_amount, "
    "is_high_total_amount, is_valid_revenue_booking, valid_revenue_amount"
)

INT_BOOKINGS = f"""
bookings_partnered AS (
  SELECT b.booking_id, b.session_id, b.user_id, b.partner_id, b.booked_at, b.pickup_date, b.dropoff_date,
         b.pickup_location, b.car_category, b.daily_rate, b.total_amount, b.currency, b.status AS booking_status,
         b.payment_method, b.is_invalid_trip_dates, b.is_negative_total_amount, b.is_zero_total_amount,
         b.is_high_total_amount, p.partner_name, p.country AS partner_country, p.tier AS partner_tier,
         p.status AS partner_status, p.commission_rate
  FROM stg_bookings b LEFT JOIN stg_partners p ON p.partner_id = b.partner_id),
int_bookings_enriched AS (
  SELECT bp.*, c.cancellation_id, c.cancelled_at, c.reason AS cancellation_reason, c.cancelled_by,
         c.refund_amount, c.refund_status, c.days_before_pickup, c.is_late_cancellation,
         c.cancellation_id IS NOT NULL AS has_cancellation,
         {_VALID} AS is_valid_revenue_booking,
         CASE WHEN {_VALID} THEN bp.total_amount END AS valid_revenue_amount
  FROM bookings_partnered bp LEFT JOIN stg_cancellations c ON c.booking_id = bp.booking_id),
fct_bookings AS (
  SELECT {BOOKING_FACT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY cancelled_at DESC NULLS LAST,
                                 cancellation_id ASC NULLS LAST) AS rn
    FROM int_bookings_enriched) WHERE rn = 1)"""

DIM_USERS = """
dim_users_sessions AS (
  SELECT user_id, min(started_at) AS f, max(started_at) AS l, count(*) AS n FROM stg_sessions
  WHERE NOT coalesce(is_bot, false) AND user_id IS NOT NULL GROUP BY user_id),
dim_users_bookings AS (
  SELECT user_id, min(booked_at) AS f, max(booked_at) AS l, count(*) AS n FROM stg_bookings
  WHERE user_id IS NOT NULL GROUP BY user_id),
dim_users AS (
  SELECT coalesce(s.user_id, b.user_id) AS user_id, s.f AS first_session_at, s.l AS last_session_at,
         CAST(coalesce(s.n, 0) AS BIGINT) AS total_sessions, b.f AS first_booking_at, b.l AS last_booking_at,
         CAST(coalesce(b.n, 0) AS BIGINT) AS total_bookings
  FROM dim_users_sessions s FULL JOIN dim_users_bookings b ON s.user_id = b.user_id)"""

DIM_PARTNERS = """
dim_partners AS (
  SELECT partner_id, partner_name, country AS partner_country, tier AS partner_tier, status AS partner_status,
         commission_rate, created_at, updated_at, contact_email, is_invalid_commission_rate,
         coalesce(status = 'active', false) AS is_active_partner
  FROM stg_partners)"""

ALL_MODELS = ",".join([STG_SESSIONS, STG_SEARCHES, STG_BOOKINGS, STG_CANCELLATIONS, STG_PARTNERS,
                       INT_SESSIONS, INT_BOOKINGS, DIM_USERS, DIM_PARTNERS])


def query(body: str, extra_ctes: str = "") -> str:
    """A full statement: every model as a CTE, optional further CTEs (each starting with a
    comma), then ``body``."""
    return f"WITH {ALL_MODELS}{extra_ctes}\n{body}"


STAGE_SESSIONS_SQL = query("SELECT * FROM stg_sessions")
STAGE_SEARCHES_SQL = query("SELECT * FROM stg_searches")
STAGE_BOOKINGS_SQL = query("SELECT * FROM stg_bookings")
STAGE_CANCELLATIONS_SQL = query("SELECT * FROM stg_cancellations")
STAGE_PARTNERS_SQL = query("SELECT * FROM stg_partners")
ENRICH_SESSIONS_SQL = query("SELECT * FROM int_sessions_enriched")
ENRICH_BOOKINGS_SQL = query(
    "SELECT booking_id, session_id, user_id, partner_id, booked_at, pickup_date, dropoff_date, pickup_location, "
    "car_category, daily_rate, total_amount, currency, booking_status, payment_method, is_invalid_trip_dates, "
    "is_negative_total_amount, is_zero_total_amount, is_high_total_amount, partner_name, partner_country, "
    "partner_tier, partner_status, commission_rate, cancellation_id, cancelled_at, cancellation_reason, "
    "cancelled_by, refund_amount, refund_status, days_before_pickup, is_late_cancellation, has_cancellation, "
    "is_valid_revenue_booking, valid_revenue_amount FROM int_bookings_enriched")
LOAD_FCT_SESSIONS_FULL_SQL = query("SELECT * FROM fct_sessions")
LOAD_FCT_BOOKINGS_FULL_SQL = query("SELECT * FROM fct_bookings")
BUILD_DIM_USERS_SQL = query("SELECT * FROM dim_users")
BUILD_DIM_PARTNERS_SQL = query("SELECT * FROM dim_partners")


def funnel_body(dims: str, source: str = "fct_sessions") -> str:
    """Funnel counts and rates per group of ``dims`` over ``source``."""
    return f"""
SELECT {dims}, total_sessions, sessions_with_search, sessions_with_booking,
       {pct("sessions_with_search", "total_sessions")} AS session_to_search_rate_pct,
       {pct("sessions_with_booking", "sessions_with_search")} AS search_to_booking_rate_pct,
       {pct("sessions_with_booking", "total_sessions")} AS session_to_booking_rate_pct
FROM (SELECT {dims}, CAST(count(*) AS BIGINT) AS total_sessions,
             CAST(count(*) FILTER (WHERE has_search) AS BIGINT) AS sessions_with_search,
             CAST(count(*) FILTER (WHERE has_booking) AS BIGINT) AS sessions_with_booking
      FROM {source} GROUP BY {dims})"""


FUNNEL_BY_COUNTRY_DEVICE_SQL = query(
    funnel_body("country, device")
    + "\nORDER BY total_sessions DESC, country ASC NULLS LAST, device ASC NULLS LAST")

TOP_PARTNERS_REVENUE_90D_SQL = query(f"""
SELECT partner_id, partner_name, partner_country, partner_tier, total_bookings, total_revenue,
       {money_avg("total_revenue", "total_bookings")} AS avg_booking_value
FROM (SELECT partner_id, partner_name, partner_country, partner_tier, CAST(count(*) AS BIGINT) AS total_bookings,
             CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) AS total_revenue
      FROM fct_bookings, anchor
      WHERE CAST(booked_at AS DATE) >= a - 89 AND NOT has_cancellation AND valid_revenue_amount IS NOT NULL
      GROUP BY partner_id, partner_name, partner_country, partner_tier)
ORDER BY total_revenue DESC NULLS LAST, total_bookings DESC, partner_id ASC NULLS LAST
LIMIT 10""", ", anchor AS (SELECT max(CAST(booked_at AS DATE)) AS a FROM fct_bookings)")

OBSERVED_LTV_CTE = """, user_ltv AS (
  SELECT u.user_id, u.first_session_at, CAST(coalesce(r.s, 0) AS DECIMAL(38,2)) AS observed_ltv
  FROM dim_users u LEFT JOIN (
    SELECT user_id, sum(valid_revenue_amount) AS s FROM fct_bookings
    WHERE NOT has_cancellation AND valid_revenue_amount IS NOT NULL GROUP BY user_id) r ON r.user_id = u.user_id
  WHERE u.first_session_at IS NOT NULL)"""

METRIC_OBSERVED_LTV_SQL = query("SELECT user_id, first_session_at, observed_ltv FROM user_ltv", OBSERVED_LTV_CTE)

COHORT_LTV_SQL = query(f"""
SELECT first_access_cohort_month, total_users, cohort_total_ltv,
       {money_avg("cohort_total_ltv", "total_users")} AS avg_ltv_per_user,
       {pct("with_revenue", "total_users")} AS pct_users_with_revenue
FROM (SELECT date_trunc('month', first_session_at) AS first_access_cohort_month,
             CAST(count(*) AS BIGINT) AS total_users,
             CAST(sum(observed_ltv) AS DECIMAL(38,2)) AS cohort_total_ltv,
             count(*) FILTER (WHERE observed_ltv > 0) AS with_revenue
      FROM user_ltv GROUP BY 1)
ORDER BY first_access_cohort_month""", OBSERVED_LTV_CTE)

# Brute-force window counts: a self-join of each (session, distinct time) with the session's searches.
SEARCH_WINDOWS_CTE = """, timed AS (
  SELECT session_id, searched_at FROM stg_searches WHERE session_id IS NOT NULL AND searched_at IS NOT NULL),
at_start AS (SELECT session_id, searched_at AS t, count(*) AS k FROM timed GROUP BY 1, 2),
windows AS (
  SELECT a.session_id, a.t, a.k, count(*) AS n
  FROM at_start a JOIN timed s
    ON s.session_id = a.session_id AND s.searched_at >= a.t AND s.searched_at <= a.t + INTERVAL 5 MINUTE
  GROUP BY 1, 2, 3)"""

SEARCH_WINDOW_COUNTS_SQL = query(
    "SELECT session_id, t AS window_start, CAST(k AS BIGINT) AS searches_at_start, "
    "CAST(n AS BIGINT) AS searches_in_window FROM windows", SEARCH_WINDOWS_CTE)


def _bot_sessions(score: str) -> str:
    return query(f"""
SELECT p.session_id, s.user_id, s.country, s.device, s.channel, s.is_bot,
       t.total_searches_in_session, p.max_searches_in_5min, p.first_suspicious_window_start,
       t.first_search_at, t.last_search_at
FROM (SELECT session_id, CAST(max({score}) AS BIGINT) AS max_searches_in_5min,
             min(t) FILTER (WHERE {score} > 50) AS first_suspicious_window_start
      FROM windows GROUP BY session_id HAVING max({score}) > 50) p
JOIN (SELECT session_id, CAST(count(*) AS BIGINT) AS total_searches_in_session,
             min(searched_at) AS first_search_at, max(searched_at) AS last_search_at
      FROM stg_searches GROUP BY session_id) t ON t.session_id = p.session_id
LEFT JOIN stg_sessions s ON s.session_id = p.session_id
ORDER BY max_searches_in_5min DESC, total_searches_in_session DESC, session_id""", SEARCH_WINDOWS_CTE)


SUSPECTED_BOT_SESSIONS_SQL = _bot_sessions("k * n")
SUSPECTED_BOT_SESSIONS_EVENTS_SQL = _bot_sessions("n")

PARTNER_CANCELLATION_OUTLIERS_SQL = query(f"""
SELECT r.partner_id, r.partner_name, r.partner_country, r.partner_tier, r.total_bookings, r.cancelled_bookings,
       r.rate AS cancellation_rate_pct,
       round(st.m, 2) + 0.0 AS avg_cancellation_rate_pct,
       round(st.s, 2) + 0.0 AS stddev_cancellation_rate_pct,
       CASE WHEN st.s IS NOT NULL AND st.s <> 0 THEN round((r.rate - st.m) / st.s, 2) + 0.0 END AS z_score,
       coalesce(r.rate > st.m + 2 * st.s, false) AS is_outlier_gt_2sigma
FROM rates r, (SELECT avg(rate) AS m, stddev_samp(rate) AS s FROM rates) st
ORDER BY is_outlier_gt_2sigma DESC, cancellation_rate_pct DESC, total_bookings DESC, partner_id""", f""", rates AS (
  SELECT *, {pct("cancelled_bookings", "total_bookings")} AS rate FROM (
    SELECT partner_id, partner_name, partner_country, partner_tier, CAST(count(*) AS BIGINT) AS total_bookings,
           CAST(count(*) FILTER (WHERE booking_status = 'cancelled' OR has_cancellation) AS BIGINT)
             AS cancelled_bookings
    FROM fct_bookings GROUP BY partner_id, partner_name, partner_country, partner_tier))""")

# Data-quality checks ---------------------------------------------------------------

_NOT_NULL_USES = [
    ("stg_sessions", "session_id", ["session_id", "started_at", "device", "country", "is_bot"]),
    ("stg_searches", "search_id", ["search_id", "session_id", "searched_at", "pickup_date"]),
    ("stg_bookings", "booking_id", ["booking_id", "session_id", "partner_id", "booked_at", "pickup_date", "currency",
                                    "status"]),
    ("stg_cancellations", "cancellation_id", ["cancellation_id", "booking_id", "cancelled_at"]),
    ("stg_partners", "partner_id", ["partner_id", "partner_name", "status", "commission_rate", "created_at"]),
    ("int_bookings_enriched", "booking_id", ["booking_id", "session_id", "partner_id", "booked_at"]),
    ("int_sessions_enriched", "session_id", ["session_id"]),
    ("dim_partners", "partner_id", ["partner_id"]),
    ("dim_users", "user_id", ["user_id"]),
    ("fct_bookings", "booking_id", ["booking_id", "session_id", "partner_id", "booked_at"]),
    ("fct_sessions", "session_id", ["session_id", "started_at"]),
]
_UNIQUE_USES = [(m, k) for m, k, _ in _NOT_NULL_USES]
_ACCEPTED_USES = [
    ("stg_sessions", "device", "'desktop', 'mobile', 'tablet'"),
    ("stg_sessions", "is_bot", "'true', 'false'"),
    ("stg_bookings", "status", "'confirmed', 'pending', 'cancelled', 'no_show', 'completed'"),
    ("stg_partners", "status", "'active', 'inactive', 'suspended'"),
]
_RELATIONSHIP_USES = [
    ("stg_searches", "session_id", "stg_sessions", "session_id"),
    ("stg_searches", "partner_id_clicked", "stg_partners", "partner_id"),
    ("stg_bookings", "session_id", "stg_sessions", "session_id"),
    ("stg_bookings", "partner_id", "stg_partners", "partner_id"),
    ("stg_cancellations", "booking_id", "stg_bookings", "booking_id"),
    ("fct_bookings", "session_id", "fct_sessions", "session_id"),
    ("fct_bookings", "partner_id", "dim_partners", "partner_id"),
]

_NOT_NULL_ROWS = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key FROM {m} WHERE {c} IS NULL"
    for m, k, cols in _NOT_NULL_USES for c in cols)
_UNIQUE_ROWS = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{k}' AS column_name, CAST({k} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) "
    f"AS occurrences FROM {m} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for m, k in _UNIQUE_USES)
_ACCEPTED_ROWS = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) "
    f"AS occurrences FROM {m} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({vals}) GROUP BY 3"
    for m, c, vals in _ACCEPTED_USES)
_RELATIONSHIP_ROWS = " UNION ALL ".join(
    f"SELECT '{ch}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) "
    f"AS occurrences FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {c}"
    for ch, c, p, pc in _RELATIONSHIP_USES)

CHECK_NOT_NULL_SQL = query(_NOT_NULL_ROWS)
CHECK_UNIQUE_SQL = query(_UNIQUE_ROWS)
CHECK_ACCEPTED_VALUES_SQL = query(_ACCEPTED_ROWS)
CHECK_RELATIONSHIPS_SQL = query(_RELATIONSHIP_ROWS)
CHECK_SESSION_TIMING_SQL = query(
    "SELECT session_id, started_at, ended_at FROM stg_sessions WHERE ended_at < started_at")
CHECK_TRIP_DATES_SQL = query(
    "SELECT 'stg_searches' AS model, search_id AS row_key, pickup_date, dropoff_date FROM stg_searches "
    "WHERE dropoff_date < pickup_date UNION ALL "
    "SELECT 'stg_bookings', booking_id, pickup_date, dropoff_date FROM stg_bookings WHERE dropoff_date < pickup_date")
CHECK_REFUND_WITHIN_TOTAL_SQL = query(
    "SELECT c.cancellation_id, c.booking_id, c.refund_amount, b.total_amount FROM stg_cancellations c "
    "JOIN stg_bookings b ON b.booking_id = c.booking_id WHERE c.refund_amount > b.total_amount")

_REPORT_ROWS = " UNION ALL ".join(
    [f"SELECT '{m}' AS model, 'not_null' AS check_type, '{c}' AS column_name, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {m}"
     for m, _, cols in _NOT_NULL_USES for c in cols]
    + [f"SELECT '{m}', 'unique', '{k}', CAST((SELECT count(*) FROM unique_rows u WHERE u.model = '{m}') AS BIGINT)"
       for m, k in _UNIQUE_USES]
    + [f"SELECT '{m}', 'accepted_values', '{c}', CAST((SELECT count(*) FROM accepted_rows a "
       f"WHERE a.model = '{m}' AND a.column_name = '{c}') AS BIGINT)" for m, c, _ in _ACCEPTED_USES]
    + [f"SELECT '{ch}', 'relationships', '{c}', CAST((SELECT coalesce(sum(occurrences), 0) FROM relationship_rows r "
       f"WHERE r.model = '{ch}' AND r.column_name = '{c}') AS BIGINT)" for ch, c, _, _ in _RELATIONSHIP_USES]
    + ["SELECT 'stg_sessions', 'valid_session_timing', 'started_at', "
       "CAST((SELECT count(*) FROM stg_sessions WHERE ended_at < started_at) AS BIGINT)",
       "SELECT 'stg_searches', 'valid_trip_dates', 'pickup_date', "
       "CAST((SELECT count(*) FROM stg_searches WHERE dropoff_date < pickup_date) AS BIGINT)"])
_REPORT_CTES = (f", unique_rows AS ({_UNIQUE_ROWS}), accepted_rows AS ({_ACCEPTED_ROWS}), "
                f"relationship_rows AS ({_RELATIONSHIP_ROWS}), report AS ("
                f"SELECT model, check_type, column_name, failures, failures = 0 AS passed FROM ({_REPORT_ROWS}))")

QUALITY_REPORT_SQL = query("SELECT * FROM report", _REPORT_CTES)
TRUST_GATE_SQL = query(
    "SELECT CAST(coalesce(sum(failures) FILTER (WHERE check_type IN ('not_null', 'unique', 'relationships', "
    "'valid_session_timing', 'valid_trip_dates')), 0) AS BIGINT) AS critical_failures, "
    "CAST(coalesce(sum(failures) FILTER (WHERE check_type = 'accepted_values'), 0) AS BIGINT) AS warning_failures, "
    "coalesce(sum(failures) FILTER (WHERE check_type IN ('not_null', 'unique', 'relationships', "
    "'valid_session_timing', 'valid_trip_dates')), 0) = 0 AS trusted FROM report", _REPORT_CTES)


def _profile(table: str, key: str, checks: list[tuple[str, str]]) -> str:
    base = (f"SELECT '{table}' AS table_name, 'exact_repeat' AS defect, "
            f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
            f"AS count UNION ALL "
            f"SELECT '{table}', 'extra_version', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"- (SELECT count(DISTINCT {key}) FROM {table}) "
            f"- (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NULL) AS BIGINT) UNION ALL "
            f"SELECT '{table}', 'null_key', CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) FROM {table}")
    rest = "".join(f" UNION ALL SELECT '{table}', '{name}', CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) FROM {table}"
                   for name, cond in checks)
    return base + rest


DEFECT_PROFILE_SQL = " UNION ALL ".join([
    _profile("raw_sessions", "session_id", [
        ("reversed_timing", "ended_at < started_at"), ("bot", "is_bot"), ("anonymous", "user_id IS NULL"),
        ("case_drift", "device <> lower(device) OR country <> upper(country)")]),
    _profile("raw_searches", "search_id", [
        ("reversed_dates", "dropoff_date < pickup_date"),
        ("orphan_session", "session_id IS NOT NULL AND session_id NOT IN "
                           "(SELECT session_id FROM raw_sessions WHERE session_id IS NOT NULL)")]),
    _profile("raw_bookings", "booking_id", [
        ("reversed_dates", "dropoff_date < pickup_date"), ("negative_amount", "total_amount < 0"),
        ("zero_amount", "total_amount = 0"), ("high_amount", "total_amount > 15000"),
        ("null_amount", "total_amount IS NULL"),
        ("orphan_partner", "partner_id IS NOT NULL AND partner_id NOT IN "
                           "(SELECT partner_id FROM raw_partners WHERE partner_id IS NOT NULL)")]),
    _profile("raw_cancellations", "cancellation_id", [
        ("late", "days_before_pickup < 0"),
        ("orphan_booking", "booking_id IS NOT NULL AND booking_id NOT IN "
                           "(SELECT booking_id FROM raw_bookings WHERE booking_id IS NOT NULL)")]),
    _profile("raw_partners", "partner_id", [
        ("invalid_commission", "NOT (commission_rate BETWEEN 0.05 AND 0.30)")]),
])

# Governed business metrics ---------------------------------------------------------------------

_CANCELLED = "(booking_status = 'cancelled' OR has_cancellation)"


def _ratio(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END)"


METRIC_VALID_REVENUE_SQL = query(
    "SELECT partner_tier, partner_country, booking_status, CAST(count(*) AS BIGINT) AS bookings, "
    "CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) AS valid_revenue FROM fct_bookings GROUP BY 1, 2, 3")
METRIC_SESSION_CONVERSION_SQL = query(
    "SELECT country, device, sessions, sessions_with_booking, "
    f"{_ratio('sessions_with_booking', 'sessions')} AS session_conversion FROM ("
    "SELECT country, device, CAST(count(*) AS BIGINT) AS sessions, "
    "CAST(count(*) FILTER (WHERE has_booking) AS BIGINT) AS sessions_with_booking FROM fct_sessions GROUP BY 1, 2)")
METRIC_SEARCH_CONVERSION_SQL = query(
    "SELECT country, device, sessions_with_search, sessions_with_booking, "
    f"{_ratio('sessions_with_booking', 'sessions_with_search')} AS search_conversion FROM ("
    "SELECT country, device, CAST(count(*) FILTER (WHERE has_search) AS BIGINT) AS sessions_with_search, "
    "CAST(count(*) FILTER (WHERE has_booking) AS BIGINT) AS sessions_with_booking FROM fct_sessions GROUP BY 1, 2)")
METRIC_CANCELLATION_RATE_SQL = query(
    "SELECT partner_tier, partner_country, bookings, cancelled_bookings, "
    f"{_ratio('cancelled_bookings', 'bookings')} AS cancellation_rate FROM ("
    "SELECT partner_tier, partner_country, CAST(count(*) AS BIGINT) AS bookings, "
    f"CAST(count(*) FILTER (WHERE {_CANCELLED}) AS BIGINT) AS cancelled_bookings FROM fct_bookings GROUP BY 1, 2)")
METRIC_CANCELLATION_RATE_CONFIRMED_SQL = query(
    "SELECT partner_tier, partner_country, confirmed_bookings, cancelled_bookings, "
    f"{_ratio('cancelled_bookings', 'confirmed_bookings')} AS cancellation_rate FROM ("
    "SELECT partner_tier, partner_country, "
    "CAST(count(*) FILTER (WHERE booking_status = 'confirmed') AS BIGINT) AS confirmed_bookings, "
    f"CAST(count(*) FILTER (WHERE {_CANCELLED}) AS BIGINT) AS cancelled_bookings FROM fct_bookings GROUP BY 1, 2)")
METRIC_LATE_CANCELLATION_RATE_SQL = query(
    "SELECT partner_tier, partner_country, cancellation_events, late_cancellations, "
    f"{_ratio('late_cancellations', 'cancellation_events')} AS late_cancellation_rate FROM ("
    "SELECT partner_tier, partner_country, CAST(count(*) FILTER (WHERE has_cancellation) AS BIGINT) AS cancellation_events, "
    "CAST(count(*) FILTER (WHERE is_late_cancellation) AS BIGINT) AS late_cancellations FROM fct_bookings GROUP BY 1, 2)")
METRIC_AVG_TICKET_SQL = query(
    "SELECT partner_tier, partner_country, booking_status, CAST(count(valid_revenue_amount) AS BIGINT) "
    "AS valid_bookings, CAST(avg(CAST(valid_revenue_amount AS DOUBLE)) AS DOUBLE) AS avg_ticket "
    "FROM fct_bookings GROUP BY 1, 2, 3")
METRIC_TOTALS_SQL = query(
    "SELECT (SELECT CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) FROM fct_bookings) AS valid_revenue, "
    "(SELECT " + _ratio("count(*) FILTER (WHERE has_booking)", "count(*)") + " FROM fct_sessions) "
    "AS session_conversion, "
    "(SELECT " + _ratio("count(*) FILTER (WHERE has_booking)", "count(*) FILTER (WHERE has_search)")
    + " FROM fct_sessions) AS search_conversion, "
    "(SELECT " + _ratio(f"count(*) FILTER (WHERE {_CANCELLED})", "count(*)") + " FROM fct_bookings) "
    "AS cancellation_rate, "
    "(SELECT avg(CAST(valid_revenue_amount AS DOUBLE)) FROM fct_bookings) AS avg_ticket, "
    "(SELECT CAST(sum(observed_ltv) AS DECIMAL(38,2)) FROM user_ltv) AS observed_ltv_total", OBSERVED_LTV_CTE)
GROSS_BOOKING_AMOUNT_SQL = query(
    "SELECT partner_tier, partner_country, booking_status, CAST(count(*) AS BIGINT) AS bookings, "
    "CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_amount, "
    "CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) AS valid_revenue FROM fct_bookings GROUP BY 1, 2, 3")
REVENUE_SHARE_BY_TIER_SQL = query(
    "SELECT partner_tier, valid_revenue, " + _ratio("valid_revenue", "(SELECT sum(valid_revenue_amount) "
                                                    "FROM fct_bookings)") + " AS revenue_share FROM ("
    "SELECT partner_tier, CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) AS valid_revenue FROM fct_bookings "
    "GROUP BY 1)")
REVENUE_SHARE_BY_PARTNER_SQL = query(
    "SELECT partner_id, partner_name, valid_revenue, " + _ratio("valid_revenue", "(SELECT sum(valid_revenue_amount) "
                                                                "FROM fct_bookings)") + " AS revenue_share FROM ("
    "SELECT partner_id, max(partner_name) AS partner_name, CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) "
    "AS valid_revenue FROM fct_bookings GROUP BY 1)")

AGG_CONVERSION_BY_SEGMENT_SQL = query(
    funnel_body("country, device, channel, user_type", "segmented"),
    ", segmented AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN 'signed_in' ELSE 'anonymous' END AS user_type "
    "FROM fct_sessions)")

_PARTNER_MEASURES = (
    ", measures AS (SELECT partner_id, CAST(count(*) AS BIGINT) AS total_bookings, "
    f"CAST(count(*) FILTER (WHERE {_CANCELLED}) AS BIGINT) AS cancelled_bookings, "
    "CAST(count(*) FILTER (WHERE has_cancellation) AS BIGINT) AS cancellation_events, "
    "CAST(count(*) FILTER (WHERE is_late_cancellation) AS BIGINT) AS late_cancellations, "
    "CAST(sum(valid_revenue_amount) AS DECIMAL(38,2)) AS valid_revenue, "
    "avg(CAST(valid_revenue_amount AS DOUBLE)) AS avg_ticket FROM fct_bookings GROUP BY partner_id)")

AGG_PARTNER_KPIS_SQL = query(
    "SELECT d.partner_id, d.partner_name, d.partner_tier, d.partner_status, "
    "CAST(coalesce(m.total_bookings, 0) AS BIGINT) AS total_bookings, m.valid_revenue, "
    + _ratio("m.cancelled_bookings", "m.total_bookings") + " AS cancellation_rate, m.avg_ticket, "
    + _ratio("coalesce(m.total_bookings, 0)", "(SELECT count(*) FROM fct_bookings)") + " AS volume_share "
    "FROM dim_partners d LEFT JOIN measures m ON m.partner_id = d.partner_id", _PARTNER_MEASURES)
AGG_USER_COHORT_LTV_SQL = COHORT_LTV_SQL
AGG_PARTNER_OPERATIONAL_QUALITY_SQL = query(
    "SELECT partner_id, total_bookings, cancelled_bookings, "
    + _ratio("cancelled_bookings", "total_bookings") + " AS cancellation_rate, cancellation_events, "
    "late_cancellations, " + _ratio("late_cancellations", "cancellation_events") + " AS late_cancellation_rate, "
    "valid_revenue, avg_ticket FROM measures", _PARTNER_MEASURES)

PROTECT_PII_USERS_SQL = query(
    "SELECT CASE WHEN user_id IS NOT NULL THEN sha256('rental-analytics-v1' || user_id) END AS user_id, "
    "first_session_at, last_session_at, total_sessions, first_booking_at, last_booking_at, total_bookings "
    "FROM dim_users")
PROTECT_PII_SESSIONS_SQL = query(
    "SELECT session_id, CASE WHEN user_id IS NOT NULL THEN sha256('rental-analytics-v1' || user_id) END AS user_id, "
    "started_at, ended_at, channel, device, country, page_views, utm_source, utm_campaign, is_bot, total_searches, "
    "total_bookings, has_search, has_booking FROM fct_sessions")
MASK_PARTNER_CONTACTS_SQL = query(
    "SELECT partner_id, partner_name, partner_country, partner_tier, partner_status, commission_rate, created_at, "
    "updated_at, CASE WHEN contact_email IS NULL THEN NULL WHEN strpos(contact_email, '@') > 1 THEN "
    "left(contact_email, 1) || '***' || substr(contact_email, strpos(contact_email, '@')) ELSE '***' END "
    "AS contact_email, is_invalid_commission_rate, is_active_partner FROM dim_partners")

# Incremental loads ---------------------------------------------------------------------


_MODEL_NAMES = ["stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations", "stg_partners",
                "int_sessions_enriched", "fct_sessions", "bookings_partnered", "int_bookings_enriched",
                "fct_bookings", "dim_users_sessions", "dim_users_bookings", "dim_users", "dim_partners",
                "raw_sessions", "raw_searches", "raw_bookings", "raw_cancellations"]
_NAME_RE = _re.compile(r"\b(" + "|".join(sorted(_MODEL_NAMES, key=len, reverse=True)) + r")\b")


def models_as_of(suffix: str, arrived_before: str) -> str:
    """The model CTEs over only the rows that arrived before ``arrived_before``, every name
    carrying ``suffix``; partners are read whole."""
    history = ", ".join(f"{t}{suffix} AS (SELECT * FROM {t} WHERE ingested_at < TIMESTAMP '{arrived_before}')"
                        for t in ["raw_sessions", "raw_searches", "raw_bookings", "raw_cancellations"])
    return ", " + history + ", " + _NAME_RE.sub(lambda m: m.group(1) + suffix, ALL_MODELS)


_HISTORY = models_as_of("_h", "2025-02-01 00:00:00")

LOAD_FCT_SESSIONS_INCREMENTAL_SQL = query("""
SELECT * FROM fct_sessions_h WHERE session_id NOT IN (SELECT session_id FROM batch)
UNION ALL SELECT * FROM batch""", _HISTORY + """, mark AS (
  SELECT coalesce(max(started_at), TIMESTAMP '1900-01-01') AS w FROM fct_sessions_h),
batch AS (SELECT f.* FROM fct_sessions f, mark WHERE f.started_at >= mark.w)""")

_BOOKINGS_INCREMENTAL_CTE = _HISTORY + """, mark AS (
  SELECT coalesce(max(booked_at), TIMESTAMP '1900-01-01') AS w FROM fct_bookings_h),
batch AS (SELECT f.* FROM fct_bookings f, mark WHERE f.booked_at >= mark.w),
incremental AS (
  SELECT * FROM fct_bookings_h WHERE booking_id NOT IN (SELECT booking_id FROM batch)
  UNION ALL SELECT * FROM batch)"""

LOAD_FCT_BOOKINGS_INCREMENTAL_SQL = query("SELECT * FROM incremental", _BOOKINGS_INCREMENTAL_CTE)

_SAME_ROW = " AND ".join(f"f.{c} IS NOT DISTINCT FROM i.{c}" for c in BOOKING_FACT_COLS.split(", ")[1:])
INCREMENTAL_DRIFT_AUDIT_SQL = query(f"""
SELECT coalesce(f.booking_id, i.booking_id) AS booking_id,
       CASE WHEN i.booking_id IS NULL THEN 'missing' WHEN f.booking_id IS NULL THEN 'extra' ELSE 'changed' END
         AS drift
FROM fct_bookings f FULL JOIN incremental i ON i.booking_id = f.booking_id
WHERE f.booking_id IS NULL OR i.booking_id IS NULL OR NOT ({_SAME_ROW})""", _BOOKINGS_INCREMENTAL_CTE)

REPAIR_FCT_BOOKINGS_MONTHS_SQL = query("""
SELECT * FROM incremental WHERE booked_at < TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT * FROM fct_bookings WHERE booked_at >= TIMESTAMP '2025-01-01 00:00:00'""",
                                        _BOOKINGS_INCREMENTAL_CTE)

NIGHTLY_BUILD_SQL = query(" UNION ALL ".join(
    f"SELECT '{m}' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM {m}"
    for m in ["stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations", "stg_partners",
              "int_sessions_enriched", "int_bookings_enriched", "dim_partners", "dim_users", "fct_sessions",
              "fct_bookings"]))


def _text(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _ts_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%g')"


EXPORT_RESULTS_CSV_SQL = (
    "SELECT session_id, user_id, country, device, channel, "
    + ", ".join([f"{_text('is_bot')} AS is_bot", f"{_text('total_searches_in_session')} AS total_searches_in_session",
                 f"{_text('max_searches_in_5min')} AS max_searches_in_5min",
                 f"{_ts_text('first_suspicious_window_start')} AS first_suspicious_window_start",
                 f"{_ts_text('first_search_at')} AS first_search_at",
                 f"{_ts_text('last_search_at')} AS last_search_at"])
    + " FROM (" + SUSPECTED_BOT_SESSIONS_EVENTS_SQL + ")")

INGEST_RAW_CSV_SQL = "SELECT * FROM raw_bookings"

# Streaming results, stated over the whole tables -----------------------------------------

STREAM_REFRESH_SESSIONS_SQL = STAGE_SESSIONS_SQL
STREAM_REFRESH_BOOKINGS_SQL = STAGE_BOOKINGS_SQL
STREAM_FUNNEL_BY_COUNTRY_DEVICE_SQL = FUNNEL_BY_COUNTRY_DEVICE_SQL
STREAM_HOURLY_BOOKINGS_SQL = query(
    "SELECT date_trunc('hour', booked_at) AS booked_hour, currency, CAST(count(booking_id) AS BIGINT) AS bookings, "
    "CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_amount FROM stg_bookings GROUP BY 1, 2")
STREAM_SEARCH_BURST_ALERTS_SQL = (
    "SELECT session_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, searches FROM ("
    "SELECT session_id, time_bucket(INTERVAL 5 MINUTE, searched_at) AS window_start, "
    "CAST(count(DISTINCT search_id) AS BIGINT) AS searches FROM raw_searches "
    "WHERE session_id IS NOT NULL AND searched_at IS NOT NULL GROUP BY 1, 2) WHERE searches > 50")
STREAM_DEFECT_MONITOR_SQL = (
    "SELECT a.arrival_date, a.rows_arrived, a.late_rows, CAST(a.rows_arrived - d.n AS BIGINT) AS repeated_rows, "
    "a.reversed_dates, a.bad_amount, a.unknown_status FROM ("
    "SELECT CAST(ingested_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS rows_arrived, "
    "CAST(count(*) FILTER (WHERE ingested_at > booked_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows, "
    "CAST(count(*) FILTER (WHERE dropoff_date < pickup_date) AS BIGINT) AS reversed_dates, "
    "CAST(count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0 OR total_amount > 15000) AS BIGINT) "
    "AS bad_amount, CAST(count(*) FILTER (WHERE NOT coalesce(lower(status) IN ('confirmed', 'pending', "
    "'cancelled', 'no_show', 'completed'), false)) AS BIGINT) AS unknown_status FROM raw_bookings GROUP BY 1) a "
    "JOIN (SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*) AS n FROM (SELECT DISTINCT * FROM raw_bookings) "
    "GROUP BY 1) d ON d.arrival_date = a.arrival_date")

# Retroactive loads leave what a full build gives.
LOAD_FCT_SESSIONS_RETROACTIVE_SQL = LOAD_FCT_SESSIONS_FULL_SQL
LOAD_FCT_BOOKINGS_RETROACTIVE_SQL = LOAD_FCT_BOOKINGS_FULL_SQL

# Every booking against every earlier marketing session of its user.
REVENUE_BY_LAST_TOUCH_SQL = query("""
SELECT CASE WHEN t.booking_id IS NULL THEN o.channel ELSE t.channel END AS channel,
       CASE WHEN t.booking_id IS NULL THEN o.utm_source ELSE t.utm_source END AS utm_source,
       CASE WHEN t.booking_id IS NULL THEN o.utm_campaign ELSE t.utm_campaign END AS utm_campaign,
       count(*) AS bookings, CAST(sum(b.valid_revenue_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE t.touch_id IS DISTINCT FROM b.session_id AND t.booking_id IS NOT NULL) AS moved_bookings
FROM counted b LEFT JOIN touches t ON t.booking_id = b.booking_id LEFT JOIN stg_sessions o ON o.session_id = b.session_id
GROUP BY 1, 2, 3""", """, counted AS (
  SELECT * FROM fct_bookings WHERE NOT has_cancellation AND valid_revenue_amount IS NOT NULL),
touches AS (
  SELECT * FROM (
    SELECT b.booking_id, s.session_id AS touch_id, s.channel, s.utm_source, s.utm_campaign,
           row_number() OVER (PARTITION BY b.booking_id ORDER BY s.started_at DESC, s.session_id DESC) AS rn
    FROM counted b JOIN stg_sessions s ON s.user_id = b.user_id AND s.started_at <= b.booked_at
    WHERE NOT coalesce(s.is_bot, false) AND s.channel <> 'direct')
  WHERE rn = 1)""")

# Every booking against every earlier one of its partner.
SEGMENT_CANCELLATION_RISK_SQL = query("""
SELECT booking_id, partner_history, amount_band, lead_time, count(*) OVER w AS segment_bookings,
       CAST(count(*) FILTER (WHERE cancelled) OVER w AS DOUBLE) / count(*) OVER w AS segment_cancellation_rate
FROM segmented WINDOW w AS (PARTITION BY partner_history, amount_band, lead_time)""", """, histories AS (
  SELECT b.booking_id, count(e.booking_id) AS n,
         count(*) FILTER (WHERE e.is_late_cancellation AND e.cancelled_at < b.booked_at) AS late
  FROM fct_bookings b LEFT JOIN fct_bookings e ON e.partner_id = b.partner_id AND e.booked_at < b.booked_at
  GROUP BY b.booking_id),
segmented AS (
  SELECT b.booking_id,
         CASE WHEN h.n = 0 THEN 'new' WHEN h.late = 0 THEN 'none' WHEN h.late * 20 <= h.n THEN 'low' ELSE 'high' END AS partner_history,
         CASE WHEN b.total_amount IS NULL OR b.total_amount <= 0 THEN 'invalid' WHEN b.total_amount > 15000 THEN 'high'
              ELSE 'normal' END AS amount_band,
         CASE WHEN b.pickup_date - CAST(b.booked_at AS DATE) <= 2 THEN 'short'
              WHEN b.pickup_date - CAST(b.booked_at AS DATE) <= 14 THEN 'medium' ELSE 'long' END AS lead_time,
         b.booking_status = 'cancelled' OR b.has_cancellation AS cancelled
  FROM fct_bookings b JOIN histories h ON h.booking_id = b.booking_id)""")

_HISTORY_COLUMNS = ["partner_name", "country", "tier", "status", "commission_rate", "contact_email"]
_SAME_PARTNER = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _HISTORY_COLUMNS)
SNAPSHOT_PARTNERS_SQL = f"""
WITH versions AS (
  SELECT partner_id, partner_name, upper(country) AS country, lower(tier) AS tier, lower(status) AS status, commission_rate,
         lower(contact_email) AS contact_email, coalesce(updated_at, created_at) AS valid_from
  FROM raw_partners
  QUALIFY row_number() OVER (PARTITION BY partner_id, coalesce(updated_at, created_at) ORDER BY
    {_asc("partner_name, country, tier, status, commission_rate, created_at, updated_at, contact_email")}) = 1),
changes AS (
  SELECT *, row_number() OVER w > 1 AND {_SAME_PARTNER} AS same FROM versions
  WINDOW w AS (PARTITION BY partner_id ORDER BY valid_from))
SELECT partner_id, {", ".join(_HISTORY_COLUMNS)}, valid_from, lead(valid_from) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current
FROM changes WHERE NOT same WINDOW w AS (PARTITION BY partner_id ORDER BY valid_from)"""

# One build of the booking fact for each month's close.
_CLOSES = [("2024-10-01", "2024-11-01"), ("2024-11-01", "2024-12-01"), ("2024-12-01", "2025-01-01"), ("2025-01-01", "2025-02-01"),
           ("2025-02-01", "2025-03-01"), ("2025-03-01", "2025-04-01")]
_COUNTED = "CASE WHEN NOT has_cancellation THEN coalesce(valid_revenue_amount, 0) ELSE 0 END"
_AT_CLOSE = " UNION ALL ".join(
    f"SELECT booking_id, DATE '{month}' AS m, {_COUNTED} AS revenue FROM fct_bookings_{i} WHERE date_trunc('month', booked_at) = DATE '{month}'"
    for i, (month, _) in enumerate(_CLOSES))
REVENUE_RESTATEMENT_SQL = query("""
SELECT coalesce(c.m, n.m) AS booked_month, count(c.m) AS bookings_at_close, count(n.m) AS bookings_now,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(38,2)) AS revenue_at_close, CAST(coalesce(sum(n.revenue), 0) AS DECIMAL(38,2)) AS revenue_now,
       CAST(coalesce(sum(n.revenue), 0) - coalesce(sum(c.revenue), 0) AS DECIMAL(38,2)) AS revenue_change,
       count(*) FILTER (WHERE coalesce(c.revenue, 0) <> coalesce(n.revenue, 0)) AS restated_bookings
FROM at_close c FULL JOIN now n ON n.booking_id = c.booking_id AND n.m = c.m GROUP BY 1""",
    "".join(models_as_of(f"_{i}", close) for i, (_, close) in enumerate(_CLOSES))
    + f", at_close AS ({_AT_CLOSE}), now AS (SELECT booking_id, CAST(date_trunc('month', booked_at) AS DATE) AS m, {_COUNTED} AS revenue FROM fct_bookings)")

# The report over what had arrived by the start of each month, and over everything.
_RUN_DATES = ["2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01", "9999-01-01"]
_CHECK_NAMES = ["unique_rows", "accepted_rows", "relationship_rows", "report"]
_ANY_NAME_RE = _re.compile(r"(?<!')\b(" + "|".join(sorted(_MODEL_NAMES + _CHECK_NAMES, key=len, reverse=True)) + r")\b(?!')")
QUALITY_HISTORY_SQL = query("""
SELECT run, model, check_type, column_name, failures, passed, lag(failures) OVER w AS previous_failures,
       NOT passed AND coalesce(lag(passed) OVER w, true) AS newly_failed
FROM runs WINDOW w AS (PARTITION BY model, check_type, column_name ORDER BY run)""",
    "".join(models_as_of(f"_{i}", date) + _ANY_NAME_RE.sub(lambda m, i=i: f"{m.group(1)}_{i}", _REPORT_CTES) for i, date in enumerate(_RUN_DATES, 1))
    + ", runs AS (" + " UNION ALL ".join(f"SELECT {i} AS run, * FROM report_{i}" for i in range(1, len(_RUN_DATES) + 1)) + ")")

# Every delivered row with its rank among the versions of its booking.
REVENUE_BRIDGE_SQL = query("""
SELECT currency, CAST(step_number AS INTEGER) AS step_number,
       ['superseded', 'status', 'partner', 'dates', 'missing_amount', 'negative_amount', 'zero_amount', 'cancelled', 'counted'][step_number] AS step,
       count(*) AS delivered_rows, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS amount
FROM judged GROUP BY 1, 2, 3""", """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at DESC NULLS LAST, ingested_at DESC NULLS LAST, """ + _asc(
    "session_id, user_id, partner_id, pickup_date, dropoff_date, pickup_location, car_category, daily_rate, total_amount, currency, status, payment_method")
    + """) AS version FROM raw_bookings),
judged AS (
  SELECT upper(r.currency) AS currency, r.total_amount, CASE
    WHEN r.version > 1 THEN 1 WHEN f.booking_status IS NULL OR f.booking_status NOT IN ('confirmed', 'completed') THEN 2
    WHEN f.partner_status IS DISTINCT FROM 'active' THEN 3 WHEN f.is_invalid_trip_dates THEN 4 WHEN f.total_amount IS NULL THEN 5
    WHEN f.total_amount < 0 THEN 6 WHEN f.total_amount = 0 THEN 7 WHEN f.has_cancellation THEN 8 ELSE 9 END AS step_number
  FROM ranked r JOIN fct_bookings f ON f.booking_id IS NOT DISTINCT FROM r.booking_id)""")

# Every user of a cohort in every month, each looked up on its own.
USER_RETENTION_SQL = query("""
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, count(*) AS users,
       count(*) FILTER (WHERE visits > 0) AS active_users, count(*) FILTER (WHERE booked > 0) AS booking_users,
       count(*) FILTER (WHERE booked_so_far >= 2) AS repeat_users, CAST(sum(revenue) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (
  SELECT u.cohort_month, u.user_id, c.m,
         (SELECT count(*) FROM visits v WHERE v.user_id = u.user_id AND v.m = c.m) AS visits,
         (SELECT count(*) FROM booked b WHERE b.user_id = u.user_id AND b.m = c.m) AS booked,
         (SELECT count(*) FROM booked b WHERE b.user_id = u.user_id AND b.m <= c.m) AS booked_so_far,
         (SELECT coalesce(sum(b.revenue), 0) FROM booked b WHERE b.user_id = u.user_id AND b.m <= c.m) AS revenue
  FROM users u JOIN calendar c ON c.m >= u.cohort_month)
GROUP BY 1, 2""", """, users AS (
  SELECT user_id, date_trunc('month', first_session_at) AS cohort_month FROM dim_users WHERE first_session_at IS NOT NULL),
visits AS (SELECT user_id, date_trunc('month', started_at) AS m FROM stg_sessions WHERE NOT coalesce(is_bot, false)),
booked AS (
  SELECT user_id, date_trunc('month', booked_at) AS m, CASE WHEN NOT has_cancellation THEN valid_revenue_amount END AS revenue FROM fct_bookings),
calendar AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM (SELECT m FROM visits UNION ALL SELECT m FROM booked))""")

PRICE_RESPONSE_SQL = query("""
SELECT car_category, CAST(floor(price_shown / 50) * 50 AS BIGINT) AS price_from, count(*) AS searches, count(partner_id_clicked) AS clicks,
       count(*) FILTER (WHERE booked) AS booked_searches, count(partner_id_clicked) / count(*) AS click_rate,
       count(*) FILTER (WHERE booked) / count(*) AS booking_rate
FROM (SELECT s.*, EXISTS (SELECT 1 FROM stg_bookings b WHERE b.session_id = s.session_id AND b.car_category = s.car_category) AS booked
      FROM stg_searches s WHERE price_shown IS NOT NULL AND s.session_id IN (SELECT session_id FROM fct_sessions WHERE session_id IS NOT NULL))
GROUP BY 1, 2""")

FRAUD_REVIEW_QUEUE_SQL = query("""
SELECT booking_id, partner_id, total_amount, from_bot_session, high_amount, refund_above_total, refund_after_pickup, repeated_refund,
       from_bot_session::INTEGER + high_amount::INTEGER + refund_above_total::INTEGER + refund_after_pickup::INTEGER + repeated_refund::INTEGER AS signals,
       refunded_amount
FROM (
  SELECT b.booking_id, b.partner_id, b.total_amount,
         EXISTS (SELECT 1 FROM stg_sessions s WHERE s.session_id = b.session_id AND s.is_bot) AS from_bot_session,
         b.is_high_total_amount AS high_amount,
         EXISTS (SELECT 1 FROM stg_cancellations c WHERE c.booking_id = b.booking_id AND c.refund_amount > b.total_amount) AS refund_above_total,
         EXISTS (SELECT 1 FROM paid p WHERE p.booking_id = b.booking_id AND p.is_late_cancellation) AS refund_after_pickup,
         (SELECT count(*) FROM paid p WHERE p.booking_id = b.booking_id) >= 2 AS repeated_refund,
         CAST(coalesce((SELECT sum(refund_amount) FROM paid p WHERE p.booking_id = b.booking_id), 0) AS DECIMAL(38,2)) AS refunded_amount
  FROM stg_bookings b)
WHERE signals > 0""", ", paid AS (SELECT * FROM stg_cancellations WHERE refund_status = 'processed' AND refund_amount > 0)")

# Every search against the five minutes that follow it.
SCORE_BOT_SESSIONS_BY_RULES_SQL = query("""
SELECT session_id, is_bot, search_burst, fast_searches, many_page_views,
       (search_burst::INTEGER + fast_searches::INTEGER + many_page_views::INTEGER) / 3 AS bot_score
FROM (
  SELECT s.session_id, s.is_bot, coalesce(p.densest > 50, false) AS search_burst,
         coalesce(p.n >= 10 AND epoch_us(p.last_at) - epoch_us(p.first_at) < 10000000 * (p.n - 1), false) AS fast_searches,
         coalesce(s.page_views > (SELECT avg(page_views) + 2 * stddev_samp(page_views) FROM stg_sessions), false) AS many_page_views
  FROM stg_sessions s LEFT JOIN paces p ON p.session_id = s.session_id)""", """, following AS (
  SELECT session_id, searched_at, count(*) OVER (
    PARTITION BY session_id ORDER BY searched_at RANGE BETWEEN CURRENT ROW AND INTERVAL 5 MINUTE FOLLOWING) AS n FROM stg_searches),
paces AS (
  SELECT session_id, max(n) AS densest, count(*) AS n, min(searched_at) AS first_at, max(searched_at) AS last_at FROM following GROUP BY 1)""")

# One build of the booking fact for each close, each compared with the one before.
_STATEMENTS = [*_CLOSES, ("2025-04-01", "2025-05-01")]
_COMMISSION = "CASE WHEN NOT has_cancellation THEN coalesce(round(valid_revenue_amount * commission_rate, 2), 0) ELSE 0 END"
_COMMISSIONS = " UNION ALL ".join(
    f"SELECT DATE '{month}' AS m, booking_id, partner_id, currency, booked_at, {_COMMISSION} AS due FROM fct_bookings_s{i}"
    for i, (month, _) in enumerate(_STATEMENTS))
SETTLE_PARTNER_COMMISSIONS_SQL = query("""
SELECT m AS statement_month, partner_id, currency, count(*) AS changed_bookings,
       CAST(coalesce(sum(change) FILTER (WHERE is_new), 0) AS DECIMAL(38,2)) AS new_commission,
       CAST(coalesce(sum(change) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,2)) AS adjustments, CAST(sum(change) AS DECIMAL(38,2)) AS amount_due
FROM (SELECT c.m, c.booking_id, c.partner_id, c.currency, sum(c.due) AS change, coalesce(date_trunc('month', any_value(k.booked_at)) = c.m, false) AS is_new
      FROM changes c JOIN commissions k ON k.m = c.m AND k.booking_id = c.booking_id GROUP BY 1, 2, 3, 4)
WHERE change <> 0 GROUP BY 1, 2, 3""",
    "".join(models_as_of(f"_s{i}", close) for i, (_, close) in enumerate(_STATEMENTS)) + f""", commissions AS MATERIALIZED ({_COMMISSIONS}),
changes AS (
  SELECT m, booking_id, partner_id, currency, due FROM commissions
  UNION ALL SELECT CAST(m + INTERVAL 1 MONTH AS DATE), booking_id, partner_id, currency, -due FROM commissions)""")
