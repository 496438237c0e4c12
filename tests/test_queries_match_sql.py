"""Every batch job against its SQL statement, run by DuckDB over the same raw tables.

Both the regular tables and the small odd tables (NULLs, repeated rows,
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from rentlake.plans import jobs
from rentlake.plans import reference_sql as sql
from tests.compare import assert_same, duck

CHECKED = [
    "stage_sessions", "stage_searches", "stage_bookings", "stage_cancellations", "stage_partners",
    "enrich_sessions", "enrich_bookings", "build_dim_partners", "build_dim_users",
    "load_fct_sessions_full", "load_fct_bookings_full",
    "funnel_by_country_device", "top_partners_revenue_90d", "cohort_ltv", "suspected_bot_sessions",
    "suspected_bot_sessions_events", "search_window_counts", "partner_cancellation_outliers",
    "check_not_null", "check_unique", "check_accepted_values", "check_relationships", "check_session_timing",
    "check_trip_dates", "check_refund_within_total", "quality_report", "trust_gate", "defect_profile",
    "metric_valid_revenue", "metric_session_conversion", "metric_search_conversion", "metric_cancellation_rate",
    "metric_cancellation_rate_confirmed", "metric_late_cancellation_rate", "metric_avg_ticket", "metric_observed_ltv", "metric_totals",
    "gross_booking_amount", "revenue_share_by_tier", "revenue_share_by_partner",
    "agg_conversion_by_segment", "agg_user_cohort_ltv", "agg_partner_kpis", "agg_partner_operational_quality",
    "protect_pii_users", "protect_pii_sessions", "mask_partner_contacts",
    "load_fct_sessions_incremental", "load_fct_bookings_incremental", "incremental_drift_audit",
    "repair_fct_bookings_months", "nightly_build", "export_results_csv",
    "revenue_by_last_touch", "segment_cancellation_risk", "snapshot_partners", "revenue_restatement",
    "quality_history", "revenue_bridge", "settle_partner_commissions", "user_retention", "price_response",
    "fraud_review_queue", "score_bot_sessions_by_rules",
]


@pytest.fixture(scope="module", params=["tables", "odd"])
def dataset(request, tables_dir, odd_dir):
    path = tables_dir if request.param == "tables" else odd_dir
    con = duck(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    result = getattr(jobs, name)(spark, path)
    assert_same(result, con, getattr(sql, name.upper() + "_SQL"))
