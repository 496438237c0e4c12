"""Runnable jobs: each takes a SparkSession and the folder of raw Parquet tables.

A job reads the five raw tables (``<tables_dir>/raw_*.parquet``), builds the
models it needs and returns the result as a lazy DataFrame. Jobs that write
tables put them under the session's warehouse root
(``rentlake.warehouse.dir``, else ``<spark.sql.warehouse.dir>/rentlake``),
one folder per job and input location so that independent jobs never
overwrite each other.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators import differing_keys
from rentlake.plans import (analyses, approx, attribution, bridge, build, demand, facts, history, marts, metrics, privacy, quality,
                            quality_history as quality_runs, refresh, replay, retention, review, risk, settlement, touched)
from rentlake.plans.models import Models
from rentlake.session import warehouse_root
from rentlake.sinks import delete_scratch, export_csv, overwrite_table, read_exported_csv, scratch_folder, written


def job_path(spark: SparkSession, tables_dir: str, job: str, table: str = "") -> str:
    """Where ``job`` keeps ``table`` when it reads the raw tables under ``tables_dir``.

    Targets are kept apart per input location, so that jobs run over two
    different sets of raw tables never load into each other's tables.
    """
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{job}/{source}" + (f"/{table}" if table else "")


# Staging and intermediate models -------------------------------------------------

def stage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each delivered session, cleaned and flagged."""
    return Models.from_dir(spark, tables_dir).stg_sessions


def stage_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each delivered search, cleaned; reversed trips dropped."""
    return Models.from_dir(spark, tables_dir).stg_searches


def stage_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each delivered booking, cleaned and flagged."""
    return Models.from_dir(spark, tables_dir).stg_bookings


def stage_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each cancellation event, cleaned and flagged."""
    return Models.from_dir(spark, tables_dir).stg_cancellations


def stage_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of each partner, cleaned and flagged."""
    return Models.from_dir(spark, tables_dir).stg_partners


def enrich_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-bot sessions with search and booking counts."""
    return Models.from_dir(spark, tables_dir).int_sessions_enriched


def enrich_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with partner attributes, every cancellation and valid revenue."""
    return Models.from_dir(spark, tables_dir).int_bookings_enriched


# Dimensions and full fact loads -------------------------------------------------

def build_dim_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partner dimension and return it as read back."""
    m = Models.from_dir(spark, tables_dir)
    return overwrite_table(m.dim_partners, job_path(spark, tables_dir, "build_dim_partners", "dim_partners"))


def build_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user dimension and return it as read back."""
    m = Models.from_dir(spark, tables_dir)
    return overwrite_table(m.dim_users, job_path(spark, tables_dir, "build_dim_users", "dim_users"))


def load_fct_sessions_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the session fact with a full build and return it as read back."""
    m = Models.from_dir(spark, tables_dir)
    table = facts.session_fact(job_path(spark, tables_dir, "load_fct_sessions_full", "fct_sessions"))
    return table.load_full(m.fct_sessions)


def load_fct_bookings_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the booking fact with a full build and return it as read back."""
    m = Models.from_dir(spark, tables_dir)
    table = facts.booking_fact(job_path(spark, tables_dir, "load_fct_bookings_full", "fct_bookings"))
    return table.load_full(m.fct_bookings)


# Analyses ------------------------------------------------------------------------

def funnel_by_country_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session funnel by country and device."""
    return analyses.funnel_by_country_device(Models.from_dir(spark, tables_dir).fct_sessions)


def top_partners_revenue_90d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 partners by valid uncancelled revenue over the last 90 days of data."""
    return analyses.top_partners_by_revenue(Models.from_dir(spark, tables_dir).fct_bookings, 90, 10)


def cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed lifetime value by month of first non-bot session."""
    m = Models.from_dir(spark, tables_dir)
    return analyses.cohort_ltv(m.dim_users, m.fct_bookings)


def suspected_bot_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search bursts above 50 in five minutes, scored as tie-inflated pair counts."""
    m = Models.from_dir(spark, tables_dir)
    return analyses.suspected_bot_sessions(m.stg_searches, m.stg_sessions, count="pairs")


def suspected_bot_sessions_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search bursts above 50 in five minutes, counting searches."""
    m = Models.from_dir(spark, tables_dir)
    return analyses.suspected_bot_sessions(m.stg_searches, m.stg_sessions, count="events")


def search_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches at and within five minutes after each distinct search time, per session."""
    return analyses.search_window_counts(Models.from_dir(spark, tables_dir).stg_searches)


def partner_cancellation_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner cancellation rates with mean, deviation, z-score and a 2-sigma flag."""
    return analyses.partner_cancellation_outliers(Models.from_dir(spark, tables_dir).fct_bookings)


def observed_ltv_rows(m: Models) -> DataFrame:
    return analyses.observed_ltv(m.dim_users, m.fct_bookings)


# Data-quality checks -------------------------------------------------------------

def _checked_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return Models.from_dir(spark, tables_dir).materialized(quality.checked_columns()).all_models()


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where a required column of a built model is NULL."""
    return quality.check_not_null(_checked_models(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model key values occurring more than once."""
    return quality.check_unique(_checked_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned category values outside their allowed lists."""
    m = Models.from_dir(spark, tables_dir)
    return quality.check_accepted_values({"stg_sessions": m.stg_sessions, "stg_bookings": m.stg_bookings,
                                          "stg_partners": m.stg_partners})


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values with no parent row."""
    return quality.check_relationships(_checked_models(spark, tables_dir))


def check_session_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sessions that end before they start."""
    return quality.check_session_timing(Models.from_dir(spark, tables_dir).stg_sessions)


def check_trip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged searches and bookings with drop-off before pick-up."""
    m = Models.from_dir(spark, tables_dir)
    return quality.check_trip_dates(m.stg_searches, m.stg_bookings)


def check_refund_within_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations refunding more than the booking's total."""
    m = Models.from_dir(spark, tables_dir)
    return quality.check_refund_within_total(m.stg_cancellations, m.stg_bookings)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and verdict of each of the 61 check uses."""
    return quality.quality_report(_checked_models(spark, tables_dir))


def trust_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the built data may be consumed."""
    return quality.trust_gate(quality.quality_report(_checked_models(spark, tables_dir)))


# Quality runs of a history: each sees what had arrived by the start of a month, the last one everything.
QUALITY_RUNS = [dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1),
                dt.datetime(2025, 4, 1), None]


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the check suite as of several dates, and return the stored history of its results."""
    raw = Models.from_dir(spark, tables_dir).raw
    history, alerts = (job_path(spark, tables_dir, "quality_history", table) for table in ("history", "alerts"))
    folder = scratch_folder(spark, "models")
    models = quality_runs.models_as_of(raw, QUALITY_RUNS, folder)
    reports = written(quality.quality_reports(models, len(QUALITY_RUNS)), "reports")
    delete_scratch(spark, folder)
    for run in range(1, len(QUALITY_RUNS) + 1):
        quality_runs.record_run(reports.filter(f"run = {run}").drop("run"), history, alerts, run)
    found = quality_runs.read_history(spark, history)
    return found.select("run", *[c for c in found.columns if c != "run"])


def defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw inputs."""
    return quality.defect_profile(Models.from_dir(spark, tables_dir).raw)


# Governed business metrics --------------------------------------------------------------------

def metric_valid_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid revenue by partner tier, partner country and booking status."""
    return metrics.metric_valid_revenue(Models.from_dir(spark, tables_dir).fct_bookings)


def metric_session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-bot sessions that booked, by country and device."""
    return metrics.metric_session_conversion(Models.from_dir(spark, tables_dir).fct_sessions)


def metric_search_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that booked over sessions that searched, by country and device."""
    return metrics.metric_search_conversion(Models.from_dir(spark, tables_dir).fct_sessions)


def metric_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled over all bookings, by partner tier and country."""
    return metrics.metric_cancellation_rate(Models.from_dir(spark, tables_dir).fct_bookings, base="all")


def metric_cancellation_rate_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled over confirmed bookings, by partner tier and country."""
    return metrics.metric_cancellation_rate(Models.from_dir(spark, tables_dir).fct_bookings, base="confirmed")


def metric_late_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations after pick-up over all cancellations, by partner tier and country."""
    return metrics.metric_late_cancellation_rate(Models.from_dir(spark, tables_dir).fct_bookings)


def metric_avg_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid revenue per valid booking, by partner tier, country and booking status."""
    return metrics.metric_avg_ticket(Models.from_dir(spark, tables_dir).fct_bookings)


def metric_observed_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed lifetime value of each user with a non-bot session."""
    m = Models.from_dir(spark, tables_dir)
    return analyses.observed_ltv(m.dim_users, m.fct_bookings)


def metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six governed business metrics at total grain."""
    m = Models.from_dir(spark, tables_dir)
    return metrics.metric_totals(m.fct_sessions, m.fct_bookings, analyses.observed_ltv(m.dim_users, m.fct_bookings))


def gross_booking_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross booked value beside valid revenue, by partner tier, country and booking status."""
    return metrics.gross_booking_amount(Models.from_dir(spark, tables_dir).fct_bookings)


def revenue_share_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total valid revenue by partner tier."""
    return metrics.revenue_share(Models.from_dir(spark, tables_dir).fct_bookings, ["partner_tier"])


def revenue_share_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total valid revenue by partner."""
    return metrics.revenue_share_by_partner(Models.from_dir(spark, tables_dir).fct_bookings)


def revenue_by_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue by the marketing channel and campaign that last brought the user in."""
    m = Models.from_dir(spark, tables_dir)
    return attribution.revenue_by_last_touch(m.stg_sessions, m.fct_bookings)


def segment_cancellation_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's risk segment with the segment's cancellation rate."""
    return risk.segment_cancellation_risk(Models.from_dir(spark, tables_dir).fct_bookings)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known when the month closed, beside what it is now."""
    m = Models.from_dir(spark, tables_dir)
    return history.revenue_restatement(m.raw, m.fct_bookings)


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delivered booking value shrinks to revenue that counts, rule by rule."""
    m = Models.from_dir(spark, tables_dir)
    return bridge.revenue_bridge(m.raw.bookings, m.fct_bookings)


def settle_partner_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of monthly commission statements, with every month of the data closed."""
    ledger = job_path(spark, tables_dir, "settle_partner_commissions", "commission_statements")
    return settlement.close_months(Models.from_dir(spark, tables_dir).raw, ledger)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, bookings and revenue of each first-access month's users in the months that follow."""
    m = Models.from_dir(spark, tables_dir)
    return retention.user_retention(m.stg_sessions, m.fct_bookings)


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and bookings per search, by car category and shown price."""
    m = Models.from_dir(spark, tables_dir)
    return demand.price_response(m.fct_sessions, m.stg_searches, m.stg_bookings)


def fraud_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with signs of fraud, for manual review."""
    m = Models.from_dir(spark, tables_dir)
    return review.fraud_review_queue(m.stg_bookings, m.stg_sessions, m.stg_cancellations)


def score_bot_sessions_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session's signs of a bot, to review sessions that the upstream label misses."""
    m = Models.from_dir(spark, tables_dir)
    return review.score_bot_sessions(m.stg_sessions, m.stg_searches)


def snapshot_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of partner attributes with validity periods, and return it as read back."""
    snapshots = history.snapshot_partners(Models.from_dir(spark, tables_dir).raw.partners)
    return overwrite_table(snapshots, job_path(spark, tables_dir, "snapshot_partners", "partner_history"))


# Marts and privacy ---------------------------------------------------------------------

def agg_conversion_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conversion mart and return it as read back."""
    mart = marts.agg_conversion_by_segment(Models.from_dir(spark, tables_dir).fct_sessions)
    return overwrite_table(mart, job_path(spark, tables_dir, "agg_conversion_by_segment", "agg_conversion_by_segment"))


def agg_user_cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write observed lifetime value by month of first access as a mart, and return it as read back."""
    return overwrite_table(cohort_ltv(spark, tables_dir), job_path(spark, tables_dir, "agg_user_cohort_ltv", "agg_user_cohort_ltv"))


def agg_partner_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partner KPI mart and return it as read back."""
    m = Models.from_dir(spark, tables_dir)
    mart = marts.agg_partner_kpis(m.dim_partners, m.fct_bookings)
    return overwrite_table(mart, job_path(spark, tables_dir, "agg_partner_kpis", "agg_partner_kpis"))


def agg_partner_operational_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partner operations mart and return it as read back."""
    mart = marts.agg_partner_operational_quality(Models.from_dir(spark, tables_dir).fct_bookings)
    return overwrite_table(mart, job_path(spark, tables_dir, "agg_partner_operational_quality",
                                          "agg_partner_operational_quality"))


def protect_pii_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user dimension with pseudonymized user ids and return it as read back."""
    shared = privacy.pseudonymize(Models.from_dir(spark, tables_dir).dim_users)
    return overwrite_table(shared, job_path(spark, tables_dir, "protect_pii_users", "dim_users_shared"))


def protect_pii_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the session fact with pseudonymized user ids and return it as read back."""
    shared = privacy.pseudonymize(Models.from_dir(spark, tables_dir).fct_sessions)
    return overwrite_table(shared, job_path(spark, tables_dir, "protect_pii_sessions", "fct_sessions_shared"))


def mask_partner_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner dimension with masked contact emails."""
    return privacy.mask_contacts(Models.from_dir(spark, tables_dir).dim_partners)


# Incremental loads, backfills and repair -------------------------------------------------

FIRST_RUN_CUTOFF = dt.datetime(2025, 2, 1)
REPAIR_CUTOFF = dt.datetime(2025, 1, 1)


def _empty_target(table: facts.FactTable, rows: DataFrame) -> None:
    """Reset a job's own target to an empty table."""
    overwrite_table(table.prepare(rows).limit(0), table.path, table.partition)


def load_fct_sessions_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session fact built from rows that arrived before the first cut-off, then refreshed
    incrementally from its high-water mark over all rows."""
    m = Models.from_dir(spark, tables_dir)
    table = facts.session_fact(job_path(spark, tables_dir, "load_fct_sessions_incremental", "fct_sessions"))
    return refresh.incremental_after_history(table, m.raw, refresh.session_rows, touched.sessions_from, FIRST_RUN_CUTOFF)


def load_fct_bookings_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking fact built from rows that arrived before the first cut-off, then refreshed
    incrementally from its high-water mark over all rows."""
    m = Models.from_dir(spark, tables_dir)
    table = facts.booking_fact(job_path(spark, tables_dir, "load_fct_bookings_incremental", "fct_bookings"))
    return refresh.incremental_after_history(table, m.raw, refresh.booking_rows, touched.bookings_from, FIRST_RUN_CUTOFF)


def load_fct_sessions_retroactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session fact built from rows that arrived before the first cut-off, then brought up to date with
    every session that later rows touch, however old."""
    raw = Models.from_dir(spark, tables_dir).raw
    table = facts.session_fact(job_path(spark, tables_dir, "load_fct_sessions_retroactive", "fct_sessions"))
    table.load_full(refresh.session_rows(raw.arrived_before(FIRST_RUN_CUTOFF)))
    return refresh.reload_touched_sessions(table, raw, FIRST_RUN_CUTOFF)


def load_fct_bookings_retroactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking fact built from rows that arrived before the first cut-off, then brought up to date with
    every booking that later rows touch, however old."""
    raw = Models.from_dir(spark, tables_dir).raw
    table = facts.booking_fact(job_path(spark, tables_dir, "load_fct_bookings_retroactive", "fct_bookings"))
    table.load_full(refresh.booking_rows(raw.arrived_before(FIRST_RUN_CUTOFF)))
    return refresh.reload_touched_bookings(table, raw, FIRST_RUN_CUTOFF)


def backfill_fct_sessions_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log of which sessions each replayed daily refresh upserted, and return it as read back."""
    log = refresh.daily_session_changes(Models.from_dir(spark, tables_dir).raw)
    path = job_path(spark, tables_dir, "backfill_fct_sessions_daily_changes", "session_changes")
    return overwrite_table(log, path, "refresh_date", cluster_by=["session_id"]).select(log.columns)


def backfill_fct_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily session refresh over every arrival day from an empty target."""
    raw = Models.from_dir(spark, tables_dir).raw
    table = facts.session_fact(job_path(spark, tables_dir, "backfill_fct_sessions_daily", "fct_sessions"), daily=True)
    _empty_target(table, refresh.session_rows(raw))
    return refresh.daily_backfill(table, raw, replay.session_upserts, [raw.sessions, raw.searches, raw.bookings])


def backfill_fct_bookings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily booking refresh over every arrival day from an empty target."""
    raw = Models.from_dir(spark, tables_dir).raw
    table = facts.booking_fact(job_path(spark, tables_dir, "backfill_fct_bookings_daily", "fct_bookings"), daily=True)
    _empty_target(table, refresh.booking_rows(raw))
    return refresh.daily_backfill(table, raw, replay.booking_upserts, [raw.bookings, raw.cancellations])


def incremental_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose incrementally loaded fact row differs from a full rebuild."""
    full = load_fct_bookings_full(spark, tables_dir)
    incremental = load_fct_bookings_incremental(spark, tables_dir)
    return differing_keys(full, incremental, "booking_id")


def repair_fct_bookings_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental booking fact with every month from the repair cut-off rebuilt from a full build."""
    m = Models.from_dir(spark, tables_dir)
    table = facts.booking_fact(job_path(spark, tables_dir, "repair_fct_bookings_months", "fct_bookings"))
    refresh.incremental_after_history(table, m.raw, refresh.booking_rows, touched.bookings_from, FIRST_RUN_CUTOFF)
    return refresh.repair_months(spark, table, m.fct_bookings, REPAIR_CUTOFF)


def nightly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily entry point: every model built, marts written, checks run; row count per model."""
    return build.nightly_build(spark, tables_dir, job_path(spark, tables_dir, "nightly_build"))


# Sharing -----------------------------------------------------------------------------------

def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the bot-burst sessions as a headered CSV folder and read it back as text."""
    result = suspected_bot_sessions_events(spark, tables_dir)
    path = job_path(spark, tables_dir, "export_results_csv", "suspected_bot_sessions_events_csv")
    export_csv(result, path)
    return read_exported_csv(spark, path, result.columns)


# Approximate aggregates --------------------------------------------------------------------

def approx_distinct_users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and approximate distinct signed-in users per country."""
    return approx.approx_distinct_users_by_country(Models.from_dir(spark, tables_dir).fct_sessions)


def approx_searches_per_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of searches per searching session."""
    return approx.approx_searches_per_session_quantiles(Models.from_dir(spark, tables_dir).fct_sessions)


def approx_booking_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of positive booking totals per currency."""
    return approx.approx_booking_amount_quantiles(Models.from_dir(spark, tables_dir).stg_bookings)


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most searched pick-up and drop-off pairs."""
    return approx.approx_top_routes(Models.from_dir(spark, tables_dir).stg_searches)
