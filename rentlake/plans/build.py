"""The nightly build: every model, the written marts, the quality suite and the trust verdict."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import facts, quality
from rentlake.plans.models import Models
from rentlake.sinks import overwrite_table, table_exists
from rentlake.sources import load_raw_tables, publish_views

RELATIONS = [
    "stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations", "stg_partners",
    "int_sessions_enriched", "int_bookings_enriched", "dim_partners", "dim_users", "fct_sessions", "fct_bookings",
]


def nightly_build(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Build every model from the raw tables under ``tables_dir`` into the folder ``root``.

    Facts load in full when their table does not exist yet and incrementally
    (high-water mark and upsert) otherwise; both dimensions, the quality report
    and the trust verdict are rewritten; every model is published as a
    temporary view under its name. Returns (relation, row_count) per model,
    counted on the materialized models and on the written tables.
    """
    models = Models(load_raw_tables(spark, tables_dir)).materialized()
    sessions = facts.session_fact(f"{root}/fct_sessions")
    bookings = facts.booking_fact(f"{root}/fct_bookings")
    if table_exists(spark, sessions.path) and table_exists(spark, bookings.path):
        sessions.load_incremental(models.fct_sessions)
        bookings.load_incremental(models.fct_bookings)
        fct_sessions = sessions.read(spark, models.fct_sessions)
        fct_bookings = bookings.read(spark, models.fct_bookings)
    else:
        fct_sessions = sessions.load_full(models.fct_sessions)
        fct_bookings = bookings.load_full(models.fct_bookings)
    dim_partners = overwrite_table(models.dim_partners, f"{root}/dim_partners")
    dim_users = overwrite_table(models.dim_users, f"{root}/dim_users")

    built = models.all_models()
    built.update(dim_partners=dim_partners, dim_users=dim_users, fct_sessions=fct_sessions,
                 fct_bookings=fct_bookings)
    publish_views(built)

    report = overwrite_table(quality.quality_report(built), f"{root}/quality_report")
    gate = overwrite_table(quality.trust_gate(report), f"{root}/trust_gate")
    publish_views({"quality_report": report, "trust_gate": gate})

    counts = [built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("relation"), "row_count") for name in RELATIONS]
    return reduce(lambda a, b: a.unionByName(b), counts)
