"""The results of all quality runs, kept so that new failures stand out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import latest_as_of
from rentlake.plans import dims, enrich, quality, staging
from rentlake.plans.quality import CRITICAL_TYPES
from rentlake.sinks import overwrite_table, read_table, replace_partitions, table_exists
from rentlake.sources import RawTables

CHECK = ["model", "check_type", "column_name"]
HISTORY = ("model string, check_type string, column_name string, failures bigint, passed boolean, previous_failures bigint, "
           "newly_failed boolean, run int")


def models_as_of(raw: RawTables, moments: list[dt.datetime | None], folder: str) -> dict[str, DataFrame]:
    """The checked columns of every model, built from what had arrived before each of ``moments``; None sees all rows.

    The models of all runs are built together and stored in ``folder``. The column
    ``runs`` has bit i set where the i-th run, counted from 1, has the row, so a
    row that many runs share is read, compared and stored once.
    """
    spark, n_runs = raw.sessions.sparkSession, len(moments)
    models: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{folder}/{name}")
        models[name] = read_table(spark, f"{folder}/{name}", df.schema)

    def newest(log: DataFrame, key: str, event_time: str) -> DataFrame:
        return latest_as_of(log, key, [event_time, "ingested_at"], "ingested_at", moments)

    def by_run(df: DataFrame) -> DataFrame:
        return df.select("*", quality.each_run(n_runs).alias("run")).drop("runs")

    keep = ("runs",)
    columns = quality.checked_columns()
    store("stg_sessions", staging.clean_sessions(newest(raw.sessions, "session_id", "started_at"), keep))
    # Searches are most of the data, and the other models only count them.
    store("stg_searches", staging.stage_searches_from_latest(newest(raw.searches, "search_id", "searched_at"), keep)
          .select(*columns["stg_searches"], "dropoff_date", "runs"))
    store("stg_bookings", staging.clean_bookings(newest(raw.bookings, "booking_id", "booked_at"), keep=keep))
    store("stg_cancellations", staging.clean_cancellations(newest(raw.cancellations, "cancellation_id", "cancelled_at"), keep))
    store("stg_partners", staging.stage_partners(raw.partners).withColumn("runs", F.lit((2 << n_runs) - 2).cast("long")))

    sessions, searches, bookings, cancellations = (
        by_run(models[name]) for name in ("stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations"))
    partners, run = models["stg_partners"].drop("runs"), ("run",)
    int_sessions = enrich.enrich_sessions(sessions, searches, bookings, by=run)
    built = {
        "int_sessions_enriched": int_sessions,
        "int_bookings_enriched": enrich.enrich_bookings(bookings, partners, cancellations, by=run),
        "dim_users": dims.dim_users(sessions, bookings, by=run),
        "fct_bookings": enrich.collapsed_bookings(bookings, partners, cancellations, by=run),
    }
    for name, df in built.items():
        wanted = {*columns[name], *(columns["fct_sessions"] if name == "int_sessions_enriched" else [])}
        store(name, df.select(*sorted(wanted), F.expr("shiftleft(1L, run)").alias("runs")))
    models["fct_sessions"] = models["int_sessions_enriched"]
    store("dim_partners", dims.dim_partners(partners).select(*columns["dim_partners"], F.lit((2 << n_runs) - 2).cast("long").alias("runs")))
    return models


def record_run(report: DataFrame, history: str, alerts: str, run: int) -> None:
    """Add a quality report to the table ``history`` as run number ``run``, and its alerts to the table ``alerts``.

    Each check is compared with the run before. One that fails now and passed
    then, or has no earlier result, has newly failed; where it is critical for the trust in the
    data, it is an alert. Recording a run again replaces its own rows and no
    others.
    """
    spark = report.sparkSession
    before = read_history(spark, history).filter(F.col("run") == run - 1).select(*CHECK, F.col("failures").alias("previous_failures"))
    compared = report.join(before, CHECK, "left").select(
        *CHECK, "failures", "passed", "previous_failures",
        (~F.col("passed") & (F.coalesce("previous_failures", F.lit(0)) == 0)).alias("newly_failed"), F.lit(run).alias("run"))
    _put_run(compared, history, run)
    recorded = read_history(spark, history).filter(F.col("run") == run)
    _put_run(recorded.filter(F.col("newly_failed") & F.col("check_type").isin(*CRITICAL_TYPES)), alerts, run)


def _put_run(rows: DataFrame, path: str, run: int) -> None:
    spark = rows.sparkSession
    if table_exists(spark, path):
        replace_partitions(spark, rows, path, "run", [run], rows.schema)
    else:
        overwrite_table(rows, path, "run")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a history or alert table; none if no run has been recorded yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], HISTORY)
    return read_table(spark, path, spark.createDataFrame([], HISTORY).schema)
