"""Search-burst alerts on tumbling five-minute windows, raised as searches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sinks import in_partitions, table_exists, upsert_by_key
from rentlake.streaming.refresh import SEARCHES, run_batches

ALERT_SCHEMA = "session_id string, window_start timestamp_ntz, window_end timestamp_ntz, searches bigint, " \
               "window_date date"
SEEN_SCHEMA = "session_id string, search_id string, searched_at timestamp_ntz, window_date date, batch bigint"


def window_counts(searches: DataFrame, minutes: int = 5) -> DataFrame:
    """Distinct search ids per session and tumbling clock window; exact repeats and several
    versions of one search in a window count once. Works on a stream or a table."""
    timed = searches.filter(F.col("session_id").isNotNull() & F.col("searched_at").isNotNull())
    windowed = timed.withColumn("w", F.window("searched_at", f"{minutes} minutes"))
    return (
        windowed.dropDuplicates(["session_id", "w", "search_id"])
        .groupBy("session_id", "w").count()
        .select("session_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                F.col("count").cast("long").alias("searches"))
    )


def run_burst_alerts(spark: SparkSession, source: str, alerts: str, checkpoint: str, threshold: int = 50,
                     minutes: int = 5, max_files_per_trigger: int | None = None) -> None:
    """Raise an alert row for every (session, window) with more than ``threshold`` searches.

    The searches seen so far are kept beside the stream's progress in ``checkpoint``, by the
    date of their window, so every row counts however late it arrives. A batch adds
    its own and counts the windows of its dates again. Only sessions with enough rows in
    one window to cross the threshold have their distinct searches counted. Their
    alerts are upserted into the alert table keyed by (session_id, window_start). A batch
    that runs again replaces its own searches, which makes it harmless.
    """
    seen = f"{checkpoint}/seen"
    window = F.window("searched_at", f"{minutes} minutes").start

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.filter("session_id is not null and searched_at is not null")
         .select("session_id", "search_id", "searched_at", window.alias("start")).withColumn("window_date", F.to_date("start")).drop("start")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("window_date").parquet(f"{seen}/batch={batch_id}"))
        searches = spark.read.schema(SEEN_SCHEMA).parquet(seen)
        dates = [r[0] for r in searches.filter(F.col("batch") == batch_id).select("window_date").distinct().collect()]
        if not dates:
            return
        searches = searches.filter(in_partitions("window_date", dates))
        busy = searches.groupBy("session_id", window.alias("start")).count().filter(F.col("count") > threshold).select("session_id").distinct()
        crossing = (window_counts(searches.join(busy, "session_id", "left_semi"), minutes).filter(F.col("searches") > threshold)
                    .withColumn("window_date", F.to_date("window_start")).persist())
        try:
            days = [r[0] for r in crossing.select("window_date").distinct().collect()]
            if days:
                upsert_by_key(spark, crossing, alerts, ["session_id", "window_start"], "window_date", old_partitions=days)
        finally:
            crossing.unpersist()

    run_batches(spark, source, checkpoint, SEARCHES, handle, max_files_per_trigger)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far; none if none was ever raised."""
    found = spark.read.schema(ALERT_SCHEMA).parquet(alerts) if table_exists(spark, alerts) else spark.createDataFrame([], ALERT_SCHEMA)
    return found.drop("window_date")
