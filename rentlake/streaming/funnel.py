"""The session funnel kept current from arriving sessions, searches and bookings.

Between the arriving records and the dashboard stand two tables. ``activity`` has
one narrow row per session with its group and its numbers of searches and
bookings. ``months`` has the funnel's counts for each month of that table. A batch
changes the rows of the sessions that it touches, then the counts of their months,
and the dashboard adds up the months.

The records themselves are kept as a log of versions. A batch adds those that are
newer than the stored ones and rewrites none, so it writes no more than it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.operators import dedup_latest
from rentlake.plans.analyses import conversion_rates, stage_counts
from rentlake.sinks import (delete_scratch, in_partitions, overwrite_table, read_table, replace_partitions, table_exists,
                            upsert_by_key)
from rentlake.streaming.refresh import BOOKINGS, SEARCHES, SESSIONS, KeyedSpec, run_batches

SPECS = {"sessions": SESSIONS, "searches": SEARCHES, "bookings": BOOKINGS}
GROUP = ["country", "device"]
# A session keeps the month in which it was first heard of, so its row never moves.
ACTIVITY = "session_id string, country string, device string, is_counted boolean, searches bigint, bookings bigint, month date"


def _activity(spark: SparkSession, path: str) -> DataFrame:
    empty = spark.createDataFrame([], ACTIVITY)
    return read_table(spark, path, empty.schema) if table_exists(spark, path) else empty


def fold_batch(batch: DataFrame, batch_id: int, versions: str, spec: KeyedSpec) -> tuple[DataFrame, DataFrame]:
    """Add the batch's records that are newer than their stored versions to the log ``versions``.

    Returns the versions that were the newest before, and those that take their
    place, both cleaned. Each batch has a folder of its own and is compared with the others alone, so
    a batch that runs again writes and returns the same rows.
    """
    spark, month = batch.sparkSession, spec.partition
    newest = [spec.event_time, "ingested_at"]
    schema = spark.createDataFrame([], spec.schema).withColumn(month, F.current_date()).withColumn("batch", F.lit(0).cast("long")).schema

    earlier = spark.createDataFrame([], spec.schema)
    if table_exists(spark, versions):
        others = read_table(spark, versions, schema).filter(F.col("batch") != batch_id)
        # Of the whole log only keys are read, to learn in which months the batch's records have versions.
        months = [r[0] for r in others.join(batch.select(spec.key), spec.key, "left_semi").select(month).distinct().collect()]
        earlier = others.filter(in_partitions(month, months)).select(spec.schema.names)

    # Of equal versions the stored one comes first, as this column decides last.
    arrived = earlier.join(batch.select(spec.key), spec.key, "left_semi").withColumn("is_new", F.lit(False)).unionByName(
        batch.withColumn("is_new", F.lit(True)))
    newer = dedup_latest(arrived, spec.key, newest).filter("is_new").drop("is_new")
    (newer.withColumn(month, F.trunc(spec.event_time, "month")).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(month).parquet(f"{versions}/batch={batch_id}"))
    new = read_table(spark, versions, schema).filter(F.col("batch") == batch_id).select(spec.schema.names)
    old = dedup_latest(earlier.join(new.select(spec.key), spec.key, "left_semi"), spec.key, newest)
    return spec.stored(old), spec.stored(new)


def session_changes(new: DataFrame) -> DataFrame:
    """The group of each session, and whether the funnel counts it."""
    return new.filter("session_id is not null").select("session_id", *GROUP, (~flag(F.col("is_bot"))).alias("is_counted"),
                                                       F.col(SESSIONS.partition).alias("month"))


def child_changes(name: str, spec: KeyedSpec, old: DataFrame, new: DataFrame, activity: DataFrame) -> DataFrame:
    """The new number of searches or bookings of each session that gains or loses some.

    A newer version can hide a record or move it to another session.
    """
    def side(rows: DataFrame, step: int) -> DataFrame:
        shown = rows if spec.hidden is None else rows.filter(~F.col(spec.hidden))
        return shown.filter("session_id is not null").select("session_id", F.lit(step).alias("step"), F.col(spec.partition).alias("month"))

    steps = (side(new, 1).union(side(old, -1)).groupBy("session_id")
             .agg(F.sum("step").alias("step"), F.min("month").alias("month")).filter("step <> 0"))
    return steps.join(activity.select("session_id", name), "session_id", "left").select(
        "session_id", (F.coalesce(name, F.lit(0)) + F.col("step")).alias(name), "month")


def change_activity(spark: SparkSession, changes: DataFrame, path: str) -> list:
    """Set the columns that ``changes`` has in its sessions' rows; returns the months of these rows."""
    activity = _activity(spark, path)
    months = [r[0] for r in activity.join(changes, "session_id", "left_semi").select("month").distinct().collect()]
    stored = activity.filter(in_partitions("month", months)).select("session_id", F.struct(*activity.columns[1:]).alias("stored"))
    joined = changes.join(stored, "session_id", "left")
    found = F.col("stored").isNotNull()

    def value(c: str):
        if c == "month":
            return F.when(found, F.col("stored.month")).otherwise(F.col("month"))
        if c in changes.columns:
            return F.col(c)
        return F.coalesce(F.col(f"stored.{c}"), F.lit({"is_counted": False, "searches": 0, "bookings": 0}.get(c)))

    rows = joined.select([value(f.name).cast(f.dataType).alias(f.name) for f in activity.schema])
    return upsert_by_key(spark, rows, path, "session_id", "month", old_partitions=months)


def publish(spark: SparkSession, activity: str, months: str, dashboard: str, touched: list) -> None:
    """Count the touched months again and replace the dashboard by the sum of all months."""
    if not touched:
        return
    sessions = _activity(spark, activity).filter(in_partitions("month", touched) & F.col("is_counted"))
    counts = stage_counts(sessions.withColumn("has_search", F.col("searches") > 0).withColumn("has_booking", F.col("bookings") > 0),
                          [*GROUP, "month"])
    if table_exists(spark, months):
        replace_partitions(spark, counts, months, "month", touched, counts.schema)
    else:
        overwrite_table(counts, months, "month")
    stages = [c for c in counts.columns if c not in (*GROUP, "month")]
    total = read_table(spark, months, counts.schema).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in stages])
    overwrite_table(conversion_rates(total), dashboard)


def run_funnel(spark: SparkSession, sources: dict[str, str], versions: dict[str, str], state: str, dashboard: str,
               checkpoints: dict[str, str], max_files_per_trigger: int | None = None) -> None:
    """Keep the funnel dashboard current as sessions, searches and bookings arrive, in any order.

    ``sources``, ``versions`` and ``checkpoints`` name a folder for each of the three;
    ``state`` is a folder for the tables in between. Records without a session id
    aren't counted.

    What a batch changes is noted in ``state`` as final values before the activity table is
    written. A batch that runs again after a stop applies the note, so nothing is
    lost or counted twice. The note's rows go once they are applied; its mark stays, to
    tell that they were. Run one of these jobs at a time on the same folders.
    """
    activity, months = f"{state}/activity", f"{state}/months"

    def handler(name: str, spec: KeyedSpec):
        def handle(batch: DataFrame, batch_id: int) -> None:
            entry = f"{state}/changes/{name}/{batch_id}"
            old, new = fold_batch(batch, batch_id, versions[name], spec)
            marked = table_exists(spark, f"{entry}/complete")
            noted_before = marked and table_exists(spark, f"{entry}/rows")
            if not noted_before:
                changes = session_changes(new) if name == "sessions" else child_changes(name, spec, old, new, _activity(spark, activity))
                # A mark without rows tells that the batch was applied to its end, so nothing is left to change.
                (changes.limit(0) if marked else changes).write.mode("overwrite").parquet(f"{entry}/rows")
                if not marked:
                    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{entry}/complete")
            publish(spark, activity, months, dashboard, change_activity(spark, spark.read.parquet(f"{entry}/rows"), activity))
            if not noted_before:
                delete_scratch(spark, f"{entry}/rows")
        return handle

    for name, spec in SPECS.items():
        run_batches(spark, sources[name], checkpoints[name], spec, handler(name, spec), max_files_per_trigger)


def read_funnel(spark: SparkSession, dashboard: str) -> DataFrame:
    """The dashboard table, biggest groups first."""
    return spark.read.parquet(dashboard).orderBy(
        F.col("total_sessions").desc(), F.col("country").asc_nulls_last(), F.col("device").asc_nulls_last())
