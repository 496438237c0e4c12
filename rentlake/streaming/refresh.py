"""Fold arriving delivery records into keyed tables holding each key's newest version.

A keyed table has the cleaned and flagged columns of staging. Beside them it
keeps each row as it was ``delivered``, because which version is newer can depend
on any delivered value. Readers of the cleaned columns don't load it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.operators import dedup_latest
from rentlake.plans import staging
from rentlake.schemas import RAW_BOOKINGS, RAW_SEARCHES, RAW_SESSIONS
from rentlake.sinks import in_partitions, read_table, table_exists, upsert_by_key


@dataclass(frozen=True)
class KeyedSpec:
    """How one raw table folds into its keyed table, partitioned by the month of the event."""

    schema: T.StructType
    key: str
    event_time: str
    clean: Callable[..., DataFrame]
    partition: str
    hidden: str | None = None  # a flag of rows that are stored but not shown

    def stored(self, latest: DataFrame) -> DataFrame:
        """Raw rows as they are stored in the keyed table."""
        raw = latest.select("*", F.struct(*self.schema.names).alias("delivered"))
        return self.clean(raw, keep=("delivered",)).withColumn(self.partition, F.trunc(self.event_time, "month"))

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """The keyed table with all its columns."""
        return read_table(spark, target, self.stored(spark.createDataFrame([], self.schema)).schema)


SESSIONS = KeyedSpec(RAW_SESSIONS, "session_id", "started_at", staging.clean_sessions, "started_month")
SEARCHES = KeyedSpec(RAW_SEARCHES, "search_id", "searched_at", staging.clean_searches, "searched_month", hidden="is_invalid_trip_dates")
BOOKINGS = KeyedSpec(RAW_BOOKINGS, "booking_id", "booked_at", staging.clean_bookings, "booked_month")


def arrival_stream(spark: SparkSession, source: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the delivered Parquet files in ``source``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def fold_batch(batch: DataFrame, target: str, spec: KeyedSpec, before_write: Callable[[list], None] | None = None) -> list:
    """Merge one micro-batch of raw rows into the keyed table at ``target``.

    The batch is reduced to its newest version per key, combined with the
    stored versions of the same keys and reduced again, then upserted. The
    merge only picks a maximum, so applying a batch twice, or batches in any
    order, gives the same table. Returns the touched partitions, which
    ``before_write`` receives before anything is changed.

    Of the whole table only keys are read, to learn in which months the batch's
    keys lie; versions are compared and rewritten in those months alone.
    """
    spark = batch.sparkSession
    newest = [spec.event_time, "ingested_at"]
    latest = dedup_latest(batch, spec.key, newest).persist()
    try:
        months = [r[0] for r in latest.select(F.trunc(spec.event_time, "month")).distinct().collect()]
        old_months: list = []
        merged = latest
        if table_exists(spark, target):
            table, keys = spec.read(spark, target), latest.select(spec.key)
            old_months = [r[0] for r in table.join(keys, spec.key, "left_semi").select(spec.partition).distinct().collect()]
            replaced = table.filter(in_partitions(spec.partition, old_months)).join(keys, spec.key, "left_semi")
            merged = dedup_latest(replaced.select("delivered.*").unionByName(latest), spec.key, newest)
        if before_write is not None:
            before_write(list({*months, *old_months}))
        return upsert_by_key(spark, spec.stored(merged), target, spec.key, spec.partition, old_partitions=old_months)
    finally:
        latest.unpersist()


def read_keyed(spark: SparkSession, target: str, spec: KeyedSpec) -> DataFrame:
    """The keyed table's newest versions, as staging gives them."""
    table = spec.read(spark, target)
    shown = table if spec.hidden is None else table.filter(~F.col(spec.hidden))
    return shown.drop("delivered", spec.partition)


def run_refresh(spark: SparkSession, source: str, target: str, checkpoint: str, spec: KeyedSpec,
                on_batch: Callable[[list], None] | None = None, max_files_per_trigger: int | None = None,
                journal: str | None = None) -> None:
    """Process every file now in ``source`` into the keyed table and stop (availableNow).

    Progress is kept in ``checkpoint``; calling again after new files arrive
    resumes from there and processes only the new files. ``on_batch`` receives
    the touched partitions after each micro-batch.

    A stop between the two makes the batch run again, when the keyed table no
    longer tells where the old versions were. With a ``journal`` folder, the touched
    partitions are noted there under the batch's number before the table
    changes, and ``on_batch`` gets all that were noted.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        entry = f"{journal}/{batch_id}"
        noted: list = []

        def note(touched: list) -> None:
            if journal is not None:
                if table_exists(spark, entry):
                    noted.extend(r[0] for r in spark.read.parquet(entry).collect())
                spark.createDataFrame([(m,) for m in {*noted, *touched}], "touched date").coalesce(1).write.mode("overwrite").parquet(entry)

        touched = fold_batch(batch, target, spec, note)
        if on_batch is not None:
            on_batch(list({*touched, *noted}))

    run_batches(spark, source, checkpoint, spec, handle, max_files_per_trigger)


def run_batches(spark: SparkSession, source: str, checkpoint: str, spec: KeyedSpec, handle: Callable[[DataFrame, int], None],
                max_files_per_trigger: int | None = None) -> None:
    """Pass every file now in ``source`` that ``checkpoint`` doesn't know yet to ``handle``, in numbered batches, and stop."""
    query = (
        arrival_stream(spark, source, spec.schema, max_files_per_trigger).writeStream
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
