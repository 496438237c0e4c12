"""The two facts, loaded in full or incrementally on a high-water mark and upserted by key.

Facts are Parquet tables partitioned by event month (``started_month`` and
``booked_month``), so time-bounded reads prune partitions and an incremental
load rewrites only the months it touches. A fact that is loaded day after day can
be partitioned by event day instead, so that a load doesn't rewrite its month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import differing_keys
from rentlake.plans import enrich, staging
from rentlake.schemas import BOOKING_FACT_COLUMNS, SESSION_FACT_COLUMNS
from rentlake.sinks import high_watermark, in_partitions, overwrite_table, read_table, upsert_by_key, written
from rentlake.sources import RawTables

EMPTY_WATERMARK = dt.datetime(1900, 1, 1)

SESSION_PARTITION = "started_month"
BOOKING_PARTITION = "booked_month"


def session_fact_rows(raw: RawTables) -> DataFrame:
    """Enriched non-bot sessions over the given raw rows, in fact column order."""
    return enrich.enrich_sessions(
        staging.stage_sessions(raw.sessions),
        staging.stage_searches(raw.searches),
        staging.stage_bookings(raw.bookings),
    ).select(*SESSION_FACT_COLUMNS)


def booking_fact_rows(raw: RawTables) -> DataFrame:
    """Enriched bookings collapsed to one row per booking_id, in fact column order."""
    return enrich.collapsed_bookings(
        staging.stage_bookings(raw.bookings),
        staging.stage_partners(raw.partners),
        staging.stage_cancellations(raw.cancellations),
    ).select(*BOOKING_FACT_COLUMNS)


def _strip(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


class FactTable:
    """A fact table at ``path``: key, event-time column, partition column and column order.

    The partition column holds the month of the event time, or its day if ``daily``.
    """

    def __init__(self, path: str, key: str, ts: str, partition: str, columns: list[str], daily: bool = False):
        self.path, self.key, self.ts, self.partition, self.columns = path, key, ts, partition, columns
        self.daily = daily

    def partition_value(self) -> Column:
        return F.to_date(self.ts) if self.daily else F.trunc(self.ts, "month")

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns).withColumn(self.partition, self.partition_value())

    def load_full(self, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows`` and return the table as read back."""
        written = overwrite_table(self.prepare(rows), self.path, self.partition, cluster_by=[self.key])
        return _strip(written, self.columns)

    def watermark(self, spark: SparkSession, schema_rows: DataFrame) -> dt.datetime:
        return high_watermark(spark, self.path, self.ts, self.prepare(schema_rows).schema, EMPTY_WATERMARK)

    def load_incremental(self, rows: DataFrame, mark: dt.datetime | None = None) -> dt.datetime:
        """Upsert the rows at or after the table's current high-water mark; returns the mark used.

        ``mark`` is that mark where the caller has already read it.
        """
        mark = mark or self.watermark(rows.sparkSession, rows)
        self.upsert(rows.filter(F.col(self.ts) >= F.lit(mark).cast("timestamp_ntz")))
        return mark

    def upsert(self, batch: DataFrame, batch_is_stored: bool = False, old_partitions: list | None = None,
               new_partitions: list | None = None) -> None:
        """Replace the rows of the batch's keys by the batch rows (unique on the key).

        ``batch_is_stored``: the batch is a plain read of stored files, no staging needed.
        ``old_partitions``: those that can hold earlier rows of these keys, where known.
        ``new_partitions``: those of the batch rows, where known.
        """
        upsert_by_key(batch.sparkSession, self.prepare(batch), self.path, self.key, self.partition, batch_is_stored,
                      old_partitions=old_partitions, new_partitions=new_partitions)

    def set_rows(self, keys: DataFrame, rows: DataFrame, months: list) -> None:
        """Make the table hold exactly ``rows`` for these keys, whose earlier rows lie in ``months``.

        Only rows that differ from what is stored are written, and keys without
        a row any more are removed. When nothing differs, no file changes.
        """
        spark = rows.sparkSession
        new = written(self.prepare(rows), "rows")
        stored = read_table(spark, self.path, new.schema).filter(in_partitions(self.partition, months)).join(keys, self.key, "left_semi")
        differing = written(differing_keys(new, stored, self.key), "differing")
        old_months = [r[0] for r in stored.join(differing, self.key, "left_semi").select(self.partition).distinct().collect()]
        upsert_by_key(spark, new.join(differing, self.key, "left_semi"), self.path, self.key, self.partition,
                      also_deleted=differing, old_partitions=old_months)

    def read(self, spark: SparkSession, schema_rows: DataFrame) -> DataFrame:
        return _strip(read_table(spark, self.path, self.prepare(schema_rows).schema), self.columns)


def session_fact(path: str, daily: bool = False) -> FactTable:
    return FactTable(path, "session_id", "started_at", "started_day" if daily else SESSION_PARTITION, SESSION_FACT_COLUMNS, daily)


def booking_fact(path: str, daily: bool = False) -> FactTable:
    return FactTable(path, "booking_id", "booked_at", "booked_day" if daily else BOOKING_PARTITION, BOOKING_FACT_COLUMNS, daily)
