"""Daily monitor of arriving booking records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.schemas import RAW_BOOKINGS
from rentlake.sinks import overwrite_table, read_table, replace_partitions, table_exists
from rentlake.streaming.refresh import arrival_stream

KNOWN_STATUSES = ("confirmed", "pending", "cancelled", "no_show", "completed")
MONITOR_COLUMNS = ["arrival_date", "rows_arrived", "late_rows", "repeated_rows", "reversed_dates", "bad_amount",
                   "unknown_status"]


def arrival_partials(batch: DataFrame) -> DataFrame:
    """Per arrival date and distinct row (by content hash): how often it arrived and its flags."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in batch.columns]), exact), 256)
    late = F.col("ingested_at") > F.col("booked_at") + F.expr("INTERVAL 24 HOURS")
    amount = F.col("total_amount")
    return batch.select(
        F.to_date("ingested_at").alias("arrival_date"), row_hash.alias("row_hash"),
        flag(late).alias("late"),
        flag(F.col("dropoff_date") < F.col("pickup_date")).alias("reversed"),
        (amount.isNull() | flag(amount <= 0) | flag(amount > 15000)).alias("bad"),
        (~flag(F.lower("status").isin(*KNOWN_STATUSES))).alias("unknown"),
    ).groupBy("arrival_date", "row_hash").agg(
        F.count(F.lit(1)).alias("n"), F.max("late").alias("late"), F.max("reversed").alias("reversed"),
        F.max("bad").alias("bad"), F.max("unknown").alias("unknown"))


def monitor_rows(partials: DataFrame) -> DataFrame:
    """The monitor table from the per-row partials of all batches."""
    per_row = partials.groupBy("arrival_date", "row_hash").agg(
        F.sum("n").alias("n"), F.max("late").alias("late"), F.max("reversed").alias("reversed"),
        F.max("bad").alias("bad"), F.max("unknown").alias("unknown"))

    def rows_where(c: str):
        return F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).cast("long")

    return per_row.groupBy("arrival_date").agg(
        F.sum("n").cast("long").alias("rows_arrived"),
        rows_where("late").alias("late_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows_where("reversed").alias("reversed_dates"),
        rows_where("bad").alias("bad_amount"),
        rows_where("unknown").alias("unknown_status"),
    ).select(*MONITOR_COLUMNS)


def run_defect_monitor(spark: SparkSession, source: str, partials: str, monitor: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Keep one monitoring row per arrival date current as booking records arrive.

    Each micro-batch writes its per-row partials into its own ``batch_id``
    partition (overwritten on replay, so a replay never double counts), by
    arrival date. The dates it touched are then recomputed from the partials of
    these dates alone, and replaced in the monitor table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = arrival_partials(batch)
        part.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{partials}/batch_id={batch_id}")
        schema = part.schema.add("batch_id", "long")
        written = read_table(spark, partials, schema).filter(F.col("batch_id") == batch_id)
        dates = [r[0] for r in written.select("arrival_date").distinct().collect()]
        if not dates:
            return
        rows = monitor_rows(read_table(spark, partials, schema).filter(F.col("arrival_date").isin(dates)))
        rows = rows.withColumn("arrival_day", F.col("arrival_date"))
        if not table_exists(spark, monitor):
            overwrite_table(rows, monitor, "arrival_day")
        else:
            replace_partitions(spark, rows, monitor, "arrival_day", dates, rows.schema)

    query = (arrival_stream(spark, source, RAW_BOOKINGS, max_files_per_trigger).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_monitor(spark: SparkSession, monitor: str) -> DataFrame:
    schema = ("arrival_date date, rows_arrived bigint, late_rows bigint, repeated_rows bigint, "
              "reversed_dates bigint, bad_amount bigint, unknown_status bigint, arrival_day date")
    return spark.read.schema(schema).parquet(monitor).select(*MONITOR_COLUMNS)
