"""Range counts over event times per key, safe for keys holding a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import epoch_micros

_MICROS = 1_000_000


def range_counts(
    events: DataFrame,
    key: str,
    ts: str,
    width_seconds: int = 300,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """For each key and distinct event time t: rows at exactly t and rows in [t, t + width].

    Returns columns (key, window_start, at_start, in_window). Rows with a NULL
    key or time take no part.

    No self-join: events are first counted per (key, t), then a range frame sums
    those counts. To keep a hot key (a crawler session with a tenth of all rows)
    from landing in one task, the frame is partitioned by (key, time bucket):
    each bucket also receives a halo copy of the first ``width`` seconds of the
    next bucket, so every window is complete inside one partition and the halo
    rows are discarded after the frame is evaluated. Work per partition is then
    bounded by the distinct event times in ``bucket + width`` seconds.
    """
    if width_seconds > bucket_seconds:
        raise ValueError("width_seconds must not exceed bucket_seconds")
    width = width_seconds * _MICROS
    bucket = bucket_seconds * _MICROS
    per_time = (
        events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, ts)
        .agg(F.count(F.lit(1)).alias("at_start"))
        .withColumn("__us", epoch_micros(ts))
        .withColumn("__own", F.floor(F.col("__us") / F.lit(bucket)))
    )
    in_halo = (F.col("__us") - F.col("__own") * F.lit(bucket)) <= F.lit(width)
    placed = per_time.withColumn(
        "__bucket",
        F.explode(F.when(in_halo, F.array(F.col("__own"), F.col("__own") - 1)).otherwise(F.array(F.col("__own")))),
    )
    frame = Window.partitionBy(key, "__bucket").orderBy("__us").rangeBetween(0, width)
    return (
        placed.withColumn("in_window", F.sum("at_start").over(frame))
        .filter(F.col("__bucket") == F.col("__own"))
        .select(F.col(key), F.col(ts).alias("window_start"), "at_start", F.col("in_window").cast("long"))
    )


def latest_until(events: DataFrame, seen: DataFrame, key: str, at: str, seen_at: str, name: str) -> DataFrame:
    """``events`` with the struct ``name``: the latest row of ``seen`` with the same key, at or before the event.

    Of rows seen at the same time, the one with the greatest other columns
    counts, compared in order. NULL where there is none, or where the event has
    no key or time.

    Both tables go through one sorted pass; rows are never paired. Each pass
    covers a day of one key, so that a key with very many rows is spread over
    tasks. The last row seen on earlier days is found from one row a day.
    """
    row = F.struct(seen_at, *[c for c in seen.columns if c not in (key, seen_at)])
    event = F.struct(*events.columns)
    present = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = events.filter(present).select(F.col(key).alias("k"), F.col(at).alias("t"), event.alias("event"))
    known = seen.filter(F.col(key).isNotNull() & F.col(seen_at).isNotNull()).select(F.col(key).alias("k"), F.col(seen_at).alias("t"), row.alias("seen"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("day", F.to_date("t"))
    before = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("k", "day").agg(F.max("seen").alias("last")).select("k", "day", F.max("last").over(before).alias("earlier"))
    # The default frame of an ordered window ends with all rows of the current time.
    today = both.withColumn("seen", F.max("seen").over(Window.partitionBy("k", "day").orderBy("t"))).filter("event is not null")
    found = today.join(earlier, ["k", "day"]).select("event.*", F.coalesce("seen", "earlier").alias(name))
    return found.unionByName(events.filter(~present), allowMissingColumns=True)


def totals_before(events: DataFrame, key: str, ts: str, values: list[str]) -> DataFrame:
    """For each key and distinct time: the sums of ``values`` over the key's rows at earlier times, 0 at the first.

    Rows without a key or time take no part. Sums run within one day of a key,
    on top of the total of its earlier days, so a key that holds a large share
    of all rows is spread over tasks.
    """
    per_time = (events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts)
                .agg(*[F.sum(v).alias(v) for v in values]).withColumn("__day", F.to_date(ts)))
    earlier_days = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy(key, "__day").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    days = per_time.groupBy(key, "__day").agg(*[F.sum(v).alias(v) for v in values]).select(
        key, "__day", *[F.coalesce(F.sum(v).over(earlier_days), F.lit(0)).alias(f"__{v}") for v in values])
    today = per_time.select(key, ts, "__day", *[F.coalesce(F.sum(v).over(earlier_today), F.lit(0)).alias(v) for v in values])
    return today.join(days, [key, "__day"]).select(key, ts, *[(F.col(v) + F.col(f"__{v}")).alias(v) for v in values])
