"""Keep the newest delivered version of each key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(
    df: DataFrame,
    key: str | Sequence[str],
    newest_first: Sequence[Column | str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first by ``newest_first`` (each descending, NULLs last),
    then by ``tiebreak`` columns ascending with NULLs last.

    ``tiebreak`` defaults to every remaining column in schema order, so the
    winner never depends on row order or partitioning. All NULL keys form one
    group, as in SQL PARTITION BY.

    Plan: row_number() = 1 over the key. Spark rewrites this into a partial
    WindowGroupLimit before the shuffle, so each map task forwards at most one
    row per key; a key holding a large share of the rows does not inflate the
    shuffle or a single reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*version_order(df, keys, newest_first, tiebreak))
    rn = "__version_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def latest_as_of(df: DataFrame, key: str, newest_first: Sequence[str], arrived: str, moments: Sequence[dt.datetime | None]) -> DataFrame:
    """``dedup_latest`` over the rows that had arrived before each of several moments, in one pass.

    ``moments`` ascend, and None sees all rows. The column ``runs`` has a bit set
    for each moment, counted from 1, at which the row is the newest of its key.
    ``arrived`` must be among ``newest_first``. Before a key's versions are compared, one
    is kept for each moment at which versions came in, so a hot key stays small.
    """
    first = F.lit(len(moments))
    for run, moment in reversed([*enumerate(moments, 1)]):
        if moment is not None:
            first = F.when(F.col(arrived) < F.lit(moment).cast("timestamp_ntz"), run).otherwise(first)
    since, until = "__first_run", "__superseded"
    seen = df.withColumn(since, first)
    if moments[-1] is not None:
        seen = seen.filter(F.col(arrived) < F.lit(moments[-1]).cast("timestamp_ntz"))
    newest = dedup_latest(seen, [key, since], newest_first)
    # Versions of different moments differ in their arrival, so no tiebreak is needed.
    newer = Window.partitionBy(key).orderBy(*version_order(newest, [key], newest_first, [])).rowsBetween(Window.unboundedPreceding, -1)
    return (newest.withColumn(until, F.coalesce(F.min(since).over(newer), F.lit(len(moments) + 1)))
            .filter(F.col(since) < F.col(until))
            .withColumn("runs", F.expr(f"shiftleft(1L, {until}) - shiftleft(1L, {since})")).drop(since, until))


def version_order(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column | str],
    tiebreak: Sequence[str] | None = None,
) -> list[Column]:
    """The sort order of ``dedup_latest``, newest version first, as a list of sort columns."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in newest_first]
    named = {c for c in newest_first if isinstance(c, str)}
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c not in named]
    return [c.desc_nulls_last() for c in order_cols] + [F.col(c).asc_nulls_last() for c in tiebreak]
