"""Join patterns used by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_counts(parent: DataFrame, child: DataFrame, key: str | list[str], name: str) -> DataFrame:
    """Left-join the number of child rows per key (one column or several) onto the parent; 0 when
    there are none or the key holds a NULL.

    The child is aggregated before the join (partial aggregation on the map
    side), so a hot key reaches the join as one row and two child tables never
    multiply each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = child
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The right side is an ungrouped aggregate, so its size is one row by
    construction and broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(one_row))


def left_join_fanout(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Left outer join where ``left`` is unique on ``key`` (one column or several) and ``right`` may repeat it.

    Written as an inner join plus the unmatched left rows. Adaptive execution
    can split a skewed key on either side of an inner join, while a plain left
    outer join can only split the preserved side; the unmatched rows come from
    an anti join against the distinct right keys, which are pre-aggregated and
    therefore never skewed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    right_cols = [c for c in right.columns if c not in keys]
    matched = left.join(right, keys, "inner")
    right_keys = right.select(*keys).dropna().distinct()
    unmatched = left.join(right_keys, keys, "left_anti")
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    cols = left.columns + right_cols
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def differing_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """(key, drift) for the keys that differ between two tables of the same columns, both unique on ``key``.

    drift is 'missing' where only ``new`` has the key, 'extra' where only ``old``
    has it, and 'changed' where any column differs; NULL equals NULL.
    """
    columns = [c for c in new.columns if c != key]
    sides = [df.select(key, F.struct(*columns).alias(side)) for df, side in ((new, "new"), (old, "old"))]
    drift = (F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra")
             .when(~F.col("new").eqNullSafe(F.col("old")), "changed"))
    return sides[0].join(sides[1], key, "full").select(key, drift.alias("drift")).filter("drift is not null")
