"""Z-score outliers of a value against all rows, and rank quantiles per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions import round2
from rentlake.operators.joins import attach_scalars


def zscore_outliers(df: DataFrame, value: str, k: float = 2.0, prefix: str = "") -> DataFrame:
    """Add the unweighted mean and sample deviation of ``value`` over all rows, a z-score and a flag.

    Adds ``avg_<prefix>``, ``stddev_<prefix>`` (both rounded to two decimals),
    ``z_score`` (rounded; NULL when the deviation is NULL or 0) and
    ``is_outlier`` (value > mean + k * deviation with unrounded statistics;
    false when the deviation is NULL). The statistics come from one ungrouped
    aggregate broadcast to every row.
    """
    stats = df.agg(F.avg(value).alias("__m"), F.stddev_samp(value).alias("__s"))
    v, m, s = F.col(value), F.col("__m"), F.col("__s")
    return (
        attach_scalars(df, stats)
        .withColumn(f"avg_{prefix}", round2(m))
        .withColumn(f"stddev_{prefix}", round2(s))
        .withColumn("z_score", F.when(s.isNotNull() & (s != 0), round2((v - m) / s)))
        .withColumn("is_outlier", F.coalesce(v > m + F.lit(k) * s, F.lit(False)))
        .drop("__m", "__s")
    )


# A quantile is looked up at these distances from it, and the one that hits the rank best is taken.
QUANTILE_STEPS = [-0.02, -0.015, -0.01, -0.005, 0.0, 0.005, 0.01]


def rank_quantiles(df: DataFrame, value: str, keys: list[str], quantiles: list[float], names: list[str],
                   count_name: str, accuracy: int = 10_000) -> DataFrame:
    """Per group of ``keys`` (or over all rows when ``keys`` is empty): the number of non-NULL
    ``value``s and, for each quantile q, a value whose rank lies within 1% of n * q where there is one.

    One aggregation with ``percentile_approx``, a mergeable sketch built
    partially on every partition, serves groups of all sizes. It returns rank
    ceil(n * p) for p. In a small group that can be a whole rank above n * q,
    so the sketch is asked for a few p around q, and the count tells which of
    their ranks is nearest. With no keys the result is always one row, NULLs
    when there are no values.
    """
    points = [[min(1.0, max(0.0, round(q + step, 6))) for step in QUANTILE_STEPS] for q in quantiles]
    found = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx(value, [p for ps in points for p in ps], accuracy).alias("__q"))

    def nearest(i: int) -> Column:
        def choice(j: int, p: float) -> Column:
            rank = F.greatest(F.lit(1), F.ceil(F.round(F.col("__n") * F.lit(p), 6)))
            return F.struct(F.abs(rank - F.col("__n") * F.lit(quantiles[i])).alias("distance"),
                            F.get("__q", F.lit(i * len(QUANTILE_STEPS) + j)).alias("value"))

        return F.array_min(F.array(*[choice(j, p) for j, p in enumerate(points[i])]))["value"]

    return found.select(*keys, F.col("__n").alias(count_name), *[nearest(i).alias(name) for i, name in enumerate(names)])
