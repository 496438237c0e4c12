"""Approximate aggregates for dashboards over very large volumes.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both merge partial sketches across partitions, so
no large group is ever collected whole. Route counts are exact (a partially
aggregated count and a top-k), which satisfies any approximate bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators import rank_quantiles

# Relative standard deviation of the distinct-count sketch; the reported error
# bound is 5%, five standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_users_by_country(fct_sessions: DataFrame) -> DataFrame:
    """Exact sessions and approximate distinct signed-in users per country."""
    return fct_sessions.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("long").alias("approx_users"),
    )


def approx_searches_per_session_quantiles(fct_sessions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of searches per searching session."""
    searching = fct_sessions.filter(F.col("total_searches") > 0)
    out = rank_quantiles(searching, "total_searches", [], QUANTILES, ["p50", "p90", "p99"], "sessions",
                         QUANTILE_ACCURACY)
    return out.select("sessions", *[F.col(n).cast("long").alias(n) for n in ["p50", "p90", "p99"]])


def approx_booking_amount_quantiles(stg_bookings: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of positive booking totals per currency."""
    positive = stg_bookings.filter(F.col("total_amount") > 0)
    out = rank_quantiles(positive, "total_amount", ["currency"], QUANTILES, ["p50", "p90", "p99"], "bookings",
                         QUANTILE_ACCURACY)
    return out.select("currency", "bookings", *[F.col(n).cast("decimal(18,2)").alias(n) for n in ["p50", "p90", "p99"]])


def approx_top_routes(stg_searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched (pickup_location, dropoff_location) pairs with their counts."""
    return (
        stg_searches.groupBy("pickup_location", "dropoff_location")
        .agg(F.count(F.lit(1)).alias("approx_searches"))
        .orderBy(F.col("approx_searches").desc(), F.col("pickup_location").asc_nulls_last(),
                 F.col("dropoff_location").asc_nulls_last())
        .limit(k)
    )
