"""Reusable DataFrame operators; each takes column names so it works on any table."""

from rentlake.operators.dedup import dedup_latest, latest_as_of, version_order
from rentlake.operators.joins import attach_counts, attach_scalars, differing_keys, left_join_fanout
from rentlake.operators.windows import latest_until, range_counts, totals_before
from rentlake.operators.stats import rank_quantiles, zscore_outliers

__all__ = [
    "dedup_latest", "latest_as_of", "version_order", "attach_counts", "attach_scalars", "differing_keys", "left_join_fanout",
    "latest_until", "range_counts", "totals_before", "rank_quantiles", "zscore_outliers",
]
