"""Candidate pairs of an exact set-similarity join, by prefix, length and positional filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_overlap(size: Column | str, other: Column | str, percent: int) -> Column:
    """How many tokens two sets of these sizes must share for a Jaccard similarity of ``percent`` / 100."""
    return F.ceil((F.lit(percent) * (F.col(size) + F.col(other))) / F.lit(100 + percent))


def by_rarity(sets: DataFrame) -> DataFrame:
    """``id``, ``group``, ``size`` and ``ordered``: a set's tokens with the number of sets that have them, rarest first.

    ``sets`` has an ``id``, a ``group`` and an array of distinct ``tokens`` for each set.
    """
    rows = sets.select("id", "group", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    counts = rows.groupBy("token").agg(F.count("*").alias("n"))
    return (rows.join(counts, "token").groupBy("id", "group", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("ordered")))


def candidate_pairs(ordered: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different groups that may have a Jaccard similarity of ``percent`` / 100.

    Two sets that are similar enough share a token among their first few in a
    common order. At the first token they share, what follows in either must
    still suffice for the overlap they need. With the rarest tokens first, few
    other sets meet there.
    """
    prefix = ordered.select(
        "id", "group", "size", F.posexplode(F.slice("ordered", F.lit(1), F.col("size") - F.ceil(F.col("size") * percent / 100) + 1))
        .alias("place", "entry")).where("entry.n > 1").select("id", "group", "size", "place", F.col("entry.token").alias("token"))
    # Against larger or equal sets, a set needs only the places that leave the overlap with its own size.
    short = prefix.where(F.col("size") - F.col("place") >= least_overlap("size", "size", percent))
    smaller = short.withColumnsRenamed({"id": "a", "group": "a_group", "size": "a_size", "place": "a_place"})
    larger = prefix.withColumnsRenamed({"id": "b", "group": "b_group", "size": "b_size", "place": "b_place"})
    fits = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place")) >= least_overlap("a_size", "b_size", percent)
    ranked = (F.col("a_size") < F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a") < F.col("b")))
    return smaller.join(larger, "token").where((F.col("a_group") != F.col("b_group")) & ranked & fits).select("a", "b").distinct()
