"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.scratch import written


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for each node but the smallest ones.

    ``links`` has the node ids ``a`` and ``b`` of each link, in any direction and
    any number of times. Nodes are re-linked to the lowest node they see, first
    from their larger neighbours and then from their smaller ones, until every
    node is linked to the lowest of its component alone; the rounds needed grow
    with the logarithm of the longest path. Lowest nodes are found by
    aggregation and joined from written tables, so a node with very many links
    can be split over tasks.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = written(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
        edges = written(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = written(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        onward = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(onward.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
