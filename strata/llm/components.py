"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each linked node with the smallest node that it reaches: (node, component).

    Nodes are longs. Links are turned into stars, by turns around each node's smallest
    neighbour and around its smallest smaller one, until every node points at its component's
    smallest node; the number of passes grows with the logarithm of the longest chain. Each pass
    aggregates per node before it shuffles and stores its result, so a node with very many links
    costs one row per task. An empty link table gives an empty result.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = stored(links.select(high.alias("u"), low.alias("v")).where("u <> v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
        # Every larger neighbour of a node is linked to the node's smallest neighbour.
        large = both.where("v > u").join(least, F.col("u") == F.col("c")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "links")
        # Every smaller neighbour, and the node itself, is linked to the smallest one.
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = large.join(least.where("n > 1").select(F.col("u").alias("c"), "m"), F.col("u") == F.col("c"))
        small = small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = stored(least.select("u", F.col("m").alias("v")).union(small).distinct(), "links")
        # Done when each node has one link, and none of those linked to is linked further.
        further = after.select(F.col("v").alias("u")).distinct().join(after, "u", "left_semi")
        more = after.groupBy("u").count().where("count > 1").select("u").union(further.select("u"))
        edges = after
        if more.isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
