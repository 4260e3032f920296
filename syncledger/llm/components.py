"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.session import stored


def _one_root(edges: DataFrame) -> bool:
    return edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node of ``links`` (a, b).

    A large star ties the larger neighbours of a node to its smallest neighbour, a small star the
    smaller ones. Both keep what is connected and end in one star per component, after a number of rounds that
    grows with the logarithm of the longest chain. Links of a node to itself are ignored.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # In a finished star no node is both above and below another.
    while not edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() or not _one_root(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("low").alias("b"))
        tied = lowest.select("a", F.col("low").alias("b"))
        edges = stored(small.unionByName(tied).distinct(), "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
