"""Following references from row to row, such as from a rerun to its base run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.session import cut


def leading_to_a_hit(nodes: DataFrame) -> DataFrame:
    """Ids of ``nodes`` (id, next, hit) that are hit, or from which following ``next`` reaches a hit.

    Every round doubles how far each node has looked, so a chain of a thousand nodes takes ten rounds. Ids
    are unique. Nodes that only lead to each other, or to an id that is not there, reach nothing.
    """
    nodes = cut(nodes.select("id", "next", "hit"))
    seen, total = 1, nodes.count()
    while seen <= total and not nodes.filter("NOT hit AND next IS NOT NULL").isEmpty():
        ahead = nodes.select(F.col("id").alias("next"), F.col("next").alias("further"), F.col("hit").alias("found"))
        nodes = cut(nodes.join(ahead, "next", "left").select(
            "id", F.when(~F.col("hit"), F.col("further")).alias("next"), (F.col("hit") | F.coalesce("found", F.lit(False))).alias("hit")))
        seen *= 2
    return nodes.filter("hit").select("id")
