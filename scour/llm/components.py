"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.staging import stage


def _to_smallest(links: DataFrame, own: bool) -> DataFrame:
    """Re-link neighbours ``b`` of each ``a`` to the smallest of ``a`` and its neighbours.

    The smallest neighbour comes from a grouped minimum, which every task
    reduces before the shuffle, and returns by an equi-join whose skewed
    partitions Spark can split, so a node with very many links is no burden.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = links.join(least, "a")
    moved = near.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.where("a != m").select("a", F.col("m").alias("b"))) if own else moved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``, ``root`` being the smallest node it can reach.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to the smallest one it knows, then its smaller neighbours. The
    number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared work folder. Links to itself and links with a null end
    are ignored; an empty table gives an empty result.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = stage(_to_smallest(large, own=True).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
