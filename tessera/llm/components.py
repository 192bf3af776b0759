"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged


def _is_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("b", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links`` (``a, b``: long) joins to another.

    ``component`` is the smallest node reachable.  Each round hangs all neighbours of a node
    on its smallest one, first the larger, then the smaller neighbours; the number of rounds
    grows with the logarithm of the longest chain.  Nodes with very many links are safe:
    minima combine before the shuffle, and the joins can be split.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _is_stars(links):
        both = links.unionAll(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(smaller.unionAll(lowest.select("a", "low")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct())
