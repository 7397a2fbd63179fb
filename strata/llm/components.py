"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``(a, least)``: for each ``a`` the smallest of itself and the nodes it is linked to."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around that node."""
    both = links.union(links.select("b", "a"))
    return (both.join(_least_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point down (a > b)."""
    least = _least_neighbour(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is its component's smallest node.

    Alternates two steps that only ever move links towards smaller nodes, until every component is
    a star around its root. The number of passes grows with the logarithm of the graph's size. A
    node with very many links is only aggregated or joined, never gathered into one task. Links
    from a node to itself are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        links = stored(_link_smaller(_link_larger(links)), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))
