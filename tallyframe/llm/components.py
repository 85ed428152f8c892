"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import tables


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = tables.staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-nodes")
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each smaller neighbour of a node, and the node, to the smallest of them."""
    least = tables.staged(links.groupBy("a").agg(F.min("b").alias("m")), "least-nodes")
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node with a link.

    Large and small stars take turns until every node is tied to the smallest of
    its component. Neighbours only meet in minimum and distinct aggregates and in
    joins of written tables, which a node with very many links can be split over,
    and the rounds grow with the logarithm of the longest chain.
    """
    found = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    found = tables.staged(found, "links")
    before, now = None, _state(found)
    while now != before:
        found = tables.staged(_small_star(tables.staged(_large_star(found), "links")), "links")
        before, now = now, _state(found)
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        found.select("b", "b").distinct()
    )
