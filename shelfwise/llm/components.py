"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step is a
    grouped minimum and a join, and its links are written to the shared work
    folder.  Links with a null end and links from a node to itself say nothing
    and are left out, so a node without other links has no row.
    """
    now = stored(_facing_down(links), "links")
    seen = None
    while seen != (seen := _summary(now)):
        now = stored(_small_star(_large_star(now)), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _facing_down(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
    return _facing_down(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("to"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return _facing_down(moved.union(smallest))
