"""Connected components of a link table by alternating stars, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or not) for every node with a link.

    Each round hangs nodes under smaller ones: first every larger neighbour
    under the smallest one around, then a node's smaller neighbours under their
    smallest.  The table never grows beyond the links, and rounds grow with the
    logarithm of the longest chain.  Only two numbers a round reach the driver.
    Links from a node to itself and NULLs are ignored.
    """
    a, b = links[left], links[right]
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = fingerprint(edges)
    while mark[0]:
        around = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
        around = around.select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        edges = edges.join(around, "b").select("a", F.col("low").alias("b")).where("a != b").distinct()
        edges = materialize(edges, "links")
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        lower = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = materialize(lower.union(low).distinct(), "links")
        before, mark = mark, fingerprint(edges)
        if before == mark:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def fingerprint(edges: DataFrame) -> tuple[int, object]:
    """Number of edges and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
