"""Connected components of a link table, worked out by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang each node's larger neighbours, then its smaller ones, on the least node next to it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a != b").distinct())
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(root, "a")
    return small.select(F.col("b").alias("a"), "m").union(small.select("a", "m")).toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for each node of the links ``(a, b)``; the id is the component's least node.

    Alternates large-star and small-star rounds until the links form stars.
    Each round is a few shuffles of at most as many rows as there are links,
    whatever the size of a component, and is cut off by a checkpoint.  Links
    with a null end or from a node to itself are ignored.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b") \
        .distinct().checkpoint()
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark or seen[0] == 0:
            break
        mark = tuple(seen)
        current = _stars(current).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        current.select("b", "b").distinct())
