"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.sources.lake import checkpointed


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``both_ways``, larger neighbours move, else smaller ones and the node.
    """
    if both_ways:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for every node that has a link.

    ``edges`` has two columns of ids; their order, loops and repeated edges don't
    matter.  Rounds grow with the logarithm of the longest chain, and each keeps
    at most as many edges as the last.
    """
    a, b = edges.columns
    edges = checkpointed(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = checkpointed(_to_smallest(_to_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
