"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _spread_minimum(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one in reach of it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _lift_to_minimum(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low <> least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node of ``pairs`` linked to another.

    A component is named by its smallest node. Alternating the two star steps
    reaches the fixed point in a number of rounds that grows with the
    logarithm of the graph, however long its chains are; the loop ends only
    when a round changes nothing. Nulls and links of a node to itself are
    ignored, so a node linked to nothing else has no row.
    """
    links = stored(pairs.where(F.col(left) != F.col(right))
                   .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                   .distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = stored(_lift_to_minimum(_spread_minimum(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
