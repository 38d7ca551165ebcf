"""Connected components of a graph whose links are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_lowest(links: DataFrame, only_above: bool) -> DataFrame:
    """Links every neighbour of a node (those above it, or all below it) to the lowest one."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    if only_above:
        lowest = lowest.withColumn("lowest", F.least("high", "lowest"))
        moved = links.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = (links.join(lowest, "high").where("low > lowest")
                 .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .union(lowest.select("high", F.col("lowest").alias("low"))))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node that it reaches, for each linked node.

    ``links`` has two columns of one comparable type, in any order and with
    repeats. Alternates between hanging each node's higher neighbours and its
    lower ones on the lowest neighbour, which turns every component into a star
    in a number of steps that grows with the logarithm of its size. No node's
    neighbours ever meet in one row, so hubs are safe.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        links = _to_lowest(_to_lowest(both, True), False).checkpoint()
