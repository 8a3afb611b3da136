"""Connected components of links, by alternating star contractions as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contract(links: DataFrame) -> DataFrame:
    """Point every node at the least node near it; components stay as they are."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Grouped by more than the node, so that the joins shuffle both sides and Spark can split a node with very many links.
    node = "high", F.xxhash64("high").alias("hashed")
    least = both.groupBy(*node).agg(F.least(F.min("low"), F.col("high")).alias("least")).drop("hashed")
    # Greater neighbours of a node are linked to its least neighbour, then smaller ones as well.
    large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    least = large.groupBy(*node).agg(F.min("low").alias("least")).drop("hashed")
    joined = large.join(least, "high")
    return (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(least.select("high", F.col("least").alias("low"))).where("low < high").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for all nodes but that one.

    ``links`` has the columns ``high`` and ``low``, of numbers or texts; direction, repeats and
    self-links don't matter.  Each round is written to the folder in ``spark.checkpoint.dir``.
    """
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where(
        "low < high").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state, links = now, contract(links).checkpoint()
