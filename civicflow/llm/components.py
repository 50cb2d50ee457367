"""Connected components of a large link table, in rounds of joins over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node named in ``links`` (two columns); root is the smallest node it reaches.

    Large-star and small-star rounds halve the links' depth, so long chains take a logarithmic
    number of rounds. Each round is written to the shared folder; nothing is collected. Links
    that hold a null or join a node to itself add no node.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = materialize(links, "links")
    while True:
        # Done when no root hangs on another node and every node has one root.
        many = links.groupBy("high").agg(F.min("low").alias("least"), F.max("low").alias("most"))
        if links.join(many.select(F.col("high").alias("low")), "low", "left_semi").isEmpty() and many.where("least != most").isEmpty():
            break
        links = materialize(_small_star(_large_star(links).distinct()).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())
