"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with a smaller one.

    ``edges`` has two columns of one ordered type. The links are rewired until each component
    is a star around its smallest node, which takes a number of passes that grows with the
    logarithm of the graph. Each pass is checkpointed, so losing an executor costs one pass.
    """
    shared_dir(edges.sparkSession)
    stars = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return stars.toDF("node", "root")
        state = new
        stars = _small_star(_large_star(stars)).checkpoint()
