"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.session import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Add the least neighbour of each ``a`` as ``least``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); a component is named by its least node.

    Links are replaced by links to ever smaller nodes, from the larger and the
    smaller side in turn, until each component is a star around its least
    node.  The number of turns grows with the logarithm of the longest path,
    each keeps at most as many links as before, and each is written out, so a
    lost executor doesn't repeat earlier ones.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        down = _to_least(larger)
        stars = materialize(down.select("a", F.col("least").alias("b")).union(
            down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
