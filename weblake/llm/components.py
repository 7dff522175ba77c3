"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblake.llm.blocks import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked node's component.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, without nodes that have no link to another. Large and small
    stars alternate: every node passes its neighbours on to the smallest one it
    knows, until each component is a star around its smallest member.
    """
    links = _ordered(links.select(F.col("a").cast("long"), F.col("b").cast("long")))
    links, state = written(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(_ordered(moved.union(least)), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
