"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlindex.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").where("other <> least").select("other", "least")
    return moved.union(least.select("node", "least")).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternates the two star steps until the links stop changing.  Each round is
    stored, and only a row count and a checksum of it reach the driver.
    """
    links = stored(links.where("a <> b").distinct(), "components")
    before = None
    while True:
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if tuple(sums) == before or sums[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = tuple(sums)
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "components")
