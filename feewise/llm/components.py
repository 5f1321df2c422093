"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.llm.expressions import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node in ``links`` (a, b).

    Links are rewired to ever smaller neighbours until each node hangs on its root: first
    every larger neighbour of a node moves to the node's smallest neighbour, then every
    smaller one does. A round reads and writes as many rows as there are links, and the
    number of rounds grows with the logarithm of the longest chain. Neighbours are never
    gathered in one place; only their minimum is, and that is combined before the shuffle.
    """

    def rewired(edges: DataFrame) -> DataFrame:
        """``edges`` point from u to v; each v joins the smallest of u and its neighbours."""
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return edges.join(least, "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # Pairs from the larger to the smaller node.
    down = settled(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, state(down)
    while now != before:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = rewired(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = rewired(large)
        down = settled(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        before, now = now, state(down)
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        down.select("v", "v").distinct())
