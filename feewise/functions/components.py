"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.plans.publish import settled


def component_of(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, over any number of links).

    ``links`` has columns ``a`` and ``b``; a node without partner links to itself. In each round every
    node takes the smallest label among its neighbours and then the label of that label, so
    rounds grow with the logarithm of the longest chain. Each round is written under the session's
    checkpoint folder, which keeps plans short and survives lost executors.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = settled(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"), F.lit(True).alias("changed"))
    while True:
        labels = settled(labels, "components")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        onward = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        labels = closer.join(onward, "mid").select(
            "node", F.least("mid", "far").alias("component"), (F.least("mid", "far") != F.col("old")).alias("changed"))
