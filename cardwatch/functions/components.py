"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, for links (a, b) between nodes that have an order.

    Returns one row (node, component) for each node of a link; no links give no rows. In each round a node takes
    the smallest component of its neighbours and then that component's own, so that long chains shorten by more
    than half. Each round is saved to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    ways = links.select("a", "b").union(links.select("b", "a")).distinct().toDF("node", "neighbour").checkpoint()
    found = ways.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("component")).checkpoint()
    while True:
        near = (ways.join(found.toDF("neighbour", "component"), "neighbour")
                .groupBy("node").agg(F.min("component").alias("near")))
        nearest = found.join(near, "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "near").alias("reached"))
        step = (nearest.join(found.toDF("reached", "further"), "reached")
                .select("node", F.least("reached", "further").alias("component"), "before").checkpoint())
        found = step.select("node", "component")
        if step.where("component != before").isEmpty():
            return found
