"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampkit.llm.tables import stored


def _between(ends: DataFrame) -> DataFrame:
    """Each two different ends once, the smaller first."""
    return ends.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (a, b): the smallest node it is connected with, as (node, component).

    Each round lets every node move to its smallest neighbour's own smallest neighbour, and the links move with their
    ends. Links whose ends have met disappear and equal ones become one, so a round has far fewer links than the one
    before. Only aggregates with a partial step gather a node's links, so a node may have any number of them.
    """
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "labels")
    left = stored(_between(links), "component_links")
    while left.limit(1).count():
        both = left.union(left.select("b", "a"))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("near")), "nearest")
        moves = stored(near.join(near.select(F.col("node").alias("near"), F.col("near").alias("to")), "near").select("node", "to"), "moves")
        moved = (left.join(moves.select(F.col("node").alias("a"), F.col("to").alias("from")), "a")
                 .join(moves.select(F.col("node").alias("b"), "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b")))
        # A node that others have moved to may have moved on itself.
        onward = moves.select(F.col("to").alias("a")).distinct().join(moves.select(F.col("node").alias("a"), F.col("to").alias("b")), "a")
        left = stored(_between(moved.union(onward)), "component_links")
        labels = stored(labels.join(moves.select(F.col("node").alias("component"), "to"), "component", "left")
                        .select("node", F.coalesce("to", "component").alias("component")), "labels")
    return labels
