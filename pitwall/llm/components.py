"""Connected components of a table of links, without gathering a node's links in one place.

Nodes are pointed at the smallest node among their neighbours, alternately those above and those
below them, until every component is a star around its smallest node. That takes a number of
rounds that grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import staged


def _pointed(edges: DataFrame) -> DataFrame:
    """Every neighbour of a node, and the node itself, linked to the smallest of them all."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
        lowest.select("a", F.col("low").alias("b"))
    ).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b), the nodes that are not the smallest of their component: id, component."""
    edges = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(_pointed(larger.where("a <> b").distinct()), "components")
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new
