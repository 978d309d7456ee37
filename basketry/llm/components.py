"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import keep


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbors of each node to its smallest neighbor."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return (
        both.join(least, "node")
        .filter("other > node")
        .select(F.col("other").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _smaller_together(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it reaches.

    ``links`` has two columns of long ids; direction, repeats and self-links
    don't matter.  Returns ``node, component`` for every node that has a link
    to a smaller one; all other nodes are their own component.  Each round
    moves links toward the smallest node, so rounds grow with the logarithm
    of the longest chain and a node with very many links is summed in parts.
    """
    a, b = links.columns
    links = keep(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = keep(_smaller_together(_toward_smallest(links)))
