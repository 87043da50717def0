"""Connected components of a graph given as links, without collecting any of it.

In each round every node points to its smallest neighbour, pointers are followed to nodes
that point nowhere, and the ends of all links move there.  That at least halves the nodes
that still have links, so few rounds are needed whatever the shape.  Each step is written to
the session's shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmart.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that is not that itself.

    ``links`` has two columns of one ordered type; direction, repeats, self-links and nulls
    don't matter.
    """
    a, b = links.columns
    left = _distinct(links.select(F.col(a).alias("node"), F.col(b).alias("to")))
    stars = None
    while stars is None or not left.isEmpty():
        # A hot node's neighbours are combined before the shuffle.
        both = left.unionByName(left.select(F.col("to").alias("node"), F.col("node").alias("to")))
        pointers = _to_the_end(written(both.groupBy("node").agg(F.min("to").alias("to")).where("to < node"), "pointers"))
        stars = pointers if stars is None else written(_follow(stars, pointers, "to").unionByName(pointers), "stars")
        left = _distinct(_follow(_follow(left, pointers, "node"), pointers, "to"))
    return stars.select("node", F.col("to").alias("component"))


def _distinct(links: DataFrame) -> DataFrame:
    ends = links.where("node != to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    return written(ends.distinct(), "links")


def _to_the_end(pointers: DataFrame) -> DataFrame:
    """Each pointer moved on until it ends at a node without one."""
    while True:
        ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = written(pointers.join(ahead, "to", "left").select(
            "node", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "pointers")
        pointers = step.select("node", "to")
        if step.where("moved").isEmpty():
            return pointers


def _follow(links: DataFrame, pointers: DataFrame, end: str) -> DataFrame:
    """``links`` with the nodes in column ``end`` moved to where they point."""
    moves = pointers.select(F.col("node").alias("_from"), F.col("to").alias("_to"))
    moved = links.join(moves, F.col(end) == F.col("_from"), "left").withColumn(end, F.coalesce("_to", end))
    return moved.select("node", "to")
