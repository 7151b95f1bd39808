"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``, long).

    ``root`` is the smallest node that can be reached. Each round ties every
    node's neighbours to the smallest of them, first the larger neighbours and
    then the smaller ones, until the links are stars; the number of rounds
    grows with the logarithm of the longest path. Every round ends in a
    checkpoint, so lost executors cost no more than one round. Links with a
    null end and loops say nothing and are left out; nodes without links to
    others have no row. Repeated links do no harm.
    """
    edges = links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().transform(settled)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        near = edges.join(least, "a")
        edges = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a != b").distinct().transform(settled)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
