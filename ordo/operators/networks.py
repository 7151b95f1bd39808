"""Connected networks in a table of links, found by merging neighbours until no link is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.session import shared_dir


def networks(links: DataFrame, a: str, b: str, name: str = "node") -> DataFrame:
    """The network of every node: ``name``, ``network`` (its smallest node) and ``size``.

    A row of ``links`` joins ``a`` and ``b``, whichever way round; with one of
    them null, the other is still a node. Repeated links and links of a node to
    itself change nothing.

    In each round every node takes over the name of that neighbour, or keeps its
    own, which comes first in an order drawn anew for the round. Links within a
    name vanish, so the graph shrinks by a constant share per round whatever its
    shape, and the rounds grow with the logarithm of its size. Each round ends in
    a checkpoint: a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    nodes = ends.select(F.explode(F.array("a", "b")).alias(name)).where(F.col(name).isNotNull()).distinct()
    named = nodes.withColumn("now", F.col(name)).checkpoint()
    tidy = lambda edges: edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    edges, turn = tidy(ends), 0
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("place"), node.alias("node"))
        both = edges.union(edges.select("b", "a"))
        first: Column = F.least(place(F.col("a")), F.min(place(F.col("b"))))
        taken = both.groupBy("a").agg(first.getField("node").alias("taken")).withColumnRenamed("a", "of").checkpoint()
        named = named.join(taken, F.col("now") == F.col("of"), "left").select(name, F.coalesce("taken", "now").alias("now")).checkpoint()
        moved = edges.join(taken, F.col("a") == F.col("of")).select(F.col("taken").alias("a"), "b")
        edges = tidy(moved.join(taken, F.col("b") == F.col("of")).select("a", F.col("taken").alias("b")))
        turn += 1
    whole = named.groupBy("now").agg(F.min(name).alias("network"), F.count(F.lit(1)).alias("size"))
    return named.join(whole, "now").select(name, "network", "size")
