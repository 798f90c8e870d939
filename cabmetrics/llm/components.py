"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.tables import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the least id around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _towards_parent(edges: DataFrame) -> DataFrame:
    """Where a node points at several smaller ones, point them at the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node in ``links`` (``a, b``); the component is its least node.

    Edges are redirected towards smaller ids until every node points at its
    component's least id, in about as many rounds as the logarithm of the longest
    path.  Nodes with many neighbours are only ever reduced to a minimum or
    joined, never gathered.  Each round is stored, so that a lost executor
    repeats one round.  Links from a node to itself are ignored.
    """
    spark = links.sparkSession
    edges = stored(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                        F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")).alias("s")).first()
        if now == state or not now["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        edges = stored(spark, _towards_parent(_towards_least(edges)), "links")
