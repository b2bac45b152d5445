"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import staged

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has ``a`` and ``b`` (long).  Each round links every node to the smallest
    node in its neighbourhood, first over larger neighbours, then over smaller ones, until
    only stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond").
    Each round is an aggregation and a join on small rows, and is written before the next.
    Nodes without an edge to another node are not listed.
    """
    edges = staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        large = staged(large.where("a <> b").distinct(), "edges")
        least = staged(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", "m")).where("a <> b").distinct()
        small = staged(small, "edges")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = small
    raise RuntimeError("connected components did not settle")
