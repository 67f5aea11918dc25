"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller ones and itself) to its least."""
    if larger:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge table ``(a, b)``; the component is its least node.

    Alternates two star contractions until nothing moves, which takes about as many passes as the
    logarithm of the longest path.  Nulls and self-links are ignored, repeated edges count once.
    Only aggregates and joins are used, so a node with very many links never sits in one task.
    """
    edges = cut_lineage(edges.select("a", "b").where("a != b").distinct())
    seen = None
    while True:
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
