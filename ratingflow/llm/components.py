"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.materialize import stage


def _to_smallest(edges: DataFrame, bigger_only: bool) -> DataFrame:
    """Links each node's neighbours (those above it, or those below and itself) to its smallest neighbour."""
    if bigger_only:
        edges = edges.union(edges.select("b", "a")).distinct()
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    near = edges.join(smallest, "a")
    if bigger_only:
        return near.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    return near.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``edges`` (columns ``a`` and ``b``).

    Alternates linking larger and smaller neighbours to the smallest one until every node
    hangs on its component's smallest. Each round writes its edges, so a lost executor
    costs one round at most.
    """
    edges = stage(edges.filter("a <> b").select("a", "b"), "edges")
    before = None
    while True:
        edges = stage(_to_smallest(_to_smallest(edges, True), False).filter("a <> b").distinct(), "edges")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
