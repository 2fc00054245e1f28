"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.sources.stage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has two columns of node numbers, ``a`` and ``b``; repeated edges
    and loops do no harm.  Returns ``node`` and ``component``.  Each round
    points every node to the smallest neighbour of its neighbourhood, first for
    the larger neighbours and then for the smaller ones, which turns every
    component into a star in a number of rounds that grows with the logarithm
    of its size.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stage(large.where("a != b").distinct(), "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        edges = stage(small.where("a != b").distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("node", "component")


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the edges, which stay the same once all components are stars."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
