"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns a and b, long): node and component, the smallest node it reaches.

    Alternating stars: every node first ties its larger neighbours, then its smaller ones, to the
    smallest neighbour it has. The edges shrink to one star per component in a number of steps that
    grows with the logarithm of the longest path. Each step is a partial aggregate and a join, so a
    node with many neighbours is never gathered in one place.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(edges.filter("a != b").select(high, low).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(least, "a").filter("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        edges = materialize(small.union(least.select("a", F.col("_least").alias("b"))).distinct(), "edges")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
