"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Each step keeps the components
    and the number of rounds grows with the logarithm of their diameter. Minima are
    combined before each shuffle, so a node with very many edges does not fill one task.
    """
    pairs = cut_lineage(_distinct(edges.select("a", "b")))
    state = _state(pairs)
    while True:
        larger = _hand_over(pairs.union(pairs.select("b", "a")), F.col("b") > F.col("a"))
        pairs = cut_lineage(_distinct(_hand_over(larger, F.lit(True), keep_centre=True)))
        before, state = state, _state(pairs)
        if state == before:
            break
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def _state(pairs: DataFrame) -> tuple:
    """Count and hash sum of the edges: equal only where nothing changed."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hand_over(pairs: DataFrame, which, keep_centre: bool = False) -> DataFrame:
    """Edges ``(neighbour, smallest)`` for the neighbours ``b`` of each ``a`` that ``which`` picks."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("m", "a").alias("m"))
    out = pairs.join(least, F.col("a") == F.col("c")).where(which).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.union(least.select("c", "m")) if keep_centre else out


def _distinct(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node; loops go."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return pairs.where(F.col("a") != F.col("b")).select(larger, smaller).distinct()
