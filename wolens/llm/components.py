"""Connected components of a graph whose edges are rows, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wolens.llm.tables import join_spread, materialize


def _to_smallest(edges: DataFrame, total: int) -> DataFrame:
    """Each edge (u, v) with the smallest of u and all its neighbours, ``low``; nodes with very many edges are dealt over many tasks."""
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"), F.count("*").alias("n"))
    return join_spread(edges, lowest.drop("n"), "u", lowest, total, "v")


def _linked(*ends: tuple[str, str]) -> Column:
    """Edges (u, v) made from the named columns of one row, so that what computes the row appears once in the plan."""
    return F.inline(F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends)))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of node numbers, in any order, with repeats. Every step links nodes to
    smaller ones near them: first a node's larger neighbours to its smallest one, then its smaller
    ones. The number of steps grows with the logarithm of the longest path. Only the smallest
    neighbour of a node is gathered, never all of them, so a node may have any number of edges.
    """
    a, b = edges.columns
    edges = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.select(_linked(("u", "v"), ("v", "u")))
        large = _to_smallest(both, 2 * state[0]).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # Written, because the next step reads it several times: its plan would hold this one's as often.
        small = _to_smallest(materialize(large, "components"), 2 * state[0])
        edges = materialize(small.select(_linked(("v", "low"), ("u", "low"))).filter("u != v").distinct(), "components")
