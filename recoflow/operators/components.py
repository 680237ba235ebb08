"""Connected components of a graph given as an edge list.

Each round first hangs every node's larger neighbours on its smallest neighbour, then its
smaller ones, so paths shrink by a constant factor and the number of rounds grows with the
logarithm of the longest path. The rounds go on until no edge changes: there is no round limit.
Every round is written to the shared scratch folder and the one before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from recoflow.sources.scratch import ScratchTable


def _hang_on_smallest(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    return (pairs.join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _star_round(edges: DataFrame) -> DataFrame:
    """One round over edges (u, v) with u > v; returns edges of the same form."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = _hang_on_smallest(both.where(F.col("v") > F.col("u")), smallest)
    # A node that hangs on nothing smaller keeps the edge to its own smallest neighbour.
    lower = large.groupBy("u").agg(F.min("v").alias("m"))
    hung = _hang_on_smallest(large, lower)
    return hung.union(lower.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node reachable from it.

    Edges with a NULL end and loops link nothing; nodes without another link do not appear.
    """
    table = ScratchTable(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "components")
    before = _digest(table.rows)
    while before[0]:
        following = ScratchTable(_star_round(table.rows), "components")
        table.drop()
        table, now = following, _digest(following.rows)
        if now == before:
            break
        before = now
    stars = table.rows
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select("v", "v").distinct()))
