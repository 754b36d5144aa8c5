"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Connected components of the graph with an undirected edge per row of ``links``.

    Returns ``node`` and ``root``, the smallest node of its component, for every
    node that has an edge to another. Works by alternating star contraction: each
    round links all neighbours of a node to the smallest of them, first those
    above the node and then those below it, until the edge set stays the same.
    Rounds grow with the logarithm of the longest path.

    ``store(df, name)`` writes a step's rows to shared storage and reads them back,
    which cuts the lineage. A node with very many neighbours is aggregated before the
    shuffle; the least neighbours are stored before they are joined, so that adaptive
    execution can split the join of such a node.
    """
    edges = store(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges"
    )
    seen = _edge_digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = store(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        above = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        above = store(above, "edges-above")
        low = store(above.groupBy("u").agg(F.min("v").alias("m")), "least")
        below = above.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(below.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = _edge_digest(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _edge_digest(edges: DataFrame) -> tuple:
    """Edge count and two order-free checksums: equal for equal edge sets."""
    wide = "decimal(38,0)"
    row = edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast(wide)),
        F.sum(F.xxhash64("v", F.lit(1), "u").cast(wide)),
    ).first()
    return tuple(row)
