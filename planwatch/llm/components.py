"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.tables import store


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``) except the smallest of its component, the root.

    Every round hangs the neighbours of a node below the smallest of them,
    first the larger ones, then the smaller ones, until all components are
    stars; the number of rounds grows with the logarithm of their size.  Edges
    stay in distributed tables, and the smallest neighbour is found with a
    partial aggregate, so a node with very many neighbours is no single task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = store(edges, "component-edges")
    before = _signature(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = store(smaller.union(least).distinct(), "component-edges")
        now = _signature(edges)
        if now == before:
            return edges
        before = now
