"""Connected components of links between ids, by alternating star contraction.

Every round moves each node's neighbours to the smallest one among them, first those larger
than the node, then the rest, until all nodes of a component hang on its smallest id. Minima
are taken before rows meet, so a node with very many links costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.saved import saved


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges ``(node, root)`` with ``node > root``."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = saved(both.groupBy("node").agg(F.min("root").alias("least")), "least")
    larger = both.join(least, "node").filter("root > node").select(
        F.col("root").alias("node"), F.least("least", "node").alias("root"))
    larger = saved(larger.distinct(), "larger")
    least = saved(larger.groupBy("node").agg(F.min("root").alias("least")), "least")
    moved = larger.join(least, "node").filter("root > least").select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    return saved(moved.unionByName(least.withColumnRenamed("least", "root")).distinct(), "stars")


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root only, and no root hangs on another."""
    places = edges.select("node", F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))
    return places.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")) \
        .filter("above > 1 OR above = 1 AND below = 1").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every linked id but the smallest of each component, its ``root``.

    Null ids, links of an id to itself and repeated links have no effect.
    """
    edges = saved(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    while not _settled(edges):
        edges = _stars(edges)
    return edges
