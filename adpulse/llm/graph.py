"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other edge."""
    ends = edges.select(F.col("high").alias("node"), F.lit(True).alias("larger")).union(
        edges.select("low", F.lit(False)))
    met = ends.groupBy("node").agg(F.count("*").alias("edges"), F.max("larger").alias("larger"))
    return not met.agg(F.max(F.expr("larger AND edges > 1"))).first()[0]


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) with the smallest node they reach.

    Returns (node, component) for every node with an edge to another node.
    Each pass points the neighbours of every node at the smallest node among
    them, first the larger and then the smaller ones; the passes needed grow
    with the logarithm of the graph's size.  They end once every component is a
    star around its smallest node.  Passes are written to the shared folder, and
    only the answer to that test reaches the driver.
    """
    edges = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    edges = stored(edges, "edges")
    while not _are_stars(edges):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
        edges = stored(smaller.union(least).distinct().toDF("high", "low"), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
