"""Connected components of a graph of any size by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.filter("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(smaller).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")),
    )).alias("end")).select("end.*")
    times = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return times.filter("hangs > 1 or (hangs = 1 and least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Edges may repeat, point either way or from a node to itself. Neighbours are
    reduced with partial aggregation and joins, never gathered, so a node may
    have any number of them. Every step is written to the shared folder; the
    steps needed grow with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    alone = edges.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = edges.filter("a > b")
    while not _all_stars(edges):
        edges = cut_lineage(_small_star(_large_star(edges)), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
