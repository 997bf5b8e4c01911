"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnimetrics.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node of edges (a, b).

    Alternates two steps that keep the graph connected: each node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour, until every component is a star. The number
    of steps grows with the logarithm of the graph's size. Both sides of each join are written
    tables or fresh sums, so Spark can split the partition of a node with very many neighbours.
    Loops and repeated edges do not matter; edges with a null end are left out.
    """
    edges = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = written(both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct(), "edges")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(
            edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").unionByName(least.select("u", F.col("m").alias("v"))).distinct(),
            "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _is_stars(edges: DataFrame) -> bool:
    """True if every node either has one smaller neighbour or is the centre of a star."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(
        F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where(
        "up > 1 OR up = 1 AND down > 0").isEmpty()
