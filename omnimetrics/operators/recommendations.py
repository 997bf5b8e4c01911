"""Products to recommend to each buyer: the nearest neighbours of what they own.

Two products are similar when enough baskets hold both; their similarity is the share of the baskets
with either that hold both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from omnimetrics.operators.baskets import basket_items, basket_pairs

# Neighbours are joined to buyers in blocks of this many, nearest first.
BLOCK = 32


def _level(similarity: Column) -> Column:
    """A whole number that grows as the similarity falls, by 4 each time it halves."""
    return F.floor(-4 * F.log2(similarity)).cast("int")


def _best_first() -> WindowSpec:
    return Window.partitionBy("member_id").orderBy(F.desc("score"), "product_id")


def similar_products(lines: DataFrame, min_baskets: int = 2) -> DataFrame:
    """product_id, other and their similarity, both ways, for pairs in at least min_baskets baskets."""
    items = basket_items(lines, "product")
    baskets = items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    one, two = (baskets.select(F.col("item").alias(f"item_{i}"), F.col("baskets").alias(f"n_{i}")) for i in (1, 2))
    both = F.col("both")
    pairs = (
        basket_pairs(items)
        .groupBy("item_1", "item_2")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(both >= min_baskets)
        .join(one, "item_1")
        .join(two, "item_2")
        .withColumn("similarity", both / (F.col("n_1") + F.col("n_2") - both))
    )
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other")) for a, b in (
        ("item_1", "item_2"), ("item_2", "item_1"))]
    return pairs.select(F.explode(F.array(*ways)).alias("way"), "similarity").select("way.*", "similarity")


def search_bounds(owned: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """How far each buyer must look into the ranking of each owned product for the k best candidates.

    owned has member_id and product_id; neighbours has product_id, other, similarity and its place in the
    product's ranking.  Returns both ids, reach (the last place) and floor (the least similarity, NULL for any).
    Products without a neighbour that can matter have no row.

    A first look at the nearest few neighbours of all owned products gives k candidates, and no neighbour
    below the k-th of them can matter.  Nor can any after the first k + n of a product, for a buyer who
    owns n: at most n of these are owned.
    """
    buyers = owned.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    counted = owned.join(buyers, "member_id")
    floors = (
        counted.join(neighbours.where(F.col("place") <= 1 + 2 * k), "product_id")
        .where(F.col("place") <= 1 + F.ceil(2 * k / F.col("n")))
        .groupBy("member_id", F.col("other").alias("candidate"))
        .agg(F.max("similarity").alias("score"))
        .withColumnRenamed("candidate", "product_id")
        .join(owned, ["member_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(_best_first()))
        .where(F.col("rank") == k)
        .select("member_id", F.col("score").alias("floor"))
    )
    # Where each level of similarity ends in a product's ranking: a short list, however many neighbours.
    ends = (
        neighbours.groupBy("product_id", _level(F.col("similarity")).alias("level"))
        .agg(F.max("place").alias("place"))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("level", "place")).alias("ends"))
    )
    above = F.filter("ends", lambda end: F.col("floor").isNull() | (end["level"] <= _level(F.col("floor"))))
    return (
        counted.join(floors, "member_id", "left")
        .join(ends, "product_id")
        .withColumn("last", F.array_max(F.transform(above, lambda end: end["place"])))
        .where(F.col("last").isNotNull())
        .select("member_id", "product_id", "floor", F.least(F.col("n") + k, "last").alias("reach"))
    )


def member_recommendations(
    lines: DataFrame, catalog: DataFrame, k: int = 10, min_baskets: int = 2
) -> DataFrame:
    """Each buyer's k best catalog products among those similar to a product they own.

    score is the highest similarity to an owned product and because_of that product, the smallest id
    of several.  Equal scores are ranked by the smaller product_id.

    Neighbours are ranked once per product, and each buyer is joined to the first blocks of that ranking
    alone, as far as they can matter (search_bounds).  The best k are cut per task before the last
    shuffle, so a buyer with very many candidates fills no task.
    """
    nearest = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other")
    neighbours = (
        similar_products(lines, min_baskets)
        .join(catalog.select(F.col("product_id").alias("other")).distinct(), "other", "left_semi")
        .withColumn("place", F.row_number().over(nearest))
        .withColumn("block", F.floor((F.col("place") - 1) / BLOCK))
    )
    owned = lines.where(F.col("member_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "member_id", "product_id").distinct()
    wanted = search_bounds(owned, neighbours, k).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("reach") - 1) / BLOCK))))
    return (
        wanted.join(neighbours, ["product_id", "block"])
        .where((F.col("place") <= F.col("reach")) & (F.col("floor").isNull() | (F.col("similarity") >= F.col("floor"))))
        .groupBy("member_id", F.col("other").alias("candidate"))
        .agg(F.max(F.struct("similarity", (-F.col("product_id")).alias("because"))).alias("top"))
        .select("member_id", F.col("candidate").alias("product_id"), F.col("top.similarity").alias("score"),
                (-F.col("top.because")).alias("because_of"))
        .join(owned, ["member_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(_best_first()))
        .where(F.col("rank") <= k)
        .select("member_id", "rank", "product_id", "score", "because_of")
    )
