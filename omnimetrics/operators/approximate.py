"""Estimated metrics for data too large for exact distinct counts or a single-place ranking.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which keep a
small set as an exact list of hashed coupons and switch to registers only
when the set grows, so small counts stay exact and large ones stay within
about 1%.  Quantiles use the Greenwald-Khanna summary of
``percentile_approx``.  Both merge partial sketches across tasks, so no
group is ever collected in one place.
Frequent product sets use Spark's parallel FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import zero_if_null
from omnimetrics.operators import baskets
from omnimetrics.operators.members import member_orders
from omnimetrics.operators.ranking import checkpointed
from omnimetrics.operators.segments import HOT_SHARE_DIVISOR, product_periods

# Log2 of the number of sketch registers: 2^14 gives about 0.8% relative
# standard error on large sets, keeping estimates well within a 5% band.
SKETCH_LG_K = 14

# Rank accuracy of the quantile summary: positions are off by at most n / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values; 0 for none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_product_buyers(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Daily product sales per channel with estimated distinct orders and buyers."""
    return (
        baskets.with_channel(lines)
        .where(F.col("product_id").isNotNull())
        .groupBy("date", "is_online", "product_id")
        .agg(
            zero_if_null(F.sum("sales")).alias("sales"),
            distinct_estimate("order_id", lg_k).alias("orders_estimate"),
            distinct_estimate("member_id", lg_k).alias("buyers_estimate"),
        )
    )


def approx_daily_active_members(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buying members per day and site."""
    return (
        member_orders(orders)
        .where(F.col("member_id").isNotNull() & F.col("website_name").isNotNull())
        .groupBy("date", "website_name")
        .agg(distinct_estimate("member_id", lg_k).alias("active_members"))
    )


def approx_interval_quantiles(intervals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the repurchase interval per site."""
    quantiles = F.percentile_approx("interval", [0.5, 0.9], accuracy)
    return (
        intervals.where(F.col("website_name").isNotNull() & F.col("interval").isNotNull())
        .groupBy("website_name")
        .agg(F.count(F.lit(1)).alias("intervals"), quantiles.alias("q"))
        .select(
            "website_name",
            "intervals",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_hot_products(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """About the top fifth of products by trailing-year sales, with their exact sales.

    A quantile summary gives the sales at which the top fifth ends, so no product is sorted.
    Products that tie at that value are cut by a quantile of their ids.  Each cut is off by at
    most n / ``accuracy`` places.
    """
    products = checkpointed(product_periods(lines).select("product_id", "sales"))
    n = products.count()
    k = n // HOT_SHARE_DIVISOR
    if k == 0:
        return products.limit(0)

    def value_at(place: int, rows: DataFrame, total: int, column: F.Column) -> float:
        return rows.select(F.percentile_approx(column, (place - 0.5) / total, accuracy)).first()[0]

    least_first = -F.col("sales").cast("double")
    edge = value_at(k, products, n, least_first)
    tie = least_first == edge
    above, tied = products.select(F.count_if(least_first < edge), F.count_if(tie)).first()
    chosen = least_first < edge
    if above < k:
        last = value_at(min(k - above, tied), products.where(tie), tied, F.col("product_id"))
        chosen |= tie & (F.col("product_id") <= last)
    return products.where(chosen)


def default_min_baskets(basket_count: int, share: float = 0.001, floor: int = 2) -> int:
    """The larger of ``floor`` and ``share`` of the baskets, rounded up."""
    return max(floor, math.ceil(share * basket_count))


def frequent_product_sets(lines: DataFrame, min_baskets: int | None = None) -> DataFrame:
    """Every set of two or more products found together in at least ``min_baskets`` baskets.

    Baskets are the distinct products per (date, channel, order).  FP-growth
    counts itemsets exactly; its support threshold is set so that its
    rounded-up minimum count equals ``min_baskets``.
    """
    items = baskets.order_baskets(lines).where(F.size("products") > 0)
    total = items.count()
    if total == 0:
        return items.sparkSession.createDataFrame([], "items array<bigint>, size int, baskets bigint")
    threshold = min_baskets if min_baskets is not None else default_min_baskets(total)
    model = FPGrowth(
        itemsCol="products",
        minSupport=min(1.0, (threshold - 0.5) / total),
        minConfidence=1.0,
    ).fit(items)
    sets = model.freqItemsets.where(F.size("items") >= 2)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    )


# Items whose pairs are counted first to bound the k-th largest pair count,
# and the number of distinct products above which that pruning pass pays off.
SEED_ITEMS = 200
PRUNE_ABOVE_ITEMS = 100_000


def _pair_counts(items: DataFrame) -> DataFrame:
    return (
        baskets.basket_pairs(items)
        .groupBy("item_1", "item_2")
        .agg(F.count(F.lit(1)).alias("orders_estimate"))
    )


def approx_top_pairs(
    lines: DataFrame,
    k: int = 1000,
    seed_items: int = SEED_ITEMS,
    prune_above: int = PRUNE_ABOVE_ITEMS,
) -> DataFrame:
    """The ``k`` most frequent product pairs over all history, with exact counts.

    A pair is never in more baskets than either of its products.  Pairs among
    the ``seed_items`` most frequent products are counted first; the k-th
    largest of those counts, c, is a lower bound of the overall k-th largest
    pair count.  Products in fewer than c baskets cannot be in a top-k pair,
    so they are dropped before the pairs are generated: the long tail of the
    catalog and of large baskets never reaches the pair join.  The result is
    the exact top k (ties to the lower ids).  Catalogs of at most
    ``prune_above`` sold products skip the pruning pass, which would cost
    more than it saves; the result is the same.
    """
    items = baskets.basket_items(lines, "product")
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    if counts.count() <= prune_above:
        return _top(_pair_counts(items), k)
    seeds = [r["item"] for r in counts.orderBy(F.col("baskets").desc(), "item").limit(seed_items).collect()]
    seed_pairs = _pair_counts(items.where(F.col("item").isin(seeds)))
    kth = seed_pairs.orderBy(F.col("orders_estimate").desc()).limit(k).select(
        F.min("orders_estimate"), F.count(F.lit(1))
    ).first()
    bound = kth[0] if kth is not None and kth[1] == k else 0
    frequent = counts.where(F.col("baskets") >= bound).select("item")
    pruned = items.join(frequent, "item", "left_semi") if bound > 1 else items
    return _top(_pair_counts(pruned), k)


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return (
        pairs.orderBy(F.col("orders_estimate").desc(), "item_1", "item_2")
        .limit(k)
        .select(
            F.col("item_1").alias("product_1"),
            F.col("item_2").alias("product_2"),
            "orders_estimate",
        )
    )
