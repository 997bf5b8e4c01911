"""Continuously maintained product sales, bought-together pairs and repurchase intervals.

These need earlier rows (distinct counts, baskets, previous orders), so each has an increment
function (the exact contribution of one micro-batch, see
:mod:`omnimetrics.streaming.increments`) and a result reader that turns the
increments into the same rows as the batch metric.  The additive revenue
metrics need only the batch itself (:mod:`omnimetrics.streaming.totals`).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import zero_if_null
from omnimetrics.operators import baskets, members
from omnimetrics.streaming.increments import (
    BATCH,
    History,
    StreamState,
    batch_days,
    read_increments,
    summed,
)

MONEY_SUM = "decimal(28,2)"
COUNT = "bigint"


def sum_fold(keys: list[str], sums: dict[str, str]):
    """Fold additive increments: one row per key carrying the newest batch id."""

    def fold(increments: DataFrame) -> DataFrame:
        return increments.groupBy(*keys).agg(
            *[F.sum(name).cast(kind).alias(name) for name, kind in sums.items()],
            F.max(BATCH).alias(BATCH),
        )

    return fold




# Product sales: distinct orders and buyers count only ids not already seen
# for the same (date, channel, product) in earlier batches.

SALES_KEY = ["date", "is_online", "product_id"]


def _earlier_on_days(history: History, days: list) -> DataFrame:
    # The day list is pushed into the Parquet scan, so only those days are read.
    return history.landed().where(F.col("date").isin(days))


def product_sales_increment(batch: DataFrame, history: History, batch_id: int) -> DataFrame:
    days = batch_days(batch)
    current = baskets.with_channel(batch).where(F.col("product_id").isNotNull())
    before = baskets.with_channel(_earlier_on_days(history, days)).where(F.col("product_id").isNotNull())

    def new_ids(column: str, name: str) -> DataFrame:
        fresh = current.where(F.col(column).isNotNull()).select(*SALES_KEY, column).distinct()
        seen = before.where(F.col(column).isNotNull()).select(*SALES_KEY, column).distinct()
        return (
            fresh.join(seen, [*SALES_KEY, column], "left_anti")
            .groupBy(*SALES_KEY)
            .agg(F.count(F.lit(1)).alias(name))
        )

    sales = current.groupBy(*SALES_KEY).agg(zero_if_null(F.sum("sales")).alias("sales"))
    return (
        sales.join(new_ids("order_id", "orders"), SALES_KEY, "left")
        .join(new_ids("member_id", "buyers_count"), SALES_KEY, "left")
        .select(
            *SALES_KEY,
            "sales",
            F.coalesce("orders", F.lit(0).cast(COUNT)).alias("orders"),
            F.coalesce("buyers_count", F.lit(0).cast(COUNT)).alias("buyers_count"),
        )
    )


def product_sales_result(spark: SparkSession, state: StreamState) -> DataFrame:
    return summed(
        read_increments(spark, state),
        SALES_KEY,
        {"sales": MONEY_SUM, "orders": COUNT, "buyers_count": COUNT},
    )


# Bought-together pairs: a late line extends its basket; only pairs the
# basket did not hold before are counted.


def product_concurrent_increment(batch: DataFrame, history: History, batch_id: int) -> DataFrame:
    def items(rows: DataFrame, new: bool) -> DataFrame:
        return baskets.with_channel(rows).where(F.col("product_id").isNotNull()).select(
            *baskets.BASKET, F.col("product_id").alias("item"), F.lit(new).alias("new"))

    # Lines are brought together by basket once.  A product is new if no earlier line of its basket
    # has it, and a pair is new if one of its products is, so no earlier pairs are made.
    lines = items(_earlier_on_days(history, batch_days(batch)), False).unionByName(items(batch, True))
    held = lines.repartition(*baskets.BASKET).groupBy(*baskets.BASKET, "item").agg(F.min("new").alias("new"))
    extended = held.withColumn("extended", F.max("new").over(Window.partitionBy(*baskets.BASKET))).where("extended")
    pairs = baskets.basket_pairs(extended.select(*baskets.BASKET, F.struct("item", "new").alias("item")))
    return (
        pairs.where("item_1.new OR item_2.new")
        .groupBy(
            "date", "is_online", F.col("item_1.item").alias("product_1"), F.col("item_2.item").alias("product_2"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def product_concurrent_result(spark: SparkSession, state: StreamState) -> DataFrame:
    return summed(
        read_increments(spark, state),
        ["date", "is_online", "product_1", "product_2"],
        {"orders": COUNT},
    )


# Repurchase intervals: a late order changes only rows of its own member-day
# and the first row of the member's next active day (overall and on its site).
# Each batch logs one row per (member, site, day) with its first order; the
# touched members' active-day index is built from that log, so a heavy buyer
# costs at most one row per site and day.  Only the affected member-days are
# read back from the landed rows, re-computed and emitted; they replace their
# earlier rows.

DAY_KEY = ["member_id", "date"]
DAY_LOG = "member_days"


def member_day_summary(batch: DataFrame) -> DataFrame:
    return members.site_day_firsts(members.member_orders(batch))


def member_order_interval_increment(batch: DataFrame, history: History, batch_id: int) -> DataFrame:
    new = members.member_orders(batch).select(*members.INTERVAL_COLUMNS)
    anonymous = new.where(F.col("member_id").isNull()).select(
        "date",
        "website_name",
        "member_id",
        F.lit(None).cast("int").alias("interval_all"),
        F.lit(None).cast("int").alias("interval"),
    )
    known = new.where(F.col("member_id").isNotNull())
    oldest = known.select(F.min("date")).first()[0]
    if oldest is None:
        return anonymous
    touched = known.select("member_id").distinct()
    firsts = history.log(DAY_LOG).join(touched, "member_id", "left_semi")
    member_days, site_days = members.day_index(firsts)
    arrived = known.select("member_id", "website_name", "date").distinct()
    following_day = arrived.join(member_days, DAY_KEY).select("member_id", F.col("next_all").alias("date"))
    following_site_day = arrived.join(site_days, ["member_id", "website_name", "date"]).select(
        "member_id", F.col("next_site").alias("date")
    )
    affected = (
        arrived.select(*DAY_KEY)
        .unionByName(following_day)
        .unionByName(following_site_day)
        .where(F.col("date").isNotNull())
        .distinct()
    )
    # Affected days are never before the batch's oldest day; as a literal the
    # bound is pushed into the scan of the landed rows.
    recent = history.landed().where(F.col("date") >= F.lit(oldest))
    earlier = members.member_orders(recent).select(*members.INTERVAL_COLUMNS)
    rows = earlier.unionByName(known).join(affected, DAY_KEY, "left_semi")
    recomputed = members.intervals_from_index(rows, member_days, site_days)
    return recomputed.unionByName(anonymous)


def _newest_per_member_day(rows: DataFrame) -> DataFrame:
    """For each member-day, the rows of the newest batch that emitted it; anonymous rows all."""
    known = rows.where(F.col("member_id").isNotNull())
    newest = known.groupBy(*DAY_KEY).agg(F.max(BATCH).alias(BATCH))
    current = known.join(newest, [*DAY_KEY, BATCH], "left_semi")
    return current.unionByName(rows.where(F.col("member_id").isNull()))


def member_order_interval_result(spark: SparkSession, state: StreamState) -> DataFrame:
    return _newest_per_member_day(read_increments(spark, state)).select(
        "date", "website_name", "member_id", "interval_all", "interval"
    )


INCREMENTS = {
    "product_sales": product_sales_increment,
    "product_concurrent": product_concurrent_increment,
    "member_order_interval": member_order_interval_increment,
}


SIDE_LOGS = {
    "member_order_interval": {DAY_LOG: member_day_summary},
}


def _first_orders(rows: DataFrame) -> DataFrame:
    """Fold the member-day log: one row per (member, site, day) with its first order."""
    return rows.groupBy("member_id", "website_name", "date").agg(
        F.min("first_order").alias("first_order"), F.max(BATCH).alias(BATCH)
    )


SIDE_LOG_FOLDS = {
    "member_order_interval": {DAY_LOG: _first_orders},
}

FOLDS = {
    "product_sales": sum_fold(SALES_KEY, {"sales": MONEY_SUM, "orders": COUNT, "buyers_count": COUNT}),
    "product_concurrent": sum_fold(["date", "is_online", "product_1", "product_2"], {"orders": COUNT}),
    "member_order_interval": _newest_per_member_day,
}
