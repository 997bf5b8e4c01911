"""Revenue metrics over the order table.

Each function takes the conformed order rows (and members where needed) and
returns a lazy DataFrame.  Conditional aggregates replace the split-aggregate-
merge pattern: one pass over the orders computes the member and the
non-member measures together, so each metric shuffles its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnimetrics.functions.aggregates import (
    check_columns,
    order_count,
    revenue_measures,
    revenue_sum,
)
from omnimetrics.functions.expressions import (
    MEMBER_LABEL,
    NON_MEMBER_LABEL,
    all_not_null,
    hour_of_day,
    is_online,
    is_store,
)

SITE_DAY = ["date", "website_name"]


def revenue_and_orders(orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Revenue and order count of all orders per combination of ``keys``."""
    return revenue_measures(orders, list(keys or SITE_DAY), kind="all")


def revenue_only(orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Revenue of all orders per combination of ``keys``."""
    return revenue_measures(orders, list(keys or ["date", "source"]), kind="revenue")


def channel_flag(orders: DataFrame) -> DataFrame:
    """Replace ``website_name`` by ``is_online``, keeping every other column in place."""
    check_columns(orders, ["website_name"])
    return orders.select(
        *[
            is_online().alias("is_online") if c == "website_name" else F.col(c)
            for c in orders.columns
        ]
    )


def signups(members: DataFrame) -> DataFrame:
    """Members registering per day and site (``date`` is the register date)."""
    return (
        members.where(all_not_null(SITE_DAY))
        .groupBy(*SITE_DAY)
        .agg(F.count(F.lit(1)).alias("new_member_count"))
    )


MEASURE_COLUMNS = ["member_revenue", "member_orders", "not_member_revenue", "not_member_orders"]


def site_day_measures(orders: DataFrame) -> DataFrame:
    """Member and non-member revenue and orders per (date, site), in one pass.

    Orders with NULL ``is_member`` count on neither side and form no row.
    """
    member = F.col("is_member")
    return (
        orders.where(all_not_null(SITE_DAY) & member.isNotNull())
        .groupBy(*SITE_DAY)
        .agg(
            revenue_sum(member).alias("member_revenue"),
            order_count(member).alias("member_orders"),
            revenue_sum(~member).alias("not_member_revenue"),
            order_count(~member).alias("not_member_orders"),
        )
    )


def overview_from_measures(measured: DataFrame, members: DataFrame) -> DataFrame:
    """Join per-(date, site) order measures with sign-ups and add the running member total.

    The running sum is a window over one row per day and site, so each
    site's partition grows with the calendar, never with the order volume.
    """
    joined = measured.join(signups(members), SITE_DAY, "full")
    zero = F.lit(0)
    running = Window.partitionBy("website_name").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = joined.select(
        "date",
        "website_name",
        F.coalesce("member_revenue", zero.cast("decimal(28,2)")).alias("member_revenue"),
        F.coalesce("member_orders", zero.cast("bigint")).alias("member_orders"),
        F.coalesce("not_member_revenue", zero.cast("decimal(28,2)")).alias("not_member_revenue"),
        F.coalesce("not_member_orders", zero.cast("bigint")).alias("not_member_orders"),
        F.coalesce("new_member_count", zero.cast("bigint")).alias("new_member_count"),
    )
    return filled.withColumn("member_count", F.sum("new_member_count").over(running))


def revenue_overview(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Daily member and non-member revenue and orders per site, with sign-ups.

    ``member_count`` is the running total of sign-ups per site.
    """
    return overview_from_measures(site_day_measures(orders), members)


def region_revenue(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Member revenue and orders per day and channel by shipping and by member address.

    The member half first totals orders per (date, channel, member), then
    joins those totals to the members: the join sees one row per member-day
    instead of one per order, which also flattens any heavy buyer.
    """
    member_orders = orders.where(F.col("is_member")).withColumn("is_online", is_online())
    keys = ["date", "is_online", "city", "region"]
    shipping = revenue_measures(member_orders, keys).withColumn("type", F.lit("shipping"))
    per_member = (
        member_orders.where(F.col("member_id").isNotNull())
        .groupBy("date", "is_online", "member_id")
        .agg(revenue_sum().alias("revenue"), order_count().alias("orders"))
    )
    located = per_member.join(
        members.select("member_id", "city", "region"), "member_id", "inner"
    )
    by_member = (
        located.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("orders").alias("orders"))
        .withColumn("type", F.lit("member"))
    )
    return shipping.unionByName(by_member)


def source_revenue(orders: DataFrame) -> DataFrame:
    """Online member revenue by traffic source; store revenue by membership label.

    Both halves come from one filtered pass and one aggregate.
    """
    online = is_online()
    member = F.col("is_member")
    label = F.when(member, F.lit(MEMBER_LABEL)).otherwise(F.lit(NON_MEMBER_LABEL))
    kept = orders.where((online & member) | (~online & member.isNotNull()))
    tagged = kept.select(
        "date",
        online.alias("is_online"),
        F.when(online, F.col("source")).otherwise(label).alias("source"),
        "revenue",
    )
    return revenue_measures(tagged, ["date", "is_online", "source"], kind="revenue")


def store_orders(orders: DataFrame) -> DataFrame:
    return orders.where(is_store())


def store_revenue(orders: DataFrame) -> DataFrame:
    """Daily revenue of each physical store, members or not."""
    stores = store_orders(orders).select("date", F.col("source").alias("store_id"), "revenue")
    return revenue_measures(stores, ["date", "store_id"], kind="revenue")


def hourly_revenue_store(orders: DataFrame) -> DataFrame:
    """Revenue of all stores together per day and hour of day."""
    stores = store_orders(orders).select("date", hour_of_day().alias("hour"), "revenue")
    return revenue_measures(stores, ["date", "hour"], kind="revenue")


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Member revenue and orders per day, site and hour, stores included."""
    member_orders = orders.where(F.col("is_member")).select(
        "date", "website_name", hour_of_day().alias("hour"), "revenue", "order_id"
    )
    return revenue_measures(member_orders, ["date", "website_name", "hour"])


def store_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and orders of each store per day and hour of day."""
    stores = store_orders(orders).select(
        "date",
        F.col("source").alias("store_id"),
        hour_of_day().alias("hour"),
        "revenue",
        "order_id",
    )
    return revenue_measures(stores, ["date", "store_id", "hour"])


def store_daily_ranking(orders: DataFrame) -> DataFrame:
    """Each store's daily revenue and its rank among the stores that day (1 = highest).

    Ties share a rank (dense ranking).  The window is partitioned by day over
    one row per store and day, so a partition holds at most one row per store.
    """
    daily = store_revenue(orders)
    by_day = Window.partitionBy("date").orderBy(F.col("revenue").desc())
    return daily.withColumn("rank", F.dense_rank().over(by_day).cast("int"))
