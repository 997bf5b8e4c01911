"""Reports that the daily tables cannot be added up to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import zero_if_null

CATALOG_LEVELS = ["business_id", "category_id", "brand_id"]


def _level_rows(lines: DataFrame, counted: str, sales: Column) -> DataFrame:
    """Each line once per level of its catalog ids, with first: 1 on one line per value of counted, else 0.

    A month's lines of one order or buyer are sorted by their ids, so a line is the first of its
    level if the line before it differs there.  No task holds the orders or buyers it has seen.
    """
    near = Window.partitionBy("month", counted).orderBy(*CATALOG_LEVELS)
    rows = lines.select(F.trunc("date", "month").alias("month"), *CATALOG_LEVELS, counted, sales.alias("sales")).select(
        "*", F.lag(F.struct(*CATALOG_LEVELS)).over(near).alias("before"))
    known, alike, levels = F.lit(True), F.col("before").isNotNull(), []
    for depth in range(len(CATALOG_LEVELS) + 1):
        if depth:
            name = CATALOG_LEVELS[depth - 1]
            known = known & F.col(name).isNotNull()
            alike = alike & F.col(f"before.{name}").eqNullSafe(F.col(name))
        levels.append(F.when(known, F.struct(
            *(F.when(F.lit(i < depth), F.col(name)).alias(name) for i, name in enumerate(CATALOG_LEVELS)),
            (F.col(counted).isNotNull() & ~alike).cast("bigint").alias("first"))))
    return rows.select("month", "sales", F.inline(F.filter(F.array(*levels), lambda x: x.isNotNull())))


def monthly_catalog_report(lines: DataFrame) -> DataFrame:
    """Monthly sales, orders and buyers of all lines and per business unit, category and brand.

    lines carry their catalog ids.  An id below a row's level is NULL; a line without an id of a level
    counts only at the levels above.
    """
    keys, none = ["month", *CATALOG_LEVELS], F.lit(0).cast("bigint")
    per_order = _level_rows(lines, "order_id", F.col("sales")).select(
        *keys, "sales", F.col("first").alias("orders"), none.alias("buyers"))
    per_buyer = _level_rows(
        lines.where(F.col("member_id").isNotNull()), "member_id", F.lit(None).cast(lines.schema["sales"].dataType)
    ).select(*keys, "sales", none.alias("orders"), F.col("first").alias("buyers"))
    return per_order.unionByName(per_buyer).groupBy(*keys).agg(
        zero_if_null(F.sum("sales")).cast("decimal(28,2)").alias("sales"),
        F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers_count"))


def daily_load_check(orders: DataFrame, weeks: int = 8, low: float = 0.5, high: float = 2.0,
                     last_day: dt.date | None = None) -> DataFrame:
    """Each site's orders per day beside the median of the same weekday in the weeks before.

    Days without orders count as 0.  usual is NULL while the site is too young, and then nothing is
    unusual.  A day has a row if it or one of the earlier days compared has orders.  Everything after the
    first sum works on one row per site and day.
    """
    daily = orders.where(F.col("website_name").isNotNull()).groupBy("website_name", "date").agg(
        F.count(F.lit(1)).alias("orders"))
    if last_day is None:
        last_day = daily.select(F.max("date")).first()[0]
    firsts = daily.groupBy("website_name").agg(F.min("date").alias("first_day"))
    seen = daily.select("website_name", "date", "orders", F.explode(
        F.sequence(F.lit(0), F.lit(weeks))).alias("week")).select(
        "website_name", F.date_add("date", F.col("week") * 7).alias("date"), "week", "orders").where(
        F.col("date") <= F.lit(last_day).cast("date"))
    before = F.col("before")
    padded = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(weeks) - F.size(before)), before))
    middle = (F.element_at(padded, (weeks + 1) // 2) + F.element_at(padded, weeks // 2 + 1)) / F.lit(2.0)
    usual = F.when(F.date_sub("date", 7 * weeks) >= F.col("first_day"), middle)
    return (
        seen.groupBy("website_name", "date")
        .agg(F.coalesce(F.max(F.when(F.col("week") == 0, F.col("orders"))), F.lit(0).cast("bigint")).alias("orders"),
             F.collect_list(F.when(F.col("week") > 0, F.col("orders"))).alias("before"))
        .join(firsts, "website_name")
        .withColumn("usual", usual)
        .select("date", "website_name", "orders", "usual", F.coalesce(
            (F.col("orders") < low * F.col("usual")) | (F.col("orders") > high * F.col("usual")),
            F.lit(False)).alias("unusual"))
    )
