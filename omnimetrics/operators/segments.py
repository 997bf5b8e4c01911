"""Product segments from the last year of sales: unsold, hot, growing and niche.

``L`` is the newest line date with a product.  It is read once (one value
reaches the driver) and used as a literal, so the one-year filter is pushed
into the Parquet scan and row groups older than the year are skipped.  One
conditional aggregate per product yields the year's sales and both 90-day
period sums together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import (
    GROWING_LABEL,
    HOT_LABEL,
    NICHE_LABEL,
    UNSOLD_LABEL,
    zero_if_null,
)
from omnimetrics.operators.ranking import ranked

# Share of sold products labelled hot, growth ratio and the length of each growth period.
HOT_SHARE_DIVISOR = 5
GROWTH_RATIO_NUM, GROWTH_RATIO_DEN = 3, 2
PERIOD_DAYS = 90

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def _lines_until(lines: DataFrame, as_of: dt.date | None) -> DataFrame:
    sold = lines.where(F.col("product_id").isNotNull())
    return sold if as_of is None else sold.where(F.col("date") <= F.lit(as_of))


def latest_sale_day(lines: DataFrame, as_of: dt.date | None = None) -> dt.date | None:
    """L: the newest date of a line with a product (on or before ``as_of``); None without lines."""
    return _lines_until(lines, as_of).select(F.max("date")).first()[0]


_UNSET = object()


def product_periods(lines: DataFrame, as_of: dt.date | None = None, latest=_UNSET) -> DataFrame:
    """Per product with a line in the trailing year: year sales and the two period sums.

    The year is (L minus one calendar year, L]; ``recent_sales`` covers
    (L-90, L] and ``previous_sales`` (L-180, L-90].  NULL sales count as 0;
    a period without lines gives NULL.  Pass ``latest`` when L is known.
    """
    sold = _lines_until(lines, as_of)
    if latest is _UNSET:
        latest = latest_sale_day(lines, as_of)
    if latest is None:
        sold = sold.where(F.lit(False))
    latest = F.lit(latest).cast("date")
    year = sold.where((F.col("date") > F.add_months(latest, -12)) & (F.col("date") <= latest))
    value = F.coalesce(F.col("sales"), F.lit(0).cast("decimal(18,2)"))
    recent_start = F.date_sub(latest, PERIOD_DAYS)
    previous_start = F.date_sub(latest, 2 * PERIOD_DAYS)
    in_recent = F.col("date") > recent_start
    in_previous = (F.col("date") > previous_start) & (F.col("date") <= recent_start)
    return year.groupBy("product_id").agg(
        zero_if_null(F.sum(value)).alias("sales"),
        F.sum(F.when(in_recent, value)).alias("recent_sales"),
        F.sum(F.when(in_previous, value)).alias("previous_sales"),
    )


def trailing_year_sales(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Sales of each product over the year ending on the latest day with sales."""
    return product_periods(lines, as_of).select("product_id", "sales")


def unsold_products(catalog: DataFrame, lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Catalog products without a line in the trailing year."""
    sold = product_periods(lines, as_of).select("product_id")
    return catalog.select("product_id").join(sold, "product_id", "left_anti")


def growth_condition(recent: Column, previous: Column) -> Column:
    """r / p >= 1.5 without division, with an absent period taken as 1.

    For p > 0 this is 2r >= 3p; for p = 0 it needs r > 0; for p < 0 the
    inequality flips to 2r <= 3p.
    """
    r = F.coalesce(recent, F.lit(1).cast("decimal(28,2)"))
    p = F.coalesce(previous, F.lit(1).cast("decimal(28,2)"))
    lhs, rhs = r * GROWTH_RATIO_DEN, p * GROWTH_RATIO_NUM
    return (
        F.when(p > 0, lhs >= rhs)
        .when(p == 0, r > 0)
        .otherwise(lhs <= rhs)
    )


def _is_growing() -> Column:
    had_line = F.col("recent_sales").isNotNull() | F.col("previous_sales").isNotNull()
    return had_line & growth_condition(F.col("recent_sales"), F.col("previous_sales"))


def growing_products(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Products whose last 90 days sold at least 1.5 times the 90 days before."""
    periods = product_periods(lines, as_of)
    return periods.where(_is_growing()).select("product_id", "recent_sales", "previous_sales")


def _hot_order() -> list[Column]:
    return [F.col("sales").desc(), F.col("product_id").asc()]


def ranked_periods(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """:func:`product_periods` with each product's ``rank`` by year sales and whether it is ``hot``.

    The top floor(n/5) of the n products are hot; ties go to the lower id.  The year is summed up
    once, for the ranking and for all columns.
    """
    numbered, n = ranked(product_periods(lines, as_of), _hot_order())
    return numbered.withColumn("hot", F.col("rank") <= n // HOT_SHARE_DIVISOR)


def hot_products(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The top fifth of products by trailing-year sales, ranked from 1."""
    return ranked_periods(lines, as_of).where("hot").select("product_id", "sales", F.col("rank").cast("int"))


def product_group(catalog: DataFrame, lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Label every catalog product with the first that applies: unsold, hot, growing or niche."""
    flags = ranked_periods(lines, as_of).select("product_id", "hot", _is_growing().alias("growing"))
    group = (
        F.when(F.col("hot").isNull(), F.lit(UNSOLD_LABEL))
        .when(F.col("hot"), F.lit(HOT_LABEL))
        .when(F.col("growing"), F.lit(GROWING_LABEL))
        .otherwise(F.lit(NICHE_LABEL))
    )
    return catalog.select("product_id").join(flags, "product_id", "left").select(
        "product_id", group.alias("group"))


def product_group_as_of(
    catalog: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Product groups from only the lines dated on or before ``as_of``."""
    return product_group(catalog, lines, as_of)


def product_group_summary(groups: DataFrame, year_sales: DataFrame) -> DataFrame:
    """Products and trailing-year sales per product group."""
    return (
        groups.join(year_sales, "product_id", "left")
        .groupBy("group")
        .agg(
            F.count(F.lit(1)).alias("products"),
            zero_if_null(F.sum("sales"), "decimal(38,2)").alias("sales"),
        )
    )


def category_group_mix(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """Products per (category, product group)."""
    return (
        catalog.select("product_id", "category_id")
        .where(F.col("category_id").isNotNull())
        .join(groups, "product_id", "inner")
        .groupBy("category_id", "group")
        .agg(F.count(F.lit(1)).alias("products"))
    )
