"""Ready-to-run metric jobs over a folder of source tables.

Each function takes a SparkSession and the folder (or :class:`SourceLocation`)
holding one tenant's five source tables, scans them with their declared
schemas and returns the metric as a lazy DataFrame.  Apart from a few single
values some plans are fixed by (the latest sales day, a product count, the
list of product dimensions), nothing reaches the driver; the caller decides
whether to write, count or show the result.  The whole-run jobs at the end
write their tables and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from omnimetrics.operators import (
    approximate,
    baskets,
    buyers,
    coverage,
    members,
    quality,
    recommendations,
    reports,
    revenue,
    segments,
)
from omnimetrics.plans import changes, refresh, sinks, sql
from omnimetrics.sources import readers
from omnimetrics.sources.readers import SourceLocation

Source = SourceLocation | str


def _orders(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_orders(spark, source)


def _members(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_members(spark, source)


def _lines(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_table(spark, source, "purchase_record")


def _catalog(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_catalog(spark, source)


# Scans


def load_orders(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_orders(spark, source).select(*readers.schemas.ORDER_RECORD.fieldNames())


def load_members(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_members(spark, source)


def load_purchases(spark: SparkSession, source: Source) -> DataFrame:
    return readers.load_purchases(spark, source)


def validate_product_items(spark: SparkSession, source: Source) -> DataFrame:
    """The distinct, validated product dimensions; raises on a bad item."""
    columns = readers.load_purchases(spark, source).columns
    items = readers.load_product_items(spark, source, columns)
    return spark.createDataFrame([(i,) for i in items], "item string")


# Revenue


def revenue_overview(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.revenue_overview(_orders(spark, source), _members(spark, source))


def region_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.region_revenue(_orders(spark, source), _members(spark, source))


def source_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.source_revenue(_orders(spark, source))


def store_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.store_revenue(_orders(spark, source))


def hourly_revenue_store(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.hourly_revenue_store(_orders(spark, source))


def hourly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.hourly_revenue(_orders(spark, source))


def store_hourly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.store_hourly_revenue(_orders(spark, source))


def store_daily_ranking(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.store_daily_ranking(_orders(spark, source))


def revenue_and_orders(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.revenue_and_orders(_orders(spark, source))


def revenue_only(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.revenue_only(_orders(spark, source))


def channel_flag(spark: SparkSession, source: Source) -> DataFrame:
    return revenue.channel_flag(_orders(spark, source))


# Members


def member_revenue_info(spark: SparkSession, source: Source) -> DataFrame:
    return members.member_revenue_info(_orders(spark, source), _members(spark, source))


def member_order_interval(spark: SparkSession, source: Source) -> DataFrame:
    return members.member_order_interval(_orders(spark, source))


def daily_members(spark: SparkSession, source: Source) -> DataFrame:
    return members.daily_members(_orders(spark, source), _members(spark, source))


def daily_member_lists(spark: SparkSession, source: Source) -> DataFrame:
    return members.daily_member_lists(_orders(spark, source), _members(spark, source))


def age_bands(spark: SparkSession, source: Source) -> DataFrame:
    return members.age_bands(_orders(spark, source), _members(spark, source))


def member_purchase_summary(spark: SparkSession, source: Source) -> DataFrame:
    return members.member_purchase_summary(_orders(spark, source))


def member_rfm_segments(spark: SparkSession, source: Source) -> DataFrame:
    return members.member_rfm_segments(_orders(spark, source))


def member_first_purchase(spark: SparkSession, source: Source) -> DataFrame:
    return members.member_first_purchase(_orders(spark, source), _members(spark, source))


def repurchase_interval_histogram(spark: SparkSession, source: Source) -> DataFrame:
    return members.repurchase_interval_histogram(
        members.member_order_interval(_orders(spark, source))
    )


def registration_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    return members.registration_cohort_retention(_orders(spark, source), _members(spark, source))


def demographic_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return members.demographic_revenue(
        members.member_revenue_info(_orders(spark, source), _members(spark, source))
    )


def new_member_revenue(spark: SparkSession, source: Source) -> DataFrame:
    return members.new_member_revenue(_orders(spark, source), _members(spark, source))


def channel_overlap_members(spark: SparkSession, source: Source) -> DataFrame:
    return members.channel_overlap_members(_orders(spark, source))


# Products


def _dimension_sales(spark: SparkSession, source: Source, item: str) -> DataFrame:
    lines = _lines(spark, source) if item == "product" else readers.load_purchases(spark, source)
    return baskets.item_sales(lines, item)


def _dimension_concurrent(spark: SparkSession, source: Source, item: str) -> DataFrame:
    lines = _lines(spark, source) if item == "product" else readers.load_purchases(spark, source)
    return baskets.item_concurrent(baskets.dealt_by_day(lines, _lines(spark, source).count()), item)


def product_sales(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_sales(spark, source, "product")


def brand_sales(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_sales(spark, source, "brand")


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_sales(spark, source, "category")


def business_sales(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_sales(spark, source, "business")


def product_concurrent(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_concurrent(spark, source, "product")


def brand_concurrent(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_concurrent(spark, source, "brand")


def category_concurrent(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_concurrent(spark, source, "category")


def business_concurrent(spark: SparkSession, source: Source) -> DataFrame:
    return _dimension_concurrent(spark, source, "business")


def order_baskets(spark: SparkSession, source: Source) -> DataFrame:
    return baskets.order_baskets(_lines(spark, source))


def basket_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    return baskets.basket_size_distribution(_lines(spark, source))


def pair_association(spark: SparkSession, source: Source) -> DataFrame:
    return baskets.pair_association(_lines(spark, source))


def buyer_repeat_rate(spark: SparkSession, source: Source) -> DataFrame:
    return baskets.buyer_repeat_rate(_lines(spark, source))


def trailing_year_sales(spark: SparkSession, source: Source) -> DataFrame:
    return segments.trailing_year_sales(_lines(spark, source))


def unsold_products(spark: SparkSession, source: Source) -> DataFrame:
    return segments.unsold_products(_catalog(spark, source), _lines(spark, source))


def hot_products(spark: SparkSession, source: Source) -> DataFrame:
    return segments.hot_products(_lines(spark, source))


def growing_products(spark: SparkSession, source: Source) -> DataFrame:
    return segments.growing_products(_lines(spark, source))


def product_group(spark: SparkSession, source: Source) -> DataFrame:
    return segments.product_group(_catalog(spark, source), _lines(spark, source))


def product_group_as_of(spark: SparkSession, source: Source) -> DataFrame:
    return segments.product_group_as_of(_catalog(spark, source), _lines(spark, source))


def product_group_summary(spark: SparkSession, source: Source) -> DataFrame:
    lines = _lines(spark, source)
    groups = segments.product_group(_catalog(spark, source), lines)
    return segments.product_group_summary(groups, segments.trailing_year_sales(lines))


def category_group_mix(spark: SparkSession, source: Source) -> DataFrame:
    catalog = _catalog(spark, source)
    return segments.category_group_mix(
        catalog, segments.product_group(catalog, _lines(spark, source))
    )


# Data quality


def late_order_quarantine(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Order rows loaded more than a day late, written as a side table and read back."""
    output = output or _fresh_destination(spark, "late_orders")
    return refresh.quarantine_late_orders(spark, source, output)


def order_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    return quality.order_line_reconciliation(_orders(spark, source), _lines(spark, source))


# Sinks and whole-run jobs


def _fresh_destination(spark: SparkSession, name: str) -> str:
    return refresh.default_output(spark, f"{name}/{sinks.new_run_id()}")


def refresh_all(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """All metric tables in one all-or-nothing run; the row and column count of each."""
    output = output or refresh.default_output(spark, "refresh")
    return refresh.refresh_all(spark, source, output)


def dimension_fanout(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """The sales and pairs tables of every product dimension; the count of each."""
    output = output or _fresh_destination(spark, "dimensions")
    return refresh.dimension_fanout(spark, source, output)


def overwrite_roundtrip(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Write revenue_overview twice to one new destination and read it back."""
    destination = output or _fresh_destination(spark, "roundtrip")
    overview = revenue_overview(spark, source)
    sinks.overwrite_table(spark, destination, "revenue_overview", overview)
    sinks.overwrite_table(spark, destination, "revenue_overview", overview)
    return sinks.read_current(spark, destination, "revenue_overview")


def parameterized_query(spark: SparkSession, source: Source) -> DataFrame:
    """The daily site check with a bound threshold and the day parsed back to a timestamp."""
    return sql.run_query(
        spark, source, sql.DAILY_SITE_CHECK, params={"large_order": 5000}, parse_dates=["day"]
    )


# Estimates


def approx_product_buyers(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.approx_product_buyers(_lines(spark, source))


def approx_daily_active_members(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.approx_daily_active_members(_orders(spark, source))


def approx_interval_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.approx_interval_quantiles(
        members.member_order_interval(_orders(spark, source))
    )


def approx_hot_products(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.approx_hot_products(_lines(spark, source))


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.frequent_product_sets(_lines(spark, source))


def approx_top_pairs(spark: SparkSession, source: Source) -> DataFrame:
    return approximate.approx_top_pairs(_lines(spark, source))


# Buyers and reports


def member_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    return recommendations.member_recommendations(_lines(spark, source), _catalog(spark, source))


def repurchase_probability(spark: SparkSession, source: Source) -> DataFrame:
    return buyers.repurchase_probability(_orders(spark, source))


def acquisition_source_value(spark: SparkSession, source: Source) -> DataFrame:
    return buyers.acquisition_source_value(_orders(spark, source))


def metric_coverage(spark: SparkSession, source: Source) -> DataFrame:
    return coverage.metric_coverage(
        _orders(spark, source), _members(spark, source), _lines(spark, source), _catalog(spark, source))


def monthly_catalog_report(spark: SparkSession, source: Source) -> DataFrame:
    return reports.monthly_catalog_report(load_purchases(spark, source))


def daily_load_check(spark: SparkSession, source: Source) -> DataFrame:
    return reports.daily_load_check(_orders(spark, source))


def sorted_order_intervals(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Store the order intervals in date and member order, numbered, and return the stored table."""
    destination = output or _fresh_destination(spark, "sorted_order_intervals")
    intervals = members.ordered_intervals(_orders(spark, source))
    sinks.overwrite_sorted(spark, destination, "order_intervals", intervals, members.interval_order())
    return sinks.read_current(spark, destination, "order_intervals").drop("order_id", "copy")


def refresh_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: dt.datetime = dt.datetime(2024, 12, 31),
) -> DataFrame:
    """Days of each refreshed table that the rows loaded after ``cutoff`` change."""
    return changes.refresh_changes(spark, source, output or _fresh_destination(spark, "refresh_changes"), cutoff)
