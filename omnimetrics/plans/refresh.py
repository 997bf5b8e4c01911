"""The nightly refresh: every metric table of one tenant in one all-or-nothing run.

Inputs are scanned once with their declared schemas; the enriched order lines
(used by every product table) are dealt out by day and channel and persisted,
so they are joined to the catalog and moved between tasks once for all tables.
All checks (required columns, product dimensions) happen before the first
write.  Tables are written to a new run folder and the run becomes current
only when its manifest is appended (see :mod:`omnimetrics.plans.sinks`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from omnimetrics.operators import baskets, members, quality, revenue, segments
from omnimetrics.plans import sinks
from omnimetrics.sources import readers
from omnimetrics.sources.readers import SourceLocation

FIXED_TABLES = [
    "revenue_overview",
    "region_revenue",
    "source_revenue",
    "store_revenue",
    "hourly_revenue_store",
    "hourly_revenue",
    "member_revenue_info",
    "member_order_interval",
    "daily_members",
    "product_group",
]


def default_output(spark: SparkSession, name: str) -> str:
    """A folder under the session's warehouse, the cluster's shared table storage."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/omnimetrics/{name}"


def dimension_tables(lines: DataFrame, items: list[str]) -> dict[str, DataFrame]:
    """``{item}_sales`` and ``{item}_concurrent`` for each validated item."""
    tables: dict[str, DataFrame] = {}
    for item in items:
        tables[f"{item}_sales"] = baskets.item_sales(lines, item)
        tables[f"{item}_concurrent"] = baskets.item_concurrent(lines, item)
    return tables


def _dealt_lines(spark: SparkSession, source: SourceLocation | str, lines: DataFrame) -> DataFrame:
    # The bare table is counted, which needs no join with the catalog.
    return baskets.dealt_by_day(lines, readers.load_table(spark, source, "purchase_record").count())


def dimension_fanout(
    spark: SparkSession,
    source: SourceLocation | str,
    output: str,
    parallelism: int = 8,
) -> DataFrame:
    """Validate every product dimension, then write its sales and pairs tables."""
    lines = readers.load_purchases(spark, source)
    items = readers.load_product_items(spark, source, lines.columns)
    cached = _dealt_lines(spark, source, lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = sinks.write_run(spark, output, dimension_tables(cached, items), parallelism=parallelism)
    finally:
        cached.unpersist()
    return sinks.report(spark, written)


def day_tables(
    orders: DataFrame, members_df: DataFrame, lines: DataFrame, items: list[str]
) -> dict[str, DataFrame]:
    """The tables of a refresh whose rows of a day depend on no other day's orders and lines."""
    return dimension_tables(lines, items) | {
        "region_revenue": revenue.region_revenue(orders, members_df),
        "source_revenue": revenue.source_revenue(orders),
        "store_revenue": revenue.store_revenue(orders),
        "hourly_revenue_store": revenue.hourly_revenue_store(orders),
        "hourly_revenue": revenue.hourly_revenue(orders),
        "member_revenue_info": members.member_revenue_info(orders, members_df),
    }


def history_tables(orders: DataFrame, members_df: DataFrame) -> dict[str, DataFrame]:
    """The dated tables of a refresh whose rows of a day may depend on earlier days."""
    overview = revenue.revenue_overview(orders, members_df)
    return {
        "revenue_overview": overview,
        "member_order_interval": members.member_order_interval(orders),
        "daily_members": members.daily_members(orders, members_df, overview),
    }


def metric_tables(
    orders: DataFrame,
    members_df: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    items: list[str],
) -> dict[str, DataFrame]:
    """All tables of a refresh, keyed by table name, the heaviest first.

    Writes start in this order, so the long pair and sales jobs begin while
    the short revenue tables fill the remaining cores.
    """
    return day_tables(orders, members_df, lines, items) | history_tables(orders, members_df) | {
        "product_group": segments.product_group(catalog, lines)
    }


def refresh_all(
    spark: SparkSession,
    source: SourceLocation | str,
    output: str,
    tenant: str = "default",
    parallelism: int = 8,
) -> DataFrame:
    """Refresh all metric tables of ``tenant`` under ``output/tenant``.

    Returns one row per table written with its row and column count.
    """
    orders = readers.load_orders(spark, source).select(*readers.schemas.ORDER_RECORD.fieldNames())
    members_df = readers.load_members(spark, source)
    lines = readers.load_purchases(spark, source)
    catalog = readers.load_catalog(spark, source)
    items = readers.load_product_items(spark, source, lines.columns)
    cached = [
        orders.persist(StorageLevel.MEMORY_AND_DISK),
        _dealt_lines(spark, source, lines).persist(StorageLevel.MEMORY_AND_DISK),
    ]
    try:
        tables = metric_tables(cached[0], members_df, cached[1], catalog, items)
        written = sinks.write_run(
            spark, f"{output.rstrip('/')}/{tenant}", tables, parallelism=parallelism
        )
    finally:
        for df in cached:
            df.unpersist()
    return sinks.report(spark, written)


def quarantine_late_orders(
    spark: SparkSession, source: SourceLocation | str, output: str, max_days: int = 1
) -> DataFrame:
    """Write order rows loaded more than ``max_days`` after their day as a side table.

    The source table is only read; metrics keep counting the late rows.
    Returns the side table as written.
    """
    orders = readers.load_orders(spark, source)
    sinks.overwrite_table(spark, output, "late_orders", quality.late_orders(orders, max_days))
    return sinks.read_current(spark, output, "late_orders")
