"""Bring stored metric tables up to date from only the rows loaded since the last run.

A stored metric lives in a table store (see :mod:`omnimetrics.plans.sinks`)
together with a one-row ``cutoff`` table: the newest load time it has seen.
A run first reads the newest load time of the source, then only the rows
loaded after the cutoff and up to that time (a filter Parquet pushes into the
scan), so rows that arrive meanwhile wait for the next run.  It merges their
contribution into the stored rows by key, and writes the merged rows and the
new cutoff as one run.  A run that fails leaves both as they were.

Product sales are stored by month: a run reads and writes only the months that
new lines touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.operators import baskets, revenue
from omnimetrics.plans import sinks
from omnimetrics.streaming import metrics
from omnimetrics.streaming.increments import FixedHistory

CUTOFF_TABLE = "cutoff"


def _load_time(value: dt.datetime | None) -> Column:
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def newest_load(rows: DataFrame) -> Column:
    """The newest load time among the rows as a literal, NULL without rows."""
    return _load_time(rows.select(F.max("updated_at")).first()[0])


def _cutoff_frame(spark: SparkSession, cutoff: Column) -> DataFrame:
    return spark.range(1).select(cutoff.alias("cutoff"))


def stored_cutoff(spark: SparkSession, store: str) -> Column:
    """The stored load cutoff as a literal (NULL before any row was seen).

    One value is read; as a literal the load-time filter is pushed into the
    Parquet scan, which skips row groups loaded before the cutoff.
    """
    return _load_time(sinks.read_current(spark, store, CUTOFF_TABLE).select(F.max("cutoff")).first()[0])


def loaded_after(rows: DataFrame, cutoff: Column) -> DataFrame:
    """Rows loaded after the cutoff; all rows, those without a load time too, if it is NULL."""
    return rows.where(cutoff.isNull() | (F.col("updated_at") > cutoff))


def loaded_until(rows: DataFrame, upto: Column) -> DataFrame:
    return rows.where(F.col("updated_at").isNull() | (F.col("updated_at") <= upto))


def _merge_sums(stored: DataFrame, delta: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    both = stored.select(*keys, *sums).unionByName(delta.select(*keys, *sums))
    return both.groupBy(*keys).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in sums.items()])


def update_revenue_overview(
    spark: SparkSession, store: str, orders: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Merge orders loaded after the stored cutoff into the stored revenue_overview.

    Order measures are additive per (date, site); sign-ups and the running
    member total are recomputed from the member table, which is read whole.
    """
    cutoff = stored_cutoff(spark, store)
    arrived = loaded_after(orders, cutoff)
    upto = newest_load(arrived)
    fresh = loaded_until(arrived, upto)
    stored = sinks.read_current(spark, store, "revenue_overview")
    ordered = stored.where((F.col("member_orders") + F.col("not_member_orders")) > 0)
    sums = {c: ("decimal(28,2)" if "revenue" in c else "bigint") for c in revenue.MEASURE_COLUMNS}
    merged = _merge_sums(
        ordered.select(*revenue.SITE_DAY, *revenue.MEASURE_COLUMNS),
        revenue.site_day_measures(fresh),
        revenue.SITE_DAY,
        sums,
    )
    result = revenue.overview_from_measures(merged, members_df)
    sinks.write_run(
        spark,
        store,
        {"revenue_overview": result, CUTOFF_TABLE: _cutoff_frame(spark, F.coalesce(upto, cutoff))},
        parallelism=1,
    )
    return sinks.read_current(spark, store, "revenue_overview")


def update_product_sales(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Upsert lines loaded after the stored cutoff into the stored product_sales.

    Sales add up; an order or buyer counts for a (date, channel, product)
    only if no earlier line of that key had it, which is checked against the
    earlier lines of the touched days only.  Stored months without new lines
    are neither read nor written.
    """
    cutoff = stored_cutoff(spark, store)
    arrived = loaded_after(lines, cutoff)
    upto = newest_load(arrived)
    fresh = loaded_until(arrived, upto)
    # One name per calendar month at most.
    months = [r[0] for r in fresh.select(sinks.month_name(F.col("date"))).distinct().collect()]
    earlier = lines.where(F.col("updated_at") <= cutoff)
    delta = metrics.product_sales_increment(fresh, FixedHistory(earlier), 0)
    stored = sinks.read_current(spark, store, "product_sales", months)
    merged = _merge_sums(
        stored,
        delta,
        ["date", "is_online", "product_id"],
        {"sales": "decimal(28,2)", "orders": "bigint", "buyers_count": "bigint"},
    )
    sinks.write_months(
        spark, store, "product_sales", merged, months,
        {CUTOFF_TABLE: _cutoff_frame(spark, F.coalesce(upto, cutoff))},
    )
    return sinks.read_current(spark, store, "product_sales")


def initial_product_sales(spark: SparkSession, store: str, lines: DataFrame) -> None:
    """Store product_sales over all lines, by month, with the newest load time."""
    upto = newest_load(lines)
    metric = baskets.item_sales(loaded_until(lines, upto), "product")
    sinks.write_months(spark, store, "product_sales", metric, others={CUTOFF_TABLE: _cutoff_frame(spark, upto)})


def initial_revenue_overview(
    spark: SparkSession, store: str, orders: DataFrame, members_df: DataFrame
) -> None:
    """Store revenue_overview over all orders with the newest load time."""
    upto = newest_load(orders)
    metric = revenue.revenue_overview(loaded_until(orders, upto), members_df)
    sinks.write_run(
        spark, store, {"revenue_overview": metric, CUTOFF_TABLE: _cutoff_frame(spark, upto)}, parallelism=1)
