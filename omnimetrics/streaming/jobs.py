"""Run a continuously maintained metric over a folder where source files arrive.

``feed`` is a folder that receives Parquet files of one source table in load
order; ``state`` is a folder that keeps the metric's landed rows, increments
and streaming checkpoint between runs.  With ``available_now`` a run
processes everything that has arrived and stops; a later run continues where
the checkpoint left off.  Each function returns the metric as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnimetrics.operators import members, revenue
from omnimetrics.sources import readers
from omnimetrics.sources.readers import SourceLocation
from omnimetrics.streaming import metrics, totals
from omnimetrics.streaming.increments import StreamState, read_feed, start


# Fold the increments into a snapshot every this many micro-batches.
COMPACT_EVERY = 4


def _run(
    spark: SparkSession,
    feed: str,
    table: str,
    state: StreamState,
    name: str,
    max_files_per_trigger: int,
) -> None:
    query = start(
        read_feed(spark, feed, table, max_files_per_trigger),
        state,
        metrics.INCREMENTS[name],
        fold=metrics.FOLDS[name],
        compact_every=COMPACT_EVERY,
        side_logs=metrics.SIDE_LOGS.get(name),
        side_log_folds=metrics.SIDE_LOG_FOLDS.get(name),
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed") from query.exception()


def _run_totals(orders: DataFrame, state: StreamState, metric: totals.Totals) -> DataFrame:
    totals.start_totals(orders, state, metric, compact_every=COMPACT_EVERY).awaitTermination()
    return totals.current(orders.sparkSession, state, metric)


def stream_revenue_overview(
    spark: SparkSession,
    feed: str,
    members_source: SourceLocation | str,
    state: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Daily site revenue overview over all order rows arrived so far."""
    folders = StreamState(state)
    orders = read_feed(spark, feed, "order_record", max_files_per_trigger)
    measured = _run_totals(orders, folders, totals.OVERVIEW)
    return revenue.overview_from_measures(measured, readers.load_members(spark, members_source))


def stream_store_revenue(
    spark: SparkSession, feed: str, state: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Daily revenue per store over all order rows arrived so far."""
    folders = StreamState(state)
    orders = read_feed(spark, feed, "order_record", max_files_per_trigger)
    return _run_totals(orders, folders, totals.STORE)


def stream_hourly_revenue(
    spark: SparkSession, feed: str, state: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Member revenue and orders per day, site and hour so far."""
    folders = StreamState(state)
    orders = read_feed(spark, feed, "order_record", max_files_per_trigger)
    return _run_totals(orders, folders, totals.HOURLY)


def stream_member_revenue_info(
    spark: SparkSession,
    feed: str,
    members_source: SourceLocation | str,
    state: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Daily spend per member and channel with the member's profile, over all orders so far.

    Only the spend is kept; profiles are joined when the metric is read, so they are always current.
    """
    orders = read_feed(spark, feed, "order_record", max_files_per_trigger)
    spent = _run_totals(orders, StreamState(state), totals.MEMBER_DAY)
    return members.profiled_revenue(spent, readers.load_members(spark, members_source))


def stream_product_sales(
    spark: SparkSession, feed: str, state: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Daily product sales with exact distinct orders and buyers over all lines arrived so far."""
    folders = StreamState(state)
    _run(spark, feed, "purchase_record", folders, "product_sales", max_files_per_trigger)
    return metrics.product_sales_result(spark, folders)


def stream_product_concurrent(
    spark: SparkSession, feed: str, state: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Daily bought-together product pairs over all lines arrived so far."""
    folders = StreamState(state)
    _run(spark, feed, "purchase_record", folders, "product_concurrent", max_files_per_trigger)
    return metrics.product_concurrent_result(spark, folders)


def stream_member_order_interval(
    spark: SparkSession, feed: str, state: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Repurchase intervals of every member order arrived so far, in their final values."""
    folders = StreamState(state)
    _run(spark, feed, "order_record", folders, "member_order_interval", max_files_per_trigger)
    return metrics.member_order_interval_result(spark, folders)
