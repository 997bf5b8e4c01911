"""Data-quality views of the source tables: late loads and order/line reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnimetrics.functions.aggregates import check_columns
from omnimetrics.functions.expressions import zero_if_null


def late_orders(orders: DataFrame, max_days: int = 1) -> DataFrame:
    """Order rows loaded more than ``max_days`` calendar days after their order day.

    This is a filter on each row's own columns: no shuffle, and the source
    rows stay as they are for the metrics.
    """
    check_columns(orders, ["updated_at"])
    lateness = F.datediff(F.to_date("updated_at"), F.col("date"))
    return orders.select(
        "order_id", "date", "website_name", "updated_at", lateness.alias("lateness_days")
    ).where(F.col("lateness_days") > max_days)


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's recorded revenue beside the sum of its line sales.

    Repeated order rows are identical, so one revenue per order is kept by
    aggregation; both sides are reduced to one row per order before the
    full join.
    """
    order_side = orders.groupBy("order_id").agg(F.max("revenue").alias("revenue"))
    line_side = lines.groupBy("order_id").agg(
        F.sum("sales").alias("line_sales"), F.count(F.lit(1)).alias("lines")
    )
    joined = order_side.join(line_side, "order_id", "full")
    line_sales = zero_if_null(F.col("line_sales"))
    return joined.select(
        "order_id",
        "revenue",
        line_sales.alias("line_sales"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        (F.col("revenue") - line_sales).alias("difference"),
    )
