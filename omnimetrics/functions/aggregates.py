"""The shared revenue measures.

Revenue sums skip NULL and report 0 when nothing is summed; the order count
counts rows with an order id (repeats included, not a distinct count).  Rows
with a NULL grouping key form no group.  Spark aggregates partially on the map
side, so only one row per key and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import all_not_null, zero_if_null

MEASURE_KINDS = ("all", "revenue")


def revenue_sum(cond: Column | None = None, value: str = "revenue") -> Column:
    v = F.col(value) if cond is None else F.when(cond, F.col(value))
    return zero_if_null(F.sum(v))


def order_count(cond: Column | None = None, order_id: str = "order_id") -> Column:
    v = F.col(order_id) if cond is None else F.when(cond, F.col(order_id))
    return F.count(v)


def check_columns(df: DataFrame, columns: list[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s): {', '.join(unknown)}")


def revenue_measures(df: DataFrame, keys: list[str], kind: str = "all") -> DataFrame:
    """Revenue, and with ``kind='all'`` the order count, per combination of ``keys``."""
    if kind not in MEASURE_KINDS:
        raise ValueError(f"kind must be one of {MEASURE_KINDS}, not {kind!r}")
    check_columns(df, keys)
    measures = [revenue_sum().alias("revenue")]
    if kind == "all":
        measures.append(order_count().alias("orders"))
    return df.where(all_not_null(keys)).groupBy(*keys).agg(*measures)
