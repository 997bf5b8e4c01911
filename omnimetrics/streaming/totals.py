"""Additive revenue metrics kept current while orders keep arriving.

Each micro-batch writes the totals of its own rows under its batch id (a
replayed batch rewrites the same folder), and a metric is the sum of these
totals per key.  Nothing depends on how late or how wrongly dated a row is:
no watermark exists that could drop it, and no state is kept in memory.
Every few batches the totals are folded into a snapshot (see
:mod:`omnimetrics.streaming.increments`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from omnimetrics.operators import members, revenue
from omnimetrics.plans import sinks
from omnimetrics.streaming.increments import BATCH, StreamState, compact, read_increments, summed
from omnimetrics.streaming.metrics import COUNT, MONEY_SUM, sum_fold


@dataclass(frozen=True)
class Totals:
    """A metric whose value over all rows is the sum of its values over parts of them."""

    measure: Callable[[DataFrame], DataFrame]
    keys: list[str]
    sums: dict[str, str]


OVERVIEW = Totals(
    revenue.site_day_measures,
    ["date", "website_name"],
    {
        "member_revenue": MONEY_SUM,
        "member_orders": COUNT,
        "not_member_revenue": MONEY_SUM,
        "not_member_orders": COUNT,
    },
)
STORE = Totals(revenue.store_revenue, ["date", "store_id"], {"revenue": MONEY_SUM})
HOURLY = Totals(
    revenue.hourly_revenue,
    ["date", "website_name", "hour"],
    {"revenue": MONEY_SUM, "orders": COUNT},
)
MEMBER_DAY = Totals(
    members.member_day_revenue,
    ["date", "is_online", "member_id"],
    {"revenue": MONEY_SUM, "orders": COUNT},
)


def start_totals(
    orders: DataFrame,
    state: StreamState,
    totals: Totals,
    processing_time: str | None = None,
    compact_every: int = 0,
) -> StreamingQuery:
    """Write the totals of each micro-batch of ``orders``; returns the running query."""
    spark = orders.sparkSession
    sinks.ensure_store(spark, state.snapshot)
    fold = sum_fold(totals.keys, totals.sums)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals.measure(batch).write.mode("overwrite").parquet(f"{state.increments}/{BATCH}={batch_id}")
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact(spark, state, fold, batch_id)

    writer = orders.writeStream.foreachBatch(process).option("checkpointLocation", state.checkpoint)
    if processing_time is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time).start()


def current(spark: SparkSession, state: StreamState, totals: Totals) -> DataFrame:
    """The metric over all rows that have arrived."""
    return summed(read_increments(spark, state), totals.keys, totals.sums)
