"""Streaming and incremental metrics end equal to the batch metrics, across restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from compare import diff
from pyspark.sql import functions as F

from omnimetrics.operators import members, result_sql, revenue
from omnimetrics.plans import incremental
from omnimetrics.sources import readers
from omnimetrics.streaming import increments, metrics
from omnimetrics.streaming import jobs as stream_jobs


def _slices(rows, count):
    """Cut rows into ``count`` load-time slices, oldest first."""
    keyed = rows.withColumn("_t", F.unix_micros(F.col("updated_at").cast("timestamp")))
    cuts = keyed.approxQuantile("_t", [i / count for i in range(1, count)], 0.0)
    bounds = [None, *cuts, None]
    for low, high in zip(bounds[:-1], bounds[1:]):
        part = keyed
        if low is not None:
            part = part.where(F.col("_t") > low)
        if high is not None:
            part = part.where(F.col("_t") <= high)
        yield part.drop("_t")


def test_stream_survives_restart_without_loss_or_repeats(spark, scratch, odd):
    feed, state = f"{scratch}/feed", f"{scratch}/state"
    slices = list(_slices(readers.load_orders(spark, odd), 4))
    for part in slices[:2]:
        part.coalesce(1).write.mode("append").parquet(feed)
    stream_jobs.stream_member_order_interval(spark, feed, state)
    for part in slices[2:]:
        part.coalesce(1).write.mode("append").parquet(feed)
    final = stream_jobs.stream_member_order_interval(spark, feed, state)
    assert diff(final, odd, result_sql("member_order_interval")) is None


def test_stream_revenue_overview_matches_batch(spark, scratch, odd):
    feed = f"{scratch}/orders"
    for part in _slices(readers.load_orders(spark, odd), 3):
        part.coalesce(1).write.mode("append").parquet(feed)
    result = stream_jobs.stream_revenue_overview(spark, feed, odd, f"{scratch}/overview")
    assert diff(result, odd, result_sql("revenue_overview")) is None


def test_incremental_runs_match_full_recomputation(spark, scratch, odd):
    orders = readers.load_orders(spark, odd)
    members_df = readers.load_members(spark, odd)
    cutoff = orders.select(F.percentile_approx("updated_at", 0.7, 1000)).scalar()
    store = f"{scratch}/overview"
    incremental.initial_revenue_overview(spark, store, orders.where(F.col("updated_at") <= cutoff), members_df)
    merged = incremental.update_revenue_overview(spark, store, orders, members_df)
    assert diff(merged, odd, result_sql("revenue_overview")) is None
    again = incremental.update_revenue_overview(spark, store, orders, members_df)
    assert diff(again, odd, result_sql("revenue_overview")) is None

    lines = readers.load_table(spark, odd, "purchase_record")
    line_cutoff = lines.select(F.percentile_approx("updated_at", 0.6, 1000)).scalar()
    sales_store = f"{scratch}/sales"
    incremental.initial_product_sales(spark, sales_store, lines.where(F.col("updated_at") <= line_cutoff))
    sales = incremental.update_product_sales(spark, sales_store, lines)
    assert diff(sales, odd, result_sql("product_sales")) is None


def test_incremental_sales_leave_other_months_alone(spark, scratch, small):
    lines = readers.load_table(spark, small, "purchase_record")
    day = lines.select(F.max("date")).first()[0]
    late = lines.where(F.col("date") == day).withColumn("updated_at", F.lit("2100-01-01").cast("timestamp_ntz"))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch).glob("runs/*/product_sales/**/*.parquet")}
    incremental.initial_product_sales(spark, scratch, lines.where(F.col("date") != day))
    before = files()
    sales = incremental.update_product_sales(spark, scratch, lines.where(F.col("date") != day).unionByName(late))
    assert diff(sales, small, result_sql("product_sales")) is None
    after = files()
    assert before.items() <= after.items()
    assert {p.parent.name for p in after.keys() - before.keys()} == {f"_month={day:%Y-%m}"}
    assert len(before) == len({p.parent for p in before})
    again = incremental.update_product_sales(spark, scratch, lines)
    assert files() == after and again.count() == sales.count()


def test_totals_survive_restart(spark, scratch, odd):
    feed, state = f"{scratch}/stores", f"{scratch}/store_state"
    slices = list(_slices(readers.load_orders(spark, odd), 4))
    for part in slices[:3]:
        part.coalesce(1).write.mode("append").parquet(feed)
    stream_jobs.stream_store_revenue(spark, feed, state)
    slices[3].coalesce(1).write.mode("append").parquet(feed)
    final = stream_jobs.stream_store_revenue(spark, feed, state)
    assert diff(final, odd, result_sql("store_revenue")) is None


def test_rows_with_far_off_dates_are_not_lost(spark, scratch, odd):
    """One order dated years ahead and one over a year old leave all other rows in the totals."""
    orders = readers.load_orders(spark, odd).where(F.col("date").isNotNull())
    one = orders.where("website_name = '0' AND source IS NOT NULL AND revenue IS NOT NULL").limit(1)
    first, second, third = _slices(orders, 3)
    parts = [
        first.unionByName(one.withColumn("date", F.lit("2035-01-01").cast("date"))),
        second,
        third.unionByName(one.withColumn("date", F.lit("2020-01-01").cast("date"))),
    ]
    feed = f"{scratch}/far_off"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(feed)
    arrived = spark.read.parquet(feed)
    streamed = {
        "store": stream_jobs.stream_store_revenue(spark, feed, f"{scratch}/far_store"),
        "hourly": stream_jobs.stream_hourly_revenue(spark, feed, f"{scratch}/far_hourly"),
        "overview": stream_jobs.stream_revenue_overview(spark, feed, odd, f"{scratch}/far_overview"),
        "members": stream_jobs.stream_member_revenue_info(spark, feed, odd, f"{scratch}/far_members"),
    }
    batch = {
        "store": revenue.store_revenue(arrived),
        "hourly": revenue.hourly_revenue(arrived),
        "overview": revenue.revenue_overview(arrived, readers.load_members(spark, odd)),
        "members": members.member_revenue_info(arrived, readers.load_members(spark, odd)),
    }
    for name, result in streamed.items():
        wanted = batch[name].select(result.columns)
        assert sorted(map(str, result.collect())) == sorted(map(str, wanted.collect())), name


def test_late_lines_add_only_new_pairs(spark):
    """A late line pairs up with the earlier products of its order; no earlier pairs are made to compare with."""
    day = dt.date(2024, 5, 1)
    lines = lambda *rows: spark.createDataFrame(
        [(order, day, "web", product) for order, product in rows],
        "order_id long, date date, website_name string, product_id long")
    earlier = lines((1, 10), (1, 11), (2, 10), (2, 11), (3, 12))
    added = metrics.product_concurrent_increment(
        lines((1, 12), (1, 10), (3, 11), (3, None)), increments.FixedHistory(earlier), 1)
    found = {(r["product_1"], r["product_2"]): r["orders"] for r in added.collect()}
    assert found == {(10, 12): 1, (11, 12): 2}
    assert "Join" not in added._jdf.queryExecution().executedPlan().toString()
