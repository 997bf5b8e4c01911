"""Relations that must hold between metrics computed from the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from omnimetrics import jobs
from omnimetrics.operators import members, revenue, segments
from omnimetrics.sources import readers


@pytest.fixture(scope="module")
def orders(spark, small):
    return readers.load_orders(spark, small)


@pytest.fixture(scope="module")
def lines(spark, small):
    return readers.load_table(spark, small, "purchase_record")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_days_add_up_across_stores_and_hours(orders):
    clean = orders.where(F.col("time").isNotNull() & F.col("source").isNotNull())
    by_store = revenue.store_revenue(clean).groupBy("date").agg(F.sum("revenue").alias("r"))
    by_hour = revenue.hourly_revenue_store(clean).groupBy("date").agg(F.sum("revenue").alias("r"))
    by_store_hour = revenue.store_hourly_revenue(clean).groupBy("date").agg(F.sum("revenue").alias("r"))
    assert _rows(by_store) == _rows(by_hour) == _rows(by_store_hour)


def test_member_revenue_matches_hourly_member_revenue(orders, spark, small):
    clean = orders.where(F.col("time").isNotNull())
    members_df = readers.load_members(spark, small)
    overview = revenue.revenue_overview(clean, members_df).where(F.col("member_orders") > 0)
    hourly = revenue.hourly_revenue(clean).groupBy("date", "website_name").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("member_revenue"),
        F.sum("orders").alias("member_orders"),
    )
    assert _rows(overview.select("date", "website_name", "member_revenue", "member_orders")) == _rows(hourly)


def test_new_and_existing_orders_add_up_to_hourly_orders(orders, spark, small):
    clean = orders.where(F.col("time").isNotNull())
    split = members.new_member_revenue(clean, readers.load_members(spark, small)).select(
        "date", "website_name", (F.col("new_orders") + F.col("existing_orders")).alias("orders")
    )
    hourly = revenue.hourly_revenue(clean).groupBy("date", "website_name").agg(F.sum("orders").alias("orders"))
    assert _rows(split) == _rows(hourly)


def test_demographic_totals_equal_member_totals(spark, small):
    info = jobs.member_revenue_info(spark, small)
    demo = jobs.demographic_revenue(spark, small)
    key = ["date", "is_online"]
    a = info.groupBy(*key).agg(F.sum("revenue").cast("decimal(38,2)"), F.sum("orders"))
    b = demo.groupBy(*key).agg(F.sum("revenue").cast("decimal(38,2)"), F.sum("orders"))
    assert _rows(a) == _rows(b)


def test_histogram_and_channel_overlap_laws(spark, small, orders):
    intervals = members.member_order_interval(orders)
    hist = members.repurchase_interval_histogram(intervals).groupBy("website_name").agg(F.sum("orders"))
    direct = intervals.where(F.col("website_name").isNotNull() & F.col("interval").isNotNull()).groupBy(
        "website_name"
    ).count()
    assert _rows(hist) == _rows(direct)
    overlap = members.channel_overlap_members(orders).select(
        "month", (F.col("online_only") + F.col("offline_only") + F.col("both")).alias("n")
    )
    active = (
        orders.where(F.col("is_member") & F.col("member_id").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("member_id").alias("n"))
    )
    assert _rows(overlap) == _rows(active)


def test_product_group_as_of_after_last_day_equals_product_group(spark, small):
    catalog = readers.load_catalog(spark, small)
    lines = readers.load_table(spark, small, "purchase_record")
    late = segments.product_group(catalog, lines, as_of=dt.date(2030, 1, 1))
    assert _rows(late) == _rows(segments.product_group(catalog, lines))
