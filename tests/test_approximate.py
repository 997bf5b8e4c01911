"""Estimates stay within their stated error of the exact metrics."""

from __future__ import annotations

import itertools
import math

import pytest
from compare import duck_rows
from pyspark.sql import functions as F

from omnimetrics import jobs
from omnimetrics.operators import approximate


def test_distinct_estimates_within_five_percent(spark, odd):
    est = jobs.approx_product_buyers(spark, odd)
    exact = jobs.product_sales(spark, odd)
    joined = est.join(exact, ["date", "is_online", "product_id"], "full")
    assert joined.count() == exact.count()
    off = joined.where(
        (F.abs(F.col("orders_estimate") - F.col("orders")) > 0.05 * F.col("orders"))
        | (F.abs(F.col("buyers_estimate") - F.col("buyers_count")) > 0.05 * F.col("buyers_count"))
        | ((F.col("buyers_count") == 0) != (F.col("buyers_estimate") == 0))
    )
    assert off.count() == 0


def test_interval_quantiles_are_close_in_rank(spark, odd):
    intervals = jobs.member_order_interval(spark, odd)
    got = {r["website_name"]: r for r in jobs.approx_interval_quantiles(spark, odd).collect()}
    values = {}
    for r in intervals.where("website_name IS NOT NULL AND interval IS NOT NULL").collect():
        values.setdefault(r["website_name"], []).append(r["interval"])
    assert set(got) == set(values)
    for site, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[site]["intervals"] == n
        slack = math.ceil(0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            window = vs[max(0, target - 1 - slack): target + slack]
            assert got[site][name] in window


def test_top_pairs_are_the_most_frequent(spark, odd):
    top = jobs.approx_top_pairs(spark, odd).collect()
    exact = jobs.pair_association(spark, odd)
    k = len(top)
    assert k <= 1000
    threshold = sorted((r["pair_orders"] for r in exact.collect()), reverse=True)
    c = threshold[999] if len(threshold) >= 1000 else 0
    assert all(r["orders_estimate"] >= c for r in top)
    assert sum(1 for v in threshold if v > c) <= k


def test_approx_hot_products_equals_exact_set(spark, odd):
    exact = {r["product_id"] for r in jobs.hot_products(spark, odd).collect()}
    assert {r["product_id"] for r in jobs.approx_hot_products(spark, odd).collect()} == exact


@pytest.mark.parametrize("distinct, accuracy", [(1, 10_000), (40, 10_000), (10**9, 10_000), (10**9, 2000), (1, 2000)])
def test_approx_hot_products_are_off_by_one_percent_at_most(spark, distinct, accuracy):
    """Equal sales of all products, many ties, and next to none, with coarse summaries."""
    lines = spark.range(20_003).select(
        F.col("id").alias("product_id"), F.lit("2024-01-01").cast("date").alias("date"),
        (F.xxhash64("id") % distinct).cast("decimal(18,2)").alias("sales"))
    order = sorted(((-r["sales"], r["product_id"]) for r in lines.collect()))
    place = {p: i + 1 for i, (_, p) in enumerate(order)}
    found = {place[r["product_id"]] for r in approximate.approx_hot_products(lines, accuracy).collect()}
    assert max(found) <= math.ceil(1.01 * 4000)
    assert found >= set(range(1, math.floor(0.99 * 4000) + 1))


def test_top_pairs_equal_exact_top_k_even_with_few_seeds(spark, odd):
    lines = spark.read.parquet(f"{odd}/purchase_record.parquet")
    exact = (
        jobs.pair_association(spark, odd)
        .orderBy(F.desc("pair_orders"), "product_1", "product_2")
        .limit(300)
        .select("product_1", "product_2", "pair_orders")
    )
    want = sorted(tuple(r) for r in exact.collect())
    for seeds in [30, 200]:
        got = sorted(tuple(r) for r in approximate.approx_top_pairs(lines, 300, seeds, prune_above=0).collect())
        assert got == want


def test_daily_active_members_are_close(spark, small):
    found = {(r[0], r[1]): r[2] for r in jobs.approx_daily_active_members(spark, small).collect()}
    _, exact = duck_rows(small, """
        SELECT date, website_name, COUNT(DISTINCT member_id) FROM order_record
        WHERE is_member AND member_id IS NOT NULL AND website_name IS NOT NULL GROUP BY ALL""")
    assert found.keys() == {(d, s) for d, s, _ in exact}
    assert all(abs(found[d, s] - n) <= max(1, 0.05 * n) for d, s, n in exact)
