"""Physical plans: no Python UDFs, no Cartesian products, filters and columns pushed to scans."""

from __future__ import annotations

import pytest

from omnimetrics import jobs
from omnimetrics.__main__ import metric_names

WHOLE_RUNS = {"refresh_all", "dimension_fanout", "overwrite_roundtrip", "late_order_quarantine",
              "frequent_product_sets", "sorted_order_intervals", "refresh_changes"}
BATCH_METRICS = [name for name in metric_names() if name not in WHOLE_RUNS]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_METRICS)
def test_no_python_or_cartesian_operators(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.store_revenue(spark, small))
    assert "ReadSchema: struct<date:date,website_name:string,source:string,revenue:decimal(18,2)>" in plan
    assert "EqualTo(website_name,0)" in plan


def test_trailing_year_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.trailing_year_sales(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "PushedFilters" in line]
    assert any("GreaterThan(date," in line and "LessThanOrEqual(date," in line for line in scan)
    assert "Subquery" not in plan


@pytest.mark.parametrize("name, most", [
    ("member_order_interval", 3), ("product_concurrent", 4), ("product_sales", 2)])
def test_few_exchanges_and_no_joins(spark, small, name, most):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert plan.count("Exchange hashpartitioning") <= most
    assert "Join" not in plan


def test_monthly_report_holds_no_orders_or_buyers(spark, small):
    """Distinct orders and buyers are found by sorting, not kept in hash tables that grow with the lines."""
    plan = _plan(jobs.monthly_catalog_report(spark, small))
    sums = [line for line in plan.splitlines() if "HashAggregate(keys=[month" in line]
    assert sums and not any("order_id" in line or "member_id" in line for line in sums)
