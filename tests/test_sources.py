"""Scans with declared schemas: typed columns, missing-column errors and item checks.

Rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from omnimetrics.operators import revenue
from omnimetrics.sources import readers


def test_missing_column_fails_before_any_job(spark, scratch, small):
    orders = spark.read.parquet(f"{small}/order_record.parquet").drop("revenue")
    with pytest.raises(readers.MissingColumnError, match="revenue"):
        readers.conform(orders, readers.schemas.ORDER_RECORD, "order_record")


def test_dates_are_cut_to_days_and_bad_text_is_null(spark):
    df = spark.createDataFrame([("2024-01-02 10:11:12",), ("2024-13-40",)], "date string")
    typed = df.select(readers._to_declared(F.col("date"), df.schema["date"].dataType,
                                           readers.schemas.ORDER_RECORD["date"].dataType))
    assert [r[0].isoformat() if r[0] else None for r in typed.collect()] == ["2024-01-02", None]


def test_extra_columns_pass_through(spark, small):
    assert "updated_at" in readers.load_orders(spark, small).columns


def test_purchases_keep_lines_missing_from_catalog(spark, odd):
    lines = readers.load_table(spark, odd, "purchase_record")
    assert readers.load_purchases(spark, odd).count() == lines.count()


@pytest.mark.parametrize("bad", [None, "Brand", " brand", "brand;drop", "colour", "1x"])
def test_invalid_items_are_rejected(bad):
    columns = ["product_id", "brand_id", "category_id", "business_id"]
    with pytest.raises(readers.InvalidItemError):
        readers.check_items(["product", bad], columns)


def test_valid_items_are_distinct_in_order():
    columns = ["product_id", "brand_id", "category_id", "business_id"]
    assert readers.check_items(["brand", "product", "brand"], columns) == ["brand", "product"]


def test_catalog_tables_read_like_parquet(spark, small):
    for table in ["order_record", "member_info"]:
        spark.read.parquet(f"{small}/{table}.parquet").createOrReplaceGlobalTempView(table)
    catalog = readers.SourceLocation(catalog_prefix="global_temp")
    from_catalog = revenue.revenue_overview(readers.load_orders(spark, catalog), readers.load_members(spark, catalog))
    from_files = revenue.revenue_overview(readers.load_orders(spark, small), readers.load_members(spark, small))
    assert sorted(map(tuple, from_catalog.collect())) == sorted(map(tuple, from_files.collect()))
