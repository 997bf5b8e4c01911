"""Declared schemas of the five source tables.

Each table lists the columns every metric relies on, with the Spark type the
metrics expect.  Loaders cast stored columns to these types, fail when a
required column is missing, and let any further columns through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_RECORD = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("website_name", T.StringType()),
        T.StructField("is_member", T.BooleanType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("revenue", MONEY),
    ]
)

MEMBER_INFO = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("is_member", T.BooleanType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("register_date", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("website_name", T.StringType()),
    ]
)

PURCHASE_RECORD = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("website_name", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales", MONEY),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("business_id", T.IntegerType()),
    ]
)

PRODUCT_ITEM = T.StructType([T.StructField("item", T.StringType())])

# Columns that arrive with the nightly extract but that no metric requires.
# They pass through the loaders when present.
LOAD_TIME_COLUMN = "updated_at"

SCHEMAS = {
    "order_record": ORDER_RECORD,
    "member_info": MEMBER_INFO,
    "purchase_record": PURCHASE_RECORD,
    "product_info": PRODUCT_INFO,
    "product_item": PRODUCT_ITEM,
}
