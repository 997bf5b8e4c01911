"""Heavy keys and the command line.

The orders and lines here are made up for the tests: one member places a
third of all orders and one order holds several hundred distinct products.
"""

from __future__ import annotations

import datetime as dt
import random

from compare import diff
from pyspark.sql import functions as F
from omnimetrics.__main__ import main, metric_names
from omnimetrics.operators import result_sql


def _skewed_tables(spark, folder):
    random.seed(11)
    orders, lines = [], []
    start = dt.date(2024, 1, 1)
    for order_id in range(1, 3001):
        member = 1 if order_id % 3 == 0 else random.randint(2, 400)
        day = start + dt.timedelta(days=random.randint(0, 200))
        site = random.choice(["0", "web", "app", None])
        orders.append((order_id, day, "10:00:00", site, True, member, "s", None, None, 10))
        for _ in range(random.randint(1, 4)):
            lines.append((order_id, day, site, member, random.randint(1, 900), 5))
    big_day = start + dt.timedelta(days=10)
    for product in range(1, 601):
        lines.append((5000, big_day, "web", 1, product, 1))
    spark.createDataFrame(
        orders,
        "order_id long, date date, time string, website_name string, is_member boolean, member_id long, "
        "source string, city string, region string, revenue int",
    ).withColumn("revenue", F.col("revenue").cast("decimal(18,2)")).withColumn(
        "updated_at", F.lit(dt.datetime(2024, 9, 1)).cast("timestamp_ntz")
    ).write.parquet(f"{folder}/order_record.parquet")
    spark.createDataFrame(
        lines, "order_id long, date date, website_name string, member_id long, product_id long, sales int"
    ).withColumn("sales", F.col("sales").cast("decimal(18,2)")).withColumn(
        "updated_at", F.lit(dt.datetime(2024, 9, 1)).cast("timestamp_ntz")
    ).write.parquet(f"{folder}/purchase_record.parquet")


def test_command_line_writes_a_metric(spark, scratch, small):
    assert "store_revenue" in metric_names()
    main(["metric", "store_revenue", "--source", small, "--output", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert diff(written, small, result_sql("store_revenue")) is None
