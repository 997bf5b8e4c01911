"""Replace-on-write tables, the all-or-nothing refresh and the dimension fan-out."""

from __future__ import annotations

import itertools
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from compare import diff
from pyspark.sql import functions as F

from omnimetrics import jobs
from omnimetrics.operators import result_sql
from omnimetrics.plans import refresh, sinks
from omnimetrics.sources import readers


def test_rewrite_replaces_and_failed_write_keeps_previous(spark, scratch):
    first = spark.range(5).withColumn("v", F.lit("first"))
    second = spark.range(3).withColumn("v", F.lit("second"))
    store = f"{scratch}/store"
    sinks.overwrite_table(spark, store, "t", first)
    sinks.overwrite_table(spark, store, "t", second)
    assert sorted(r["v"] for r in sinks.read_current(spark, store, "t").collect()) == ["second"] * 3
    broken = spark.range(4).withColumn("v", F.raise_error(F.lit("write failed on purpose")))
    with pytest.raises(Exception):
        sinks.overwrite_table(spark, store, "t", broken)
    assert sinks.read_current(spark, store, "t").count() == 3


def test_written_table_reports_rows_and_columns(spark, scratch):
    written = sinks.write_observed(spark.range(7).withColumn("x", F.lit(1)), f"{scratch}/t", "t")
    assert (written.row_count, written.column_count) == (7, 2)


def test_refresh_all_writes_every_table_once(spark, scratch, odd):
    report = {r["table_name"]: (r["row_count"], r["column_count"])
              for r in refresh.refresh_all(spark, odd, f"{scratch}/out", tenant="t1").collect()}
    fixed = [8, 7, 4, 3, 3, 5, 8, 5, 5, 2]
    for name, columns in zip(refresh.FIXED_TABLES, fixed):
        assert report[name][1] == columns
    for item in ["product", "brand", "category", "business"]:
        assert report[f"{item}_sales"][1] == 6
        assert report[f"{item}_concurrent"][1] == 5
    assert len(report) == 18
    root = f"{scratch}/out/t1"
    overview = sinks.read_current(spark, root, "revenue_overview")
    assert diff(overview, odd, result_sql("revenue_overview")) is None
    assert report["revenue_overview"][0] == overview.count()
    brand = sinks.read_current(spark, root, "brand_concurrent")
    assert diff(brand, odd, result_sql("brand_concurrent")) is None


def test_refresh_fails_before_writing_on_bad_item(spark, scratch, small):
    source = shutil.copytree(small, f"{scratch}/source")
    for copied in (Path(source), Path(source, "product_item.parquet")):
        copied.chmod(0o755)  # the tables may be read-only, and so are their copies
    Path(source, "product_item.parquet").rename(f"{scratch}/good-items")
    spark.createDataFrame([("product",), ("colour",)], "item string").write.parquet(f"{source}/product_item.parquet")
    with pytest.raises(readers.InvalidItemError):
        refresh.refresh_all(spark, source, f"{scratch}/out", tenant="t1")
    assert not list(Path(scratch).glob("out/**/*.parquet"))


def test_sorted_table_has_unbroken_stretches(spark, scratch, small):
    """Each file holds consecutive positions and its own range of days."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else one file holds it all
    jobs.sorted_order_intervals(spark, small, f"{scratch}/sorted")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    [stored] = Path(scratch).glob("sorted/runs/*/order_intervals")
    parts = []
    for path in stored.glob("*.parquet"):
        columns = pq.read_table(path).to_pydict()
        assert columns["position"] == list(range(columns["position"][0], columns["position"][-1] + 1))
        assert columns["date"] == sorted(columns["date"])
        parts.append((columns["position"][0], columns["position"][-1], columns["date"][0], columns["date"][-1]))
    parts.sort()
    assert len(parts) > 1 and parts[0][0] == 1
    for before, after in itertools.pairwise(parts):
        assert after[0] == before[1] + 1 and before[3] <= after[2]


def test_dimension_fanout_reports_two_tables_per_item(spark, scratch, small):
    report = jobs.dimension_fanout(spark, small, f"{scratch}/dims")
    names = sorted(r["table_name"] for r in report.collect())
    assert names == sorted(f"{i}_{k}" for i in ["product", "brand", "category", "business"]
                           for k in ["sales", "concurrent"])


def test_parameterized_query_binds_values(spark, small):
    from omnimetrics.plans import sql

    out = sql.run_query(
        spark,
        small,
        "SELECT COUNT(*) AS n FROM order_record WHERE revenue >= :low",
        params={"low": 0},
    ).first()["n"]
    expected = readers.load_orders(spark, small).where("revenue >= 0").count()
    assert out == expected
    parsed = jobs.parameterized_query(spark, small)
    assert dict(parsed.dtypes)["day"] == "timestamp"


def test_stopped_run_leaves_previous_run_current(spark, scratch):
    store = f"{scratch}/tenant"
    good = {"a": spark.range(3), "b": spark.range(4)}
    sinks.write_run(spark, store, good)
    broken = {
        "a": spark.range(10),
        "b": spark.range(5).withColumn("x", F.raise_error(F.lit("stopped on purpose"))),
    }
    with pytest.raises(Exception):
        sinks.write_run(spark, store, broken)
    assert sinks.read_current(spark, store, "a").count() == 3
    assert sinks.read_current(spark, store, "b").count() == 4
    sinks.write_run(spark, store, {"a": spark.range(7), "b": spark.range(8)})
    assert sinks.read_current(spark, store, "a").count() == 7


def test_shuffle_partitions_for_sizes():
    from omnimetrics.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(200 * 1024**2) == 1
    assert shuffle_partitions_for(200 * 1024**2 + 1) == 2
    assert shuffle_partitions_for(100 * 1024**4) == 524_288
