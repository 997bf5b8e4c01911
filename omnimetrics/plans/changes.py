"""Which days of which metric tables a refresh changes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnimetrics.plans import refresh, sinks
from omnimetrics.sources import readers
from omnimetrics.sources.readers import SourceLocation


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """date, rows_removed and rows_added for each day on which two versions of a table differ.

    Equal rows, NULLs included, are matched one to one.  Each version is counted before the
    shuffle, so repeated rows travel once.
    """
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
    surplus = signed.groupBy(*before.columns).agg(F.sum("_sign").alias("_surplus")).where("_surplus <> 0")
    side = lambda sign: F.sum(F.greatest(F.col("_surplus") * sign, F.lit(0))).alias(
        "rows_added" if sign > 0 else "rows_removed")
    return surplus.groupBy("date").agg(side(-1), side(1))


def on_changed_days(rows: DataFrame, loaded: Column) -> DataFrame:
    """The rows of those days that have any row for which ``loaded`` is not true.

    All rows are looked at for their days; these are at most the span of the calendar.
    """
    new = rows.where(~F.coalesce(loaded, F.lit(False)) & F.col("date").isNotNull())
    days = [r["date"] for r in new.select("date").distinct().collect()]
    return rows.where(F.col("date").isin(days) | F.col("date").isNull())


def refresh_changes(
    spark: SparkSession,
    source: SourceLocation | str,
    output: str,
    cutoff: dt.datetime,
    parallelism: int = 4,
) -> DataFrame:
    """Compare every dated table of a refresh from the rows loaded up to ``cutoff`` with one from all rows.

    Members, catalog and product dimensions are the same in both.  So a table made day by day can
    differ only on days with newer rows, and both versions are made for these days alone; tables
    that look back to earlier days are made and compared whole.  The differences of each table
    are written under ``output`` and read back as table_name, date, rows_removed and rows_added.
    """
    orders = readers.load_orders(spark, source)
    lines, catalog = readers.load_table(spark, source, "purchase_record"), readers.load_catalog(spark, source)
    members_df = readers.load_members(spark, source)
    items = readers.load_product_items(spark, source, readers.enrich_lines(lines, catalog).columns)

    earlier = F.col("updated_at") <= F.lit(cutoff).cast("timestamp_ntz")
    day_orders, day_lines = on_changed_days(orders, earlier), on_changed_days(lines, earlier)

    def version(loaded: Column) -> dict[str, DataFrame]:
        return refresh.day_tables(
            day_orders.where(loaded), members_df, readers.enrich_lines(day_lines.where(loaded), catalog), items
        ) | refresh.history_tables(orders.where(loaded), members_df)

    before, after = version(earlier), version(F.lit(True))
    written = sinks.write_run(
        spark, output, {x: changed_days(before[x], after[x]) for x in after}, parallelism=parallelism)
    parts = [spark.read.parquet(w.path).select(F.lit(w.table_name).alias("table_name"), "*") for w in written]
    return reduce(DataFrame.unionByName, parts)
