"""Caller SQL over the source tables, with named parameters and date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnimetrics.sources import readers
from omnimetrics.sources.readers import SourceLocation

SOURCE_TABLES = ["order_record", "member_info", "purchase_record", "product_info", "product_item"]


def register_sources(spark: SparkSession, source: SourceLocation | str) -> None:
    """Expose the conformed source tables as temporary views under their own names."""
    for table in SOURCE_TABLES:
        readers.load_table(spark, source, table).createOrReplaceTempView(table)


def parse_date_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the named columns into timestamps; unparseable text becomes NULL."""
    out = df
    for name in columns:
        kind = df.schema[name].dataType
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            continue
        if isinstance(kind, T.StringType):
            parsed = F.try_to_timestamp(F.col(name))
        else:
            parsed = F.col(name).cast(T.TimestampType())
        out = out.withColumn(name, parsed)
    return out


def run_query(
    spark: SparkSession,
    source: SourceLocation | str,
    sql: str,
    params: dict | None = None,
    parse_dates: list[str] | None = None,
) -> DataFrame:
    """Run ``sql`` with ``:name`` parameters bound from ``params``.

    Parameters are bound by Spark, never pasted into the text, so values
    cannot change the statement.
    """
    register_sources(spark, source)
    result = spark.sql(sql, args=params or {})
    return parse_date_columns(result, parse_dates or [])


# A daily store check: revenue per site and day, how many orders reach a
# size threshold, and the day as text turned back into a timestamp.
DAILY_SITE_CHECK = """
SELECT CAST(date AS STRING) AS day,
       website_name,
       SUM(revenue) AS revenue,
       COUNT(CASE WHEN revenue >= :large_order THEN 1 END) AS large_orders
FROM order_record
GROUP BY date, website_name
"""
