"""Scans of the source tables.

Every scan goes through :func:`conform`, which checks the declared columns
before anything is computed, casts them to the declared types and keeps any
further columns.  Metrics then select only what they need, so Catalyst prunes
the Parquet read down to those columns and pushes their filters into the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnimetrics.sources import schemas


class MissingColumnError(ValueError):
    """A source table lacks a column that the metrics require."""


class InvalidItemError(ValueError):
    """A product dimension name cannot be used to build a table."""


@dataclass(frozen=True)
class SourceLocation:
    """Where one tenant's source tables live.

    Either ``root`` names a folder holding one Parquet dataset per table
    (``{root}/{table}.parquet``), or ``jdbc_url`` names a database whose
    tables are read as ``{jdbc_schema}.{table}``, or ``catalog_prefix`` names
    a catalog database (``{catalog_prefix}.{table}``).
    """

    root: str | None = None
    jdbc_url: str | None = None
    jdbc_schema: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    catalog_prefix: str | None = None
    # Optional JDBC range partitioning per table: {table: (column, lower, upper, n)}.
    jdbc_partitions: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.root is not None:
            return spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
        if self.jdbc_url is not None:
            name = f"{self.jdbc_schema}.{table}" if self.jdbc_schema else table
            reader = spark.read.format("jdbc").option("url", self.jdbc_url).option("dbtable", name)
            for key, value in self.jdbc_properties.items():
                reader = reader.option(key, value)
            if table in self.jdbc_partitions:
                column, lower, upper, parts = self.jdbc_partitions[table]
                reader = (
                    reader.option("partitionColumn", column)
                    .option("lowerBound", str(lower))
                    .option("upperBound", str(upper))
                    .option("numPartitions", str(parts))
                )
            return reader.load()
        if self.catalog_prefix is not None:
            return spark.table(f"{self.catalog_prefix}.{table}")
        raise ValueError("SourceLocation needs root, jdbc_url or catalog_prefix")


def as_location(source: SourceLocation | str) -> SourceLocation:
    """Accept a plain folder path wherever a location is expected."""
    return source if isinstance(source, SourceLocation) else SourceLocation(root=source)


def _to_declared(column: Column, stored: T.DataType, declared: T.DataType) -> Column:
    if stored == declared:
        return column
    if isinstance(declared, T.DateType):
        if isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
            return F.to_date(column)
        # Text that is not a valid day becomes NULL rather than failing the run.
        return column.try_cast(T.DateType())
    return column.cast(declared)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Cast the declared columns, fail on a missing one, keep the others.

    The check uses only the scan's schema, so it raises before any job runs.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    declared = [
        _to_declared(F.col(f.name), stored[f.name], f.dataType).alias(f.name) for f in schema.fields
    ]
    extra = [F.col(name) for name in df.columns if name not in schema.fieldNames()]
    return df.select(*declared, *extra)


def load_table(spark: SparkSession, source: SourceLocation | str, table: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return conform(as_location(source).read(spark, table), schemas.SCHEMAS[table], table)


def load_orders(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """All order rows, repeated rows kept, values as stored."""
    return load_table(spark, source, "order_record")


def load_members(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Current members only, with ``register_date`` renamed to ``date``."""
    return members_from_info(load_table(spark, source, "member_info"))


def members_from_info(member_info: DataFrame) -> DataFrame:
    """Keep rows flagged as members; NULL or false flags are left out."""
    return member_info.where(F.col("is_member")).select(
        "member_id",
        "city",
        "region",
        F.col("register_date").alias("date"),
        "gender",
        "birth_date",
        "website_name",
    )


def load_catalog(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """The product catalog: one row per product_id."""
    return load_table(spark, source, "product_info")


def enrich_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach brand, category and business to each order line.

    A left join keeps lines whose product is NULL or missing from the catalog.
    The catalog is unique on product_id, so the row count is unchanged.  The
    planner broadcasts the catalog when its measured size allows and otherwise
    sort-merges, with adaptive execution splitting the hot product's partition.
    """
    dims = catalog.select("product_id", "brand_id", "category_id", "business_id")
    return lines.select(
        "order_id", "date", "website_name", "member_id", "product_id", "sales"
    ).join(dims, "product_id", "left").select(
        "order_id",
        "date",
        "website_name",
        "member_id",
        "product_id",
        "sales",
        "brand_id",
        "category_id",
        "business_id",
    )


def load_purchases(spark: SparkSession, source: SourceLocation | str) -> DataFrame:
    """Order lines with each line's brand, category and business."""
    return enrich_lines(
        load_table(spark, source, "purchase_record"), load_catalog(spark, source)
    )


_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_items(items: list[str | None], line_columns: list[str]) -> list[str]:
    """Validate product dimension names and return them distinct, in order.

    A name must be a plain identifier and ``{name}_id`` must be a column of
    the enriched order lines.  Matching is exact: case and spaces matter.
    """
    seen: list[str] = []
    for item in items:
        if item is None:
            raise InvalidItemError("product_item holds a NULL item")
        if not _IDENTIFIER.fullmatch(item):
            raise InvalidItemError(f"product item {item!r} is not a plain identifier")
        if f"{item}_id" not in line_columns:
            raise InvalidItemError(f"product item {item!r} names no column {item}_id")
        if item not in seen:
            seen.append(item)
    return seen


def load_product_items(
    spark: SparkSession, source: SourceLocation | str, line_columns: list[str]
) -> list[str]:
    """Read and validate the product dimensions to report on.

    The table holds a handful of names, one per dimension, so it is collected.
    """
    rows = load_table(spark, source, "product_item").select("item").collect()
    return check_items([r["item"] for r in rows], line_columns)
