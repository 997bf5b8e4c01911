"""Source tables: declared schemas and scans from Parquet, JDBC or a catalog."""

from omnimetrics.sources.readers import (
    InvalidItemError,
    MissingColumnError,
    SourceLocation,
    check_items,
    conform,
    enrich_lines,
    load_catalog,
    load_members,
    load_orders,
    load_product_items,
    load_purchases,
    load_table,
    members_from_info,
)

__all__ = [
    "InvalidItemError",
    "MissingColumnError",
    "SourceLocation",
    "check_items",
    "conform",
    "enrich_lines",
    "load_catalog",
    "load_members",
    "load_orders",
    "load_product_items",
    "load_purchases",
    "load_table",
    "members_from_info",
]
