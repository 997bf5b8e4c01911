"""What the revenue and sales tables leave out of their source rows.

A row counts in a table only if all its grouping values are known, so the tables' totals differ. Each
source table is read once: its rows are summed per member or product, which is what the remaining
conditions depend on, and only then joined to the members or the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import all_not_null, hour_of_day, is_online, is_store


def _sums(tables: dict[str, tuple[Column, Column]], value: str) -> list[Column]:
    """Rows and amount in each table's scope, and in that part of it which the table counts."""
    out = []
    for name, (scope, counted) in tables.items():
        for part, cond in (("all", scope), ("in", scope & counted)):
            out += [F.count(F.when(cond, 1)).alias(f"{name}_{part}_rows"),
                    F.sum(F.when(cond, F.col(value))).alias(f"{name}_{part}_amount")]
    return out


def _report(totals: DataFrame, counted: dict[str, Column]) -> DataFrame:
    """One row per table from the sums per member or product; counted says which of these count."""
    def total(column: str, cond: Column | None = None) -> Column:
        value = F.col(column) if cond is None else F.when(cond, F.col(column))
        return F.coalesce(F.sum(value), F.lit(0))

    money = lambda x: x.cast("decimal(28,2)")
    rows = []
    for name, cond in counted.items():
        n, amount = total(f"{name}_all_rows"), total(f"{name}_all_amount")
        rows.append(F.struct(
            F.lit(name).alias("table_name"),
            n.cast("bigint").alias("source_rows"),
            money(amount).alias("amount"),
            (n - total(f"{name}_in_rows", cond)).cast("bigint").alias("rows_left_out"),
            money(amount - total(f"{name}_in_amount", cond)).alias("amount_left_out"),
        ))
    return totals.agg(F.array(*rows).alias("tables")).select(F.inline("tables"))


def metric_coverage(
    orders: DataFrame, members: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per revenue and sales table: the rows and money it should cover, and how much it leaves out.

    amount less amount_left_out is the table's own total.  Repeated rows count each time.
    """
    known = lambda *names: all_not_null(list(names))
    member = F.coalesce("is_member", F.lit(False))
    store = F.coalesce(is_store(), F.lit(False))
    tables = {
        "revenue_overview": (F.lit(True), known("website_name", "is_member")),
        "hourly_revenue": (member, known("website_name") & hour_of_day().isNotNull()),
        "member_revenue_info": (member, known("member_id")),
        "region_revenue_shipping": (member, known("city", "region")),
        "region_revenue_member": (member, known("member_id")),
        "store_revenue": (store, known("source")),
        "hourly_revenue_store": (store, hour_of_day().isNotNull()),
        "source_revenue": (store | member, F.when(is_online(), F.col("source").isNotNull()).otherwise(
            F.col("is_member").isNotNull())),
    }
    profile = members.select(
        "member_id", F.col("gender").isNotNull().alias("profiled"), known("city", "region").alias("located"))
    per_member = orders.groupBy("member_id").agg(*_sums(tables, "revenue")).join(profile, "member_id", "left")
    by_member = {"member_revenue_info": F.col("profiled"), "region_revenue_member": F.col("located")}
    of_orders = _report(per_member, {x: by_member.get(x, F.lit(True)) for x in tables})

    dimensions = ("product", "brand", "category", "business")
    per_product = lines.groupBy("product_id").agg(
        *_sums({f"{x}_sales": (F.lit(True), F.lit(True)) for x in dimensions}, "sales")).join(
        catalog.select("product_id", "brand_id", "category_id", "business_id"), "product_id", "left")
    of_lines = _report(per_product, {f"{x}_sales": F.col(f"{x}_id").isNotNull() for x in dimensions})
    return of_orders.unionByName(of_lines)

