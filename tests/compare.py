"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_record", "member_info", "purchase_record", "product_info", "product_item"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = f"{folder}/{table}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets; else a short report."""
    names, expected = duck_rows(folder, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} sql {names}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
