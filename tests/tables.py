"""Build small source tables from semicolon-separated text.

The rows used with it in the tests are made up for the tests; an empty
field stands for NULL.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from omnimetrics.sources import schemas


def _value(text: str, kind: T.DataType):
    if text == "":
        return None
    if isinstance(kind, T.BooleanType):
        return text == "true"
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(kind, T.DecimalType):
        return decimal.Decimal(text)
    if isinstance(kind, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return dt.datetime.fromisoformat(text)
    return text


def frame(spark: SparkSession, table: str, text: str, extra: T.StructType | None = None) -> DataFrame:
    """A DataFrame of ``table``'s declared schema from a header line and rows."""
    lines = [ln for ln in text.strip().splitlines() if ln.strip()]
    header = lines[0].split(";")
    declared = {f.name: f for f in schemas.SCHEMAS[table].fields}
    for f in (extra or T.StructType()).fields:
        declared[f.name] = f
    schema = T.StructType([T.StructField(n, declared[n].dataType) for n in header])
    rows = []
    for ln in lines[1:]:
        cells = ln.split(";")
        rows.append(tuple(_value(c, schema[i].dataType) for i, c in enumerate(cells)))
    return spark.createDataFrame(rows, schema)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def parse(text: str, types: list) -> list[tuple]:
    """Expected rows from text, converting each field with ``types``."""
    out = []
    for ln in [x for x in text.strip().splitlines() if x.strip()][1:]:
        cells = ln.split(";")
        out.append(tuple(None if c == "" else t(c) for c, t in zip(cells, types)))
    return sorted(out, key=repr)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> decimal.Decimal:
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"))


def flag(text: str) -> bool:
    return text == "true"
