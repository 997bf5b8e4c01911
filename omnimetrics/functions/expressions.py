"""Column expressions shared by the metrics.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
The business constants below are the defaults the metrics use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Site code of the physical stores; every other site, NULL included, is online.
OFFLINE_SITE = "0"

# Days after registration during which a member counts as new (inclusive).
NEW_MEMBER_DAYS = 30

# Age bands: label and the inclusive range of whole-year ages it covers.
AGE_BANDS = [
    ("<16", 0, 15),
    ("16-25", 16, 25),
    ("26-35", 26, 35),
    ("36-45", 36, 45),
    ("46-55", 46, 55),
    ("56-65", 56, 65),
    (">65", 66, 150),
]

# Labels of store revenue by membership, and of the product groups.
MEMBER_LABEL = "會員"
NON_MEMBER_LABEL = "非會員"
UNSOLD_LABEL = "未購買"
HOT_LABEL = "熱銷"
GROWING_LABEL = "成長"
NICHE_LABEL = "小眾"

SUM_TYPE = T.DecimalType(28, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_online(site: str | Column = "website_name") -> Column:
    """True unless the site is exactly the store code; NULL counts as online."""
    return ~col(site).eqNullSafe(F.lit(OFFLINE_SITE))


def is_store(site: str | Column = "website_name") -> Column:
    """Filter for the store code itself; NULL and other text are not stores.

    Plain equality (NULL for a NULL site, which a filter drops) is pushed into
    Parquet and JDBC scans as an equality filter.
    """
    return col(site) == F.lit(OFFLINE_SITE)


def hour_of_day(time: str | Column = "time") -> Column:
    """Hour of an ``HH:mm:ss[.ffffff]`` time of day: the number before the first colon.

    A time stored as a date-time (``yyyy-MM-dd HH:mm:ss`` or with a ``T``) is
    read from its time part: the digits right before the first colon.  Text
    without them gives NULL instead of failing.
    """
    return F.regexp_extract(col(time), r"(\d+):", 1).try_cast(T.IntegerType())


def age_at(day: str | Column, birth_date: str | Column) -> Column:
    """Whole-year age: days from birth to ``day`` over 365, rounded half away from zero."""
    return F.round(F.datediff(col(day), col(birth_date)) / F.lit(365.0)).cast(T.IntegerType())


def age_band(age: str | Column) -> Column:
    """Label of the band holding ``age``; NULL for NULL, negative or above 150."""
    a = col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = a.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_new_member(day: str | Column, register_date: str | Column) -> Column:
    """At most NEW_MEMBER_DAYS after registration, before it included; false without a date."""
    return F.coalesce(
        F.datediff(col(day), col(register_date)) <= F.lit(NEW_MEMBER_DAYS), F.lit(False)
    )


def list_text(ids: str | Column) -> Column:
    """An id array as text: ``[5, 7, 7]``, or ``[]`` when empty or NULL."""
    return F.concat(
        F.lit("["), F.array_join(F.coalesce(col(ids), F.array()), ", "), F.lit("]")
    )


def zero_if_null(total: Column, data_type: T.DataType = SUM_TYPE) -> Column:
    """A sum over nothing (or over only NULLs) reported as 0."""
    return F.coalesce(total, F.lit(0).cast(data_type))


def all_not_null(columns: list[str]) -> Column:
    """True when none of the grouping keys is NULL; such rows form no group."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond
