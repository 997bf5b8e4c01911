"""Shared column expressions and aggregate measures."""

from omnimetrics.functions.aggregates import (
    check_columns,
    order_count,
    revenue_measures,
    revenue_sum,
)
from omnimetrics.functions.expressions import (
    AGE_BANDS,
    OFFLINE_SITE,
    age_at,
    age_band,
    all_not_null,
    hour_of_day,
    is_new_member,
    is_online,
    is_store,
    list_text,
    zero_if_null,
)

__all__ = [
    "AGE_BANDS",
    "OFFLINE_SITE",
    "age_at",
    "age_band",
    "all_not_null",
    "check_columns",
    "hour_of_day",
    "is_new_member",
    "is_online",
    "is_store",
    "list_text",
    "order_count",
    "revenue_measures",
    "revenue_sum",
    "zero_if_null",
]
