"""The days that newly loaded rows change, against both versions of a table."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pyspark.sql import functions as F

from omnimetrics import jobs
from omnimetrics.plans import changes, refresh


def test_nothing_changes_without_newer_rows(spark, small, scratch):
    assert jobs.refresh_changes(spark, small, f"{scratch}/changes", dt.datetime(2100, 1, 1)).isEmpty()


def test_only_changed_days_of_daily_tables_are_made_again(spark, odd, scratch, monkeypatch):
    cutoff, made, dimension_tables = dt.datetime(2024, 12, 20), [], refresh.dimension_tables

    def spied(lines, items):
        made.append(lines)
        return dimension_tables(lines, items[:1])

    monkeypatch.setattr(refresh, "dimension_tables", spied)
    monkeypatch.setattr(refresh, "history_tables", lambda *_: {})
    changes.refresh_changes(spark, odd, f"{scratch}/changes", cutoff)
    rows = spark.read.parquet(f"{odd}/purchase_record.parquet")
    newer = rows.where(F.col("updated_at") > F.lit(cutoff).cast("timestamp_ntz")).select("date").distinct()
    days = {r[0] for r in newer.collect()}
    assert 0 < len(days) < rows.select("date").distinct().count()
    assert {r[0] for r in made[1].select("date").distinct().collect()} == days
