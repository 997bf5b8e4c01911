"""Every metric with a SQL statement of its result equals that statement in DuckDB.

Run over the smallest scale and over the folder of irregular rows (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest
from compare import diff

from omnimetrics import jobs
from omnimetrics.operators import result_sql, sql_names

METRICS = [name for name in sql_names() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", METRICS)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    problem = diff(getattr(jobs, name)(spark, source), source, result_sql(name))
    assert problem is None, problem


def test_overwrite_roundtrip_matches_overview(spark, odd):
    problem = diff(jobs.overwrite_roundtrip(spark, odd), odd, result_sql("revenue_overview"))
    assert problem is None, problem
