"""Random small tables against plain-Python versions of the same rules.

The orders and lines are generated for the tests (made up), with NULL
members and sites, repeated rows and ties on dates and sales.
"""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tables import rows

from omnimetrics.operators import members, segments

DAY0 = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

order_rows = st.lists(
    st.tuples(
        st.integers(1, 40),
        st.integers(0, 60),
        st.sampled_from(["0", "web", "app", None]),
        st.sampled_from([1, 2, 3, None]),
        st.integers(1, 3),
    ),
    min_size=1,
    max_size=40,
)


def brute_intervals(table):
    """Previous-row gaps by sorting each member's rows by (date, order_id)."""
    out = []
    by_member, by_site = {}, {}
    for row in table:
        order_id, day, site, member = row
        if member is not None:
            by_member.setdefault(member, []).append(row)
            if site is not None:
                by_site.setdefault((member, site), []).append(row)
    gap_all, gap_site = {}, {}
    for groups, gaps in [(by_member, gap_all), (by_site, gap_site)]:
        for group in groups.values():
            group.sort(key=lambda r: (r[1], r[0]))
            for i, row in enumerate(group):
                gaps.setdefault(row, []).append(None if i == 0 else (row[1] - group[i - 1][1]).days)
    for row in table:
        order_id, day, site, member = row
        a = gap_all[row].pop(0) if member is not None else None
        s = gap_site[row].pop(0) if member is not None and site is not None else None
        out.append((day, site, member, a, s))
    return sorted(out, key=repr)


@SETTINGS
@given(order_rows)
def test_intervals_equal_brute_force(spark, generated):
    table = []
    for order_id, offset, site, member, copies in generated:
        # An order id names one order: later draws of the same id copy the first.
        first = next((r for r in table if r[0] == order_id), None)
        row = first or (order_id, DAY0 + dt.timedelta(days=offset), site, member)
        table.extend([row] * copies)
    df = spark.createDataFrame(
        [(o, d, s, True, m) for o, d, s, m in table],
        "order_id long, date date, website_name string, is_member boolean, member_id long",
    )
    assert rows(members.member_order_interval(df, chunk=2)) == brute_intervals(table)


line_rows = st.lists(
    st.tuples(st.integers(1, 12), st.integers(0, 420), st.sampled_from([None, -5, 0, 1, 2, 3, 7, 50])),
    min_size=0,
    max_size=40,
)


def brute_groups(catalog, lines):
    sold = [(p, d, s) for p, d, s in lines if p is not None]
    if not sold:
        return sorted(((p, "未購買") for p in catalog), key=repr)
    latest = max(d for _, d, _ in sold)
    if (latest.month, latest.day) == (2, 29):
        year_start = dt.date(latest.year - 1, 2, 28)
    else:
        year_start = latest.replace(year=latest.year - 1)
    year = [(p, d, s or 0) for p, d, s in sold if year_start < d <= latest]
    totals, recent, previous = {}, {}, {}
    for p, d, s in year:
        totals[p] = totals.get(p, 0) + s
        if d > latest - dt.timedelta(days=90):
            recent[p] = recent.get(p, 0) + s
        elif d > latest - dt.timedelta(days=180):
            previous[p] = previous.get(p, 0) + s
    ranked = sorted(totals, key=lambda p: (-totals[p], p))
    hot = set(ranked[: len(ranked) // 5])
    labels = []
    for p in catalog:
        if p not in totals:
            labels.append((p, "未購買"))
        elif p in hot:
            labels.append((p, "熱銷"))
        elif (p in recent or p in previous) and _grows(recent.get(p, 1), previous.get(p, 1)):
            labels.append((p, "成長"))
        else:
            labels.append((p, "小眾"))
    return sorted(labels, key=repr)


def _grows(r, p):
    if p > 0:
        return r / p >= 1.5
    if p == 0:
        return r > 0
    return r <= 1.5 * p


@SETTINGS
@given(line_rows)
def test_product_groups_equal_brute_force(spark, generated):
    lines = [(p, DAY0 + dt.timedelta(days=d), s) for p, d, s in generated]
    catalog = list(range(1, 11))
    df = spark.createDataFrame(
        [(1, d, "web", 1, p, None if s is None else decimal.Decimal(s)) for p, d, s in lines],
        "order_id long, date date, website_name string, member_id long, product_id long, sales decimal(18,2)",
    )
    cat = spark.createDataFrame([(p,) for p in catalog], "product_id long")
    assert rows(segments.product_group(cat, df)) == brute_groups(catalog, lines)
