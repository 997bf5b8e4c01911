"""Edge cases of the shared rules: NULL keys, channels, hours, ages, growth and ranking.

Rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random

import pytest
from pyspark.sql import functions as F
from tables import frame, rows

from omnimetrics.functions import expressions as X
from omnimetrics.operators import members, ranking, revenue, segments
from omnimetrics.sources import readers


def test_channel_flag_only_exact_store_code(spark):
    df = spark.createDataFrame([("0",), ("0 ",), ("web ",), (None,), ("web",)], "website_name string")
    got = [r[0] for r in df.select(X.is_online()).collect()]
    assert got == [False, True, True, True, True]


def test_hour_of_day(spark):
    df = spark.createDataFrame(
        [("13:45:00",), ("09:05:00.123456",), (None,), ("x",), ("2024-01-02 07:30:00",),
         ("2024-01-02T21:30:00",), ("7:05:00",)],
        "time string",
    )
    assert [r[0] for r in df.select(X.hour_of_day()).collect()] == [13, 9, None, None, 7, 21, 7]


@pytest.mark.parametrize(
    "days,age,band",
    [(-183, -1, None), (-182, 0, "<16"), (5657, 15, "<16"), (5658, 16, "16-25"),
     (54932, 150, ">65"), (54933, 151, None)],
)
def test_age_rounding_and_bands(spark, days, age, band):
    birth = dt.date(1950, 1, 1)
    order = birth + dt.timedelta(days=days)
    df = spark.createDataFrame([(order, birth)], "d date, b date")
    got = df.select(X.age_at("d", "b").alias("a")).select("a", X.age_band("a")).first()
    assert tuple(got) == (age, band)


def test_new_member_flag(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31), dt.date(2024, 1, 1)), (dt.date(2024, 2, 1), dt.date(2024, 1, 1)),
         (dt.date(2023, 1, 1), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), None)],
        "d date, r date",
    )
    assert [r[0] for r in df.select(X.is_new_member("d", "r")).collect()] == [True, False, True, False]


@pytest.mark.parametrize(
    "recent,previous,grows",
    [(0, 0, False), (-1, 0, False), (-30, -10, True), (150, 100, True), (149, 100, False),
     (None, 0, True), (2, None, True), (None, None, False)],
)
def test_growth_condition(spark, recent, previous, grows):
    as_money = [None if v is None else decimal.Decimal(v) for v in (recent, previous)]
    df = spark.createDataFrame([tuple(as_money)], "r decimal(28,2), p decimal(28,2)")
    got = df.select(segments.growth_condition(F.col("r"), F.col("p"))).first()[0]
    assert bool(got) == grows


def test_trailing_year_is_a_calendar_year(spark):
    lines = frame(
        spark,
        "purchase_record",
        """
order_id;date;website_name;member_id;product_id;sales
1;2024-02-29;web;1;1;10
2;2023-02-28;web;1;2;10
3;2023-03-01;web;1;3;10
4;2024-03-01;web;1;;10
""",
    )
    assert {r[0] for r in segments.trailing_year_sales(lines).collect()} == {1, 3}


def test_hot_needs_five_products_and_breaks_ties_by_id(spark):
    text = "order_id;date;website_name;member_id;product_id;sales\n" + "\n".join(
        f"{i};2024-01-01;web;1;{p};{s}" for i, (p, s) in enumerate([(9, 50), (8, 50), (7, 10), (6, 5)])
    )
    four = frame(spark, "purchase_record", text)
    assert segments.hot_products(four).count() == 0
    five = four.unionByName(frame(spark, "purchase_record", text.splitlines()[0] + "\n9;2024-01-01;web;1;5;1"))
    assert rows(segments.hot_products(five).select("product_id", "rank")) == [(8, 1)]


def test_distributed_ranking_equals_a_sorted_list(spark):
    random.seed(7)
    data = [(i, random.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(data, "product_id long, sales long").repartition(6)
    ranked, n = ranking.ranked(df, [F.col("sales").desc(), F.col("product_id").asc()])
    brute = sorted(data, key=lambda r: (-r[1], r[0]))
    assert n == 3000
    assert rows(ranked) == sorted([(p, s, i + 1) for i, (p, s) in enumerate(brute)], key=repr)


def _brute_pairs(items):
    out = {}
    for basket, group in itertools.groupby(sorted(items), key=lambda r: r[:3]):
        values = sorted({r[3] for r in group})
        for a, b in itertools.combinations(values, 2):
            key = (*basket, a, b)
            out[key] = out.get(key, 0) + 1
    return sorted(out.items())


def test_interval_copies_and_null_keys(spark):
    orders = frame(
        spark,
        "order_record",
        """
order_id;date;time;website_name;is_member;member_id;source;city;region;revenue
1;2024-01-01;10:00:00;web;true;7;a;;;1
1;2024-01-01;10:00:00;web;true;7;a;;;1
2;2024-01-05;10:00:00;;true;7;a;;;1
3;2024-01-09;10:00:00;web;true;7;a;;;1
4;2024-01-09;10:00:00;web;true;;a;;;1
4;2024-01-09;10:00:00;web;true;;a;;;1
""",
    )
    got = rows(members.member_order_interval(orders).select("member_id", "interval_all", "interval"))
    assert got == sorted(
        [(7, None, None), (7, 0, 0), (7, 4, None), (7, 4, 8), (None, None, None), (None, None, None)],
        key=repr,
    )


def test_results_do_not_depend_on_partitioning(spark, small):
    orders = readers.load_orders(spark, small)
    member_rows = readers.load_members(spark, small)
    one = rows(revenue.revenue_overview(orders.coalesce(1), member_rows))
    many = rows(revenue.revenue_overview(orders.repartition(13), member_rows.repartition(5)))
    assert one == many


def test_daily_laws(spark, small):
    orders = readers.load_orders(spark, small)
    member_rows = readers.load_members(spark, small)
    overview = revenue.revenue_overview(orders, member_rows)
    daily = members.daily_members(orders, member_rows)
    assert rows(overview.select("date", "website_name", "member_count")) == rows(
        daily.select("date", "website_name", "member_count")
    )
    lists = members.daily_member_lists(orders, member_rows).select(
        "date", "website_name", X.list_text("registered_members"), X.list_text("consumed_members")
    )
    assert rows(lists) == rows(daily.drop("member_count"))


def test_unknown_key_and_kind_fail(spark, small):
    orders = readers.load_orders(spark, small)
    with pytest.raises(ValueError):
        revenue.revenue_and_orders(orders, ["date", "no_such_column"])
    from omnimetrics.functions.aggregates import revenue_measures

    with pytest.raises(ValueError):
        revenue_measures(orders, ["date"], kind="median")


def test_rfm_scores_match_brute_force(spark, small):
    orders = readers.load_orders(spark, small)
    scored = {r["member_id"]: r for r in members.member_rfm_segments(orders, 0.0).collect()}
    measures = members.member_rfm_measures(orders)
    cuts = measures.approxQuantile(["recency_days", "orders", "revenue"], members.SCORE_CUTS, 0.0)
    raw = readers.load_orders(spark, small).where("is_member AND member_id IS NOT NULL").collect()
    newest = max(r["date"] for r in raw)
    per_order = {}
    for r in raw:
        per_order[(r["member_id"], r["order_id"])] = (r["date"], r["revenue"] or 0)
    brute = {}
    for (member, _), (day, revenue) in per_order.items():
        last, count, total = brute.get(member, (day, 0, 0))
        brute[member] = (max(last, day), count + 1, total + revenue)
    assert set(brute) == set(scored)
    for member, (last, count, total) in brute.items():
        recency = (newest - last).days
        r = 1 + sum(recency < c for c in cuts[0])
        f = 1 + sum(count > c for c in cuts[1])
        m = 1 + sum(float(total) > c for c in cuts[2])
        row = scored[member]
        assert (row["recency_days"], row["orders"], row["revenue"]) == (recency, count, total)
        assert (row["r_score"], row["f_score"], row["m_score"]) == (r, f, m)
        assert row["rfm"] == f"{r}{f}{m}"


def test_interval_copies_spread_in_chunks_give_same_rows(spark, odd):
    orders = readers.load_orders(spark, odd)
    heavy = orders.where("order_id % 7 = 0")
    many = orders.unionByName(heavy).unionByName(heavy).unionByName(heavy)
    plain = rows(members.member_order_interval(many))
    chunked = rows(members.member_order_interval(many, chunk=2))
    assert plain == chunked
