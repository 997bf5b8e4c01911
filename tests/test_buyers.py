"""Recommendations, repurchase probabilities and first-touch values on small and generated tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tables import day, frame, money, rows

from omnimetrics import jobs
from omnimetrics.operators import buyers, recommendations


def test_equal_reasons_name_the_smallest_product(spark):
    """Products 2 and 3 are equally similar to 5; buyer 9 owns both, and 4 is not in the catalog."""
    lines = frame(spark, "purchase_record", """
        order_id;date;website_name;member_id;product_id;sales
        1;2024-01-01;web;1;2;1
        1;2024-01-01;web;1;3;1
        1;2024-01-01;web;1;5;1
        1;2024-01-01;web;1;4;1
        2;2024-01-02;0;2;2;1
        2;2024-01-02;0;2;3;1
        2;2024-01-02;0;2;5;1
        2;2024-01-02;0;2;4;1
        3;2024-01-03;web;9;3;1
        4;2024-01-04;web;9;2;1
    """)
    catalog = spark.createDataFrame([(2,), (3,), (5,)], "product_id bigint")
    found = recommendations.member_recommendations(lines, catalog).collect()
    assert [tuple(r) for r in found] == [(9, 1, 5, pytest.approx(2 / 3), 2)]


def test_long_neighbour_lists_are_read_far_enough(spark, small, monkeypatch):
    """Blocks of any length give the same recommendations."""
    lines, catalog = jobs._lines(spark, small), jobs._catalog(spark, small)
    whole = rows(recommendations.member_recommendations(lines, catalog, k=3))
    monkeypatch.setattr(recommendations, "BLOCK", 2)
    assert rows(recommendations.member_recommendations(lines, catalog, k=3)) == whole


@pytest.mark.parametrize("as_of", [None, dt.date(2024, 3, 31)])
def test_probabilities_beat_the_average(spark, data_root, as_of):
    orders = jobs._orders(spark, f"{data_root}/sf0.01")
    scored = buyers.repurchase_probability(orders, as_of=as_of).toPandas().set_index("member_id").probability
    start = as_of or orders.where("is_member AND member_id IS NOT NULL").agg(
        F.max("date")).first()[0] - dt.timedelta(days=90)
    later = orders.where(F.col("is_member") & (F.col("date") > start) & (
        F.col("date") <= start + dt.timedelta(days=90))).select("member_id").distinct().toPandas().member_id
    came = scored.index.isin(later).astype(float)
    assert scored.between(0, 1).all() and scored.index.is_unique
    assert ((scored - came) ** 2).mean() <= 0.9 * came.var()
    before = buyers.repurchase_probability(orders.where(F.col("date") <= start), as_of=start)
    assert before.toPandas().set_index("member_id").probability.sub(scored).abs().max() < 1e-12


def test_buyers_of_many_products_look_at_few_neighbours(spark):
    """Each of 300 owned products has 300 neighbours, yet the ten best are among the first few."""
    owned = spark.range(300).select(F.lit(1).alias("member_id"), F.col("id").alias("product_id"))
    places = F.explode(F.sequence(F.lit(1), F.lit(300))).alias("place")
    neighbours = spark.range(300).select(F.col("id").alias("product_id"), places).select(
        "*", (1000 + F.col("product_id") + F.col("place")).alias("other"), (1 / F.col("place")).alias("similarity"))
    bounds = recommendations.search_bounds(owned, neighbours, 10)
    assert bounds.agg(F.count("*"), F.max("reach"), F.min("floor")).first()[:] == (300, 1, 1.0)


def test_probabilities_without_history(spark):
    orders = frame(spark, "order_record", """
        order_id;date;is_member;member_id
        1;2024-01-01;true;7
        2;2024-05-01;true;8
    """)
    assert rows(buyers.repurchase_probability(orders)) == [(7, 0.5)]
    assert buyers.repurchase_probability(orders.limit(0)).isEmpty()


def test_first_source_gets_all_later_spend(spark):
    orders = frame(spark, "order_record", """
        order_id;date;website_name;is_member;member_id;source;revenue
        5;2024-01-10;web;true;1;line;100
        4;2024-01-10;0;true;1;S001;10
        6;2024-02-09;web;true;1;line;5
        7;2024-02-10;web;true;1;line;7
        8;2024-01-20;web;true;2;;50
        9;2024-04-20;web;true;3;line;
    """)
    assert rows(buyers.acquisition_source_value(orders)) == [
        (day("2024-01-01"), False, "S001", 1, money("115"), None, None),
        (day("2024-04-01"), True, "line", 1, None, None, None),
    ]
