"""Hand-worked examples of the revenue, member and product metrics.

All member, order, line and product rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from tables import day, flag, frame, money, parse, rows

from omnimetrics.operators import members, revenue, segments
from omnimetrics.sources.readers import enrich_lines, members_from_info

MEMBER_INFO = """
member_id;is_member;city;region;register_date;gender;birth_date;website_name
1;true;Taipei;North;2024-01-01;F;1990-01-01;web
2;true;Tainan;South;2024-01-01;M;;0
3;true;;;2024-02-05;;2010-06-01;web
4;false;Taipei;North;2024-01-01;F;1980-01-01;web
"""

ORDER_RECORD = """
order_id;date;time;website_name;is_member;member_id;source;city;region;revenue
101;2024-01-01;09:15:00;web;true;1;ads;Taipei;North;100
102;2024-01-01;09:45:00;web;true;1;ads;Tainan;South;50
103;2024-01-01;13:00:00;0;false;;s1;;;30
104;2024-01-31;13:30:00.250000;0;true;1;s1;;;70
105;2024-02-01;20:00:00;web;true;1;search;Taipei;North;40
106;2024-02-01;10:00:00;0;true;2;s2;;;
107;2024-02-01;20:10:00;web;true;3;search;Taipei;North;20
108;2024-02-01;21:00:00;web;false;;ads;Taipei;North;60
"""

PRODUCT_INFO = """
product_id;brand_id;category_id;business_id
1;10;a;1
2;10;a;1
3;20;a;1
4;20;b;1
5;30;b;1
6;30;b;1
7;30;b;1
8;30;b;1
"""

PURCHASE_RECORD = """
order_id;date;website_name;member_id;product_id;sales
201;2024-06-30;web;1;1;500
201;2024-06-30;web;1;1;100
201;2024-06-30;web;1;2;100
201;2024-06-30;web;1;3;149
202;2024-06-30;web;;1;10
202;2024-06-30;web;;2;50
203;2024-04-01;0;2;2;100
203;2024-04-01;0;2;3;100
204;2024-04-02;0;2;4;2
205;2024-01-03;0;2;5;0
206;2023-07-01;0;2;6;80
207;2023-06-30;0;2;7;900
"""


@pytest.fixture(scope="module")
def orders(spark):
    return frame(spark, "order_record", ORDER_RECORD)


@pytest.fixture(scope="module")
def members_df(spark):
    return members_from_info(frame(spark, "member_info", MEMBER_INFO))


@pytest.fixture(scope="module")
def lines(spark):
    return frame(spark, "purchase_record", PURCHASE_RECORD)


@pytest.fixture(scope="module")
def catalog(spark):
    return frame(spark, "product_info", PRODUCT_INFO)


def test_revenue_overview(orders, members_df):
    expected = parse(
        """
date;website_name;member_revenue;member_orders;not_member_revenue;not_member_orders;new_member_count;member_count
2024-01-01;0;0;0;30;1;1;1
2024-01-01;web;150;2;0;0;1;1
2024-01-31;0;70;1;0;0;0;1
2024-02-01;0;0;1;0;0;0;1
2024-02-01;web;60;2;60;1;0;1
2024-02-05;web;0;0;0;0;1;2
""",
        [day, str, money, int, money, int, int, int],
    )
    assert rows(revenue.revenue_overview(orders, members_df)) == expected


def test_region_revenue(orders, members_df):
    expected = parse(
        """
date;is_online;city;region;revenue;orders;type
2024-01-01;true;Taipei;North;100;1;shipping
2024-01-01;true;Tainan;South;50;1;shipping
2024-02-01;true;Taipei;North;60;2;shipping
2024-01-01;true;Taipei;North;150;2;member
2024-01-31;false;Taipei;North;70;1;member
2024-02-01;true;Taipei;North;40;1;member
2024-02-01;false;Tainan;South;0;1;member
""",
        [day, flag, str, str, money, int, str],
    )
    assert rows(revenue.region_revenue(orders, members_df)) == expected


def test_source_store_and_hourly_revenue(orders):
    assert rows(revenue.source_revenue(orders)) == parse(
        """
date;is_online;source;revenue
2024-01-01;true;ads;150
2024-02-01;true;search;60
2024-01-01;false;非會員;30
2024-01-31;false;會員;70
2024-02-01;false;會員;0
""",
        [day, flag, str, money],
    )
    assert rows(revenue.store_revenue(orders)) == parse(
        "date;store_id;revenue\n2024-01-01;s1;30\n2024-01-31;s1;70\n2024-02-01;s2;0",
        [day, str, money],
    )
    assert rows(revenue.hourly_revenue_store(orders)) == parse(
        "date;hour;revenue\n2024-01-01;13;30\n2024-01-31;13;70\n2024-02-01;10;0",
        [day, int, money],
    )
    assert rows(revenue.hourly_revenue(orders)) == parse(
        """
date;website_name;hour;revenue;orders
2024-01-01;web;9;150;2
2024-01-31;0;13;70;1
2024-02-01;0;10;0;1
2024-02-01;web;20;60;2
""",
        [day, str, int, money, int],
    )


def test_member_revenue_info(orders, members_df):
    assert rows(members.member_revenue_info(orders, members_df)) == parse(
        """
date;is_online;member_id;gender;age_group;is_new_member;revenue;orders
2024-01-01;true;1;F;26-35;true;150;2
2024-01-31;false;1;F;26-35;true;70;1
2024-02-01;true;1;F;26-35;false;40;1
2024-02-01;false;2;M;;false;0;1
""",
        [day, flag, int, str, str, flag, money, int],
    )


def test_member_order_interval(orders):
    assert rows(members.member_order_interval(orders)) == parse(
        """
date;website_name;member_id;interval_all;interval
2024-01-01;web;1;;
2024-01-01;web;1;0;0
2024-01-31;0;1;30;
2024-02-01;web;1;1;31
2024-02-01;0;2;;
2024-02-01;web;3;;
""",
        [day, str, int, int, int],
    )


def test_daily_members(orders, members_df):
    assert rows(members.daily_members(orders, members_df)) == parse(
        """
date;website_name;member_count;registered_members;consumed_members
2024-01-01;0;1;[2];[]
2024-01-01;web;1;[1];[1, 1]
2024-01-31;0;1;[];[1]
2024-02-01;0;1;[];[2]
2024-02-01;web;1;[];[1, 3]
2024-02-05;web;2;[3];[]
""",
        [day, str, int, str, str],
    )


def test_product_group(lines, catalog):
    assert rows(segments.product_group(catalog, lines)) == parse(
        """
product_id;group
1;熱銷
2;成長
3;小眾
4;成長
5;成長
6;小眾
7;未購買
8;未購買
""",
        [int, str],
    )
