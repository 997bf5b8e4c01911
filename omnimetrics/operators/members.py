"""Member metrics: spend profile, repurchase intervals, daily lists and cohorts.

Where a metric joins orders to members it first totals the orders per
member and day, so the join input shrinks from orders to member-days and a
heavy buyer cannot dominate one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnimetrics.functions.aggregates import order_count, revenue_sum
from omnimetrics.functions.expressions import (
    age_at,
    age_band,
    all_not_null,
    is_new_member,
    is_online,
    list_text,
    zero_if_null,
)
from omnimetrics.operators.revenue import SITE_DAY, revenue_overview


def member_orders(orders: DataFrame) -> DataFrame:
    """Orders placed by members (``is_member`` true)."""
    return orders.where(F.col("is_member"))


def _member_profile(members: DataFrame) -> DataFrame:
    return members.select(
        "member_id",
        "gender",
        F.col("date").alias("register_date"),
        "birth_date",
    )


def member_day_revenue(orders: DataFrame) -> DataFrame:
    """Member revenue and orders per (date, channel, member)."""
    return (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .groupBy("date", is_online().alias("is_online"), "member_id")
        .agg(revenue_sum().alias("revenue"), order_count().alias("orders"))
    )


def profiled_revenue(per_member_day: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`member_day_revenue` with each member's profile on that day; none without a gender."""
    profiled = per_member_day.join(_member_profile(members), "member_id", "left")
    return profiled.where(F.col("gender").isNotNull()).select(
        "date",
        "is_online",
        "member_id",
        "gender",
        age_band(age_at("date", "birth_date")).alias("age_group"),
        is_new_member("date", "register_date").alias("is_new_member"),
        "revenue",
        "orders",
    )


def member_revenue_info(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Daily spend per member and channel with gender, age band and new-member flag.

    Gender, age band and the new-member flag depend only on the member and
    the day, so totals per (date, channel, member) are already the output
    grain: one aggregate, then a join to the member profile.
    """
    return profiled_revenue(member_day_revenue(orders), members)


def age_bands(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Age at purchase and its band for every member order row."""
    births = members.select("member_id", "birth_date")
    aged = member_orders(orders).select("order_id", "member_id", "date").join(
        births, "member_id", "left"
    )
    age = age_at("date", "birth_date")
    return aged.select("order_id", "member_id", age.alias("age"), age_band(age).alias("age_group"))


INTERVAL_COLUMNS = ["order_id", "date", "website_name", "member_id"]


def site_day_firsts(rows: DataFrame) -> DataFrame:
    """One row per (member, site, day) with the day's smallest order id on that site.

    The site may be NULL (such rows still count for the member's own days).
    Partial aggregation collapses a heavy buyer's orders before the shuffle.
    """
    return (
        rows.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "website_name", "date")
        .agg(F.min("order_id").alias("first_order"))
    )


def day_index(firsts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Active days per member and per (member, site), with their neighbours.

    ``member_days``: member_id, date, first_all (smallest order id that day),
    previous_all and next_all (the member's neighbouring active days).
    ``site_days``: the same per (member_id, website_name) with first_site,
    previous_site and next_site.  The input holds one row per member, site
    and day, so a window partition is bounded by the calendar whatever the
    member's order volume.
    """
    by_member = Window.partitionBy("member_id").orderBy("date")
    member_days = (
        firsts.groupBy("member_id", "date")
        .agg(F.min("first_order").alias("first_all"))
        .withColumn("previous_all", F.lag("date").over(by_member))
        .withColumn("next_all", F.lead("date").over(by_member))
    )
    by_site = Window.partitionBy("member_id", "website_name").orderBy("date")
    site_days = (
        firsts.where(F.col("website_name").isNotNull())
        .groupBy("member_id", "website_name", "date")
        .agg(F.min("first_order").alias("first_site"))
        .withColumn("previous_site", F.lag("date").over(by_site))
        .withColumn("next_site", F.lead("date").over(by_site))
    )
    return member_days, site_days


def active_day_index(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The active-day index (see :func:`day_index`) of order rows."""
    return day_index(site_day_firsts(rows))


# Copies of one row beyond this many are re-created in chunks spread over tasks.
COPY_CHUNK = 100_000


def _expand_copies(located: DataFrame, chunk: int) -> DataFrame:
    """One row per copy, with ``copy`` numbering the copies of each distinct row from 1.

    Ordinary rows are expanded where they are.  A row repeated more than
    ``chunk`` times is cut into chunks that are spread over tasks first, so no
    single task re-creates a huge group of copies.  The split filters are
    pushed below the joins, so the second branch only touches those rows.
    """
    copies = F.col("copies")
    ordinary = located.where(copies <= chunk).select(
        "*", F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    )
    starts = located.where(copies > chunk).select(
        "*", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk))).alias("start")
    )
    spread = starts.repartition("order_id", "start").select(
        *located.columns,
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + (chunk - 1), copies))).alias("copy"),
    )
    return ordinary.unionByName(spread)


def intervals_from_index(
    rows: DataFrame,
    member_days: DataFrame,
    site_days: DataFrame,
    chunk: int = COPY_CHUNK,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Intervals of ``rows`` given the active-day index of their members.

    ``keep`` adds the ``order_id`` of each row or its number among equal rows (``copy``).

    Only the first row of a member's day (smallest order id, first copy) can
    have a gap: the days since the previous active day.  Every later row of
    that day, a repeated copy included, gets 0.  Repeated rows are counted
    once (partial aggregation collapses them before any shuffle) and
    re-created at the end.
    """
    distinct = rows.groupBy(*INTERVAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    located = distinct.join(
        member_days.select("member_id", "date", "first_all", "previous_all"), ["member_id", "date"], "left"
    ).join(
        site_days.select("member_id", "website_name", "date", "first_site", "previous_site"),
        ["member_id", "website_name", "date"],
        "left",
    )
    expanded = _expand_copies(located, chunk)

    def gap(first: str, previous: str):
        leading = (F.col("order_id") == F.col(first)) & (F.col("copy") == 1)
        return F.when(F.col(first).isNull(), F.lit(None).cast("int")).when(
            leading, F.datediff("date", previous)
        ).otherwise(F.lit(0))

    return expanded.select(
        *keep,
        "date",
        "website_name",
        "member_id",
        gap("first_all", "previous_all").alias("interval_all"),
        gap("first_site", "previous_site").alias("interval"),
    )


def member_order_interval(orders: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Days since the member's previous order, overall and on the same site.

    Rows are ordered by date, then order_id, within a member, so only the first row of a day can
    have a gap and all others get 0.  Orders are therefore counted per member, site and day; the
    windows run over those counts, which the calendar bounds whatever a member buys, and each
    count becomes that many rows again.  Before that the counts are dealt out by day and chunk, so
    that the rows of a heavy buyer come from many tasks.
    """
    counted = (
        member_orders(orders)
        .groupBy("member_id", "website_name", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("order_id").alias("first_order"))
    )
    member = Window.partitionBy("member_id").orderBy("date", "first_order")
    # Rows of one member are together already, so this window needs no shuffle of its own.
    site = Window.partitionBy("member_id", "website_name").orderBy("date")
    known, start, last = F.col("member_id").isNotNull(), F.col("start"), F.col("rows")
    gaps = counted.select(
        "date",
        "website_name",
        "member_id",
        "rows",
        F.when(known, F.datediff("date", F.lag("date").over(member))).alias("gap_all"),
        F.datediff("date", F.lag("date").over(site)).alias("gap"),
    )
    step = F.lit(chunk).cast("bigint")
    dealt = gaps.withColumn("start", F.explode(F.sequence(F.lit(1).cast("bigint"), last, step))).repartition(
        "member_id", "website_name", "date", "start"
    )
    expanded = dealt.withColumn("copy", F.explode(F.sequence(start, F.least(start + (chunk - 1), last))))
    first = F.col("copy") == 1
    return expanded.select(
        "date",
        "website_name",
        "member_id",
        F.when(known, F.when(first, F.col("gap_all")).otherwise(F.lit(0))).alias("interval_all"),
        F.when(
            known & F.col("website_name").isNotNull(), F.when(first, F.col("gap")).otherwise(F.lit(0))
        ).alias("interval"),
    )


def interval_order() -> list[F.Column]:
    """By day, member and order; rows without a member last, copies after their first."""
    return [F.col("date"), F.col("member_id").asc_nulls_last(), F.col("order_id"), F.col("copy")]


def ordered_intervals(orders: DataFrame) -> DataFrame:
    """:func:`member_order_interval` with order_id and copy, by which its rows can be sorted."""
    rows = member_orders(orders).select(*INTERVAL_COLUMNS)
    return intervals_from_index(rows, *active_day_index(rows), keep=("order_id", "copy"))


def repurchase_interval_histogram(intervals: DataFrame) -> DataFrame:
    """Occurrences of each repurchase interval per site."""
    return (
        intervals.where(all_not_null(["website_name", "interval"]))
        .groupBy("website_name", "interval")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _sorted_ids(ids, counts=None):
    """Ascending id array from (id, count) pairs collected per group.

    Ids are counted per group before collection, so a buyer with many orders
    on one day travels as one pair and is expanded after the shuffle.
    """
    pairs = F.array_sort(F.collect_list(F.struct(ids, counts)))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[ids], p[counts].cast("int"))))


def _daily_id_lists(orders: DataFrame, members: DataFrame, overview: DataFrame) -> DataFrame:
    registered = (
        members.where(all_not_null(SITE_DAY + ["member_id"]))
        .groupBy(*SITE_DAY, "member_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*SITE_DAY)
        .agg(_sorted_ids("member_id", "n").alias("registered_members"))
    )
    consumed = (
        member_orders(orders)
        .where(all_not_null(SITE_DAY + ["member_id"]))
        .groupBy(*SITE_DAY, "member_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*SITE_DAY)
        .agg(_sorted_ids("member_id", "n").alias("consumed_members"))
    )
    return (
        overview.select(*SITE_DAY, "member_count")
        .join(registered, SITE_DAY, "left")
        .join(consumed, SITE_DAY, "left")
        .select(
            *SITE_DAY,
            "member_count",
            F.coalesce("registered_members", F.array().cast("array<bigint>")).alias(
                "registered_members"
            ),
            F.coalesce("consumed_members", F.array().cast("array<bigint>")).alias(
                "consumed_members"
            ),
        )
    )


def daily_member_lists(
    orders: DataFrame, members: DataFrame, overview: DataFrame | None = None
) -> DataFrame:
    """Per revenue_overview row, registering and buying member ids as arrays."""
    if overview is None:
        overview = revenue_overview(orders, members)
    return _daily_id_lists(orders, members, overview)


def daily_members(
    orders: DataFrame, members: DataFrame, overview: DataFrame | None = None
) -> DataFrame:
    """Per revenue_overview row, registering and buying member ids as list text."""
    lists = daily_member_lists(orders, members, overview)
    return lists.select(
        *SITE_DAY,
        "member_count",
        list_text("registered_members").alias("registered_members"),
        list_text("consumed_members").alias("consumed_members"),
    )


def member_purchase_summary(orders: DataFrame) -> DataFrame:
    """Lifetime first and last order, orders, revenue, active days and sites per member."""
    return (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.min("date").alias("first_order_date"),
            F.max("date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            revenue_sum().alias("revenue"),
            F.count_distinct("date").alias("active_days"),
            F.count_distinct("website_name").alias("sites"),
        )
    )


def member_first_purchase(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Day of each member's first order and the days from registration to it."""
    firsts = (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.min("date").alias("first_order_date"))
    )
    return (
        members.select("member_id", "website_name", F.col("date").alias("register_date"))
        .join(firsts, "member_id", "left")
        .select(
            "member_id",
            "website_name",
            "register_date",
            "first_order_date",
            F.datediff("first_order_date", "register_date").alias("days_to_first_order"),
        )
    )


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def registration_cohort_retention(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Members of each registration month active in each later month.

    Orders are reduced to distinct (member, month) before the join, so the
    join and the final count see at most one row per member and month.
    """
    cohorts = members.where(F.col("date").isNotNull()).select(
        "member_id", F.trunc("date", "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .select("member_id", F.trunc("date", "month").alias("order_month"))
        .distinct()
    )
    offsets = active.join(cohorts, "member_id", "inner").select(
        "cohort_month",
        (_month_number("order_month") - _month_number("cohort_month")).alias("month_offset"),
    )
    counted = (
        offsets.where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return counted.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "cohort_size", "active_members"
    )


def demographic_revenue(revenue_info: DataFrame) -> DataFrame:
    """Member revenue, orders and distinct buyers by gender, age band and new-member flag."""
    return revenue_info.groupBy(
        "date", "is_online", "gender", "age_group", "is_new_member"
    ).agg(
        zero_if_null(F.sum("revenue"), "decimal(38,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count_distinct("member_id").alias("members"),
    )


def new_member_revenue(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Daily member revenue and orders per site, new members against the rest.

    Orders are totalled per (date, site, member) before the join to members.
    """
    per_member_day = (
        member_orders(orders)
        .where(F.col("website_name").isNotNull())
        .groupBy("date", "website_name", "member_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            order_count().alias("orders"),
        )
    )
    registered = members.select("member_id", F.col("date").alias("register_date"))
    flagged = per_member_day.join(registered, "member_id", "left").withColumn(
        "is_new", is_new_member("date", "register_date")
    )
    new = F.col("is_new")
    return flagged.groupBy(*SITE_DAY).agg(
        zero_if_null(F.sum(F.when(new, F.col("revenue")))).cast("decimal(28,2)").alias(
            "new_revenue"
        ),
        F.coalesce(F.sum(F.when(new, F.col("orders"))), F.lit(0).cast("bigint")).alias("new_orders"),
        zero_if_null(F.sum(F.when(~new, F.col("revenue")))).cast("decimal(28,2)").alias(
            "existing_revenue"
        ),
        F.coalesce(F.sum(F.when(~new, F.col("orders"))), F.lit(0).cast("bigint")).alias(
            "existing_orders"
        ),
    )


def channel_overlap_members(orders: DataFrame) -> DataFrame:
    """Per month, members buying only online, only in stores, or both."""
    per_member = (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"), "member_id")
        .agg(
            F.bool_or(is_online()).alias("any_online"),
            F.bool_or(~is_online()).alias("any_store"),
        )
    )
    on, store = F.col("any_online"), F.col("any_store")
    return per_member.groupBy("month").agg(
        F.count(F.when(on & ~store, 1)).alias("online_only"),
        F.count(F.when(store & ~on, 1)).alias("offline_only"),
        F.count(F.when(on & store, 1)).alias("both"),
    )


# Quintile cut points for the recency, frequency and monetary scores.
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]


def _score(value: F.Column, cuts: list[float], higher_is_better: bool = True) -> F.Column:
    """1 to 5: one plus the number of cut points the value is better than."""
    beaten = [
        F.when(value > F.lit(c) if higher_is_better else value < F.lit(c), 1).otherwise(0)
        for c in cuts
    ]
    total = F.lit(1)
    for b in beaten:
        total = total + b
    return total.cast("int")


def member_rfm_measures(orders: DataFrame) -> DataFrame:
    """Per buying member: days since the last order (to the newest order day), orders and spend.

    Repeated order rows are load copies, so each order counts once: rows are
    first reduced to one per (member, order).  NULL revenue counts as 0.
    """
    per_order = (
        member_orders(orders)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id", "order_id")
        .agg(F.max("date").alias("date"), F.max("revenue").alias("revenue"))
    )
    newest = per_order.select(F.max("date")).first()[0]
    return per_order.groupBy("member_id").agg(
        F.datediff(F.lit(newest).cast("date"), F.max("date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        zero_if_null(F.sum("revenue")).alias("revenue"),
    )


def member_rfm_segments(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5, 5 best) of every buying member.

    Cut points are the 20/40/60/80% quantiles of each measure over members,
    from Spark's distributed quantile summary (``relative_error`` 0 makes them
    exact); only the twelve cut points reach the driver.  ``rfm`` joins the
    three scores, such as '545'.
    """
    measures = member_rfm_measures(orders)
    cuts = measures.approxQuantile(["recency_days", "orders", "revenue"], SCORE_CUTS, relative_error)
    recency_cuts, order_cuts, revenue_cuts = cuts
    scored = measures.select(
        "member_id",
        "recency_days",
        "orders",
        "revenue",
        _score(F.col("recency_days"), recency_cuts, higher_is_better=False).alias("r_score"),
        _score(F.col("orders"), order_cuts).alias("f_score"),
        _score(F.col("revenue").cast("double"), revenue_cuts).alias("m_score"),
    )
    scores = [F.col(name).cast("string") for name in ("r_score", "f_score", "m_score")]
    return scored.withColumn("rfm", F.concat(*scores))
