"""Where buyers come from, what they become worth, and whether they will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnimetrics.functions.expressions import is_online, zero_if_null

VALUE_DAYS = (30, 90, 365)


def _member_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("is_member") & F.col("member_id").isNotNull())


def acquisition_source_value(orders: DataFrame) -> DataFrame:
    """Per month, channel and source of first orders: members won, and their spend in the first days.

    The first order is that of the earliest date, then the smallest order_id.  All later spend of a
    member counts for its source, wherever it took place.  A period that the orders do not yet
    cover for everyone of a month is NULL.  Orders are summed per member and day first, so a
    member's window is bounded by the calendar.
    """
    rows = _member_orders(orders)
    newest = rows.select(F.max("date")).first()[0]
    days = rows.groupBy("member_id", "date").agg(
        F.sum("revenue").alias("revenue"),
        F.min(F.struct("order_id", is_online().alias("is_online"), "source")).alias("order"))
    age = F.datediff("date", F.min("date").over(Window.partitionBy("member_id")))
    spent = [F.sum(F.when(F.col("age") <= n, F.col("revenue"))).alias(f"revenue_{n}") for n in VALUE_DAYS]
    won = days.withColumn("age", age).groupBy("member_id").agg(
        F.min(F.struct("date", "order")).alias("first"), *spent).select(
        F.trunc("first.date", "month").alias("first_month"), "first.order.is_online", "first.order.source",
        *(f"revenue_{n}" for n in VALUE_DAYS)).where(F.col("source").isNotNull())

    def complete(n: int) -> Column:
        return F.date_add(F.last_day("first_month"), n) <= F.lit(newest).cast("date")

    return won.groupBy("first_month", "is_online", "source").agg(
        F.count(F.lit(1)).alias("members"),
        *(zero_if_null(F.sum(f"revenue_{n}")).cast("decimal(28,2)").alias(f"revenue_{n}") for n in VALUE_DAYS),
    ).select("first_month", "is_online", "source", "members", *(
        F.when(complete(n), F.col(f"revenue_{n}")).alias(f"revenue_{n}") for n in VALUE_DAYS))


# Members are compared with those alike in how long ago and on how many days they ordered.
RECENCY_LIMITS = (7, 14, 30, 60, 90, 150, 240, 365)
ACTIVITY_LIMITS = (1, 2, 3, 5, 8, 13, 21)
# A group's share counts as much as this many members who behave like its wider group.
PRIOR_MEMBERS = 10.0


def _step(value: Column, limits: tuple[int, ...]) -> Column:
    """How many of the limits the value exceeds."""
    return sum((F.coalesce((value > x).cast("int"), F.lit(0)) for x in limits), F.lit(0))


def _habits(days: DataFrame, as_of: dt.date, window: int) -> DataFrame:
    """member_id with recency, activity in the last year and in the last window, as steps, on a day."""
    past = days.where(F.col("date") <= F.lit(as_of))
    since = F.datediff(F.lit(as_of), "date")
    return past.groupBy("member_id").agg(
        _step(F.min(since), RECENCY_LIMITS).alias("recency"),
        _step(F.count_if(since < 365), ACTIVITY_LIMITS).alias("activity"),
        _step(F.count_if(since < window), ACTIVITY_LIMITS).alias("lately"))


def repurchase_probability(orders: DataFrame, days: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """The chance that each member who has ordered by as_of orders again in the next days.

    It is learned one period earlier: of the members who had the same habits then, the share who
    ordered in the period that ended on as_of.  Small groups lean on wider ones: all members of
    the same recency, then all members.  Later rows are never read, so results for a past day stay
    the same.  Without a whole earlier period every member gets the share of all members, which
    is 0.5 if nobody had ordered before.  as_of defaults to the newest order date less days.
    """
    active = _member_orders(orders).select("member_id", "date").distinct()
    if as_of is None:
        newest = active.select(F.max("date")).first()[0]
        if newest is None:
            return active.select("member_id", F.lit(0.5).alias("probability"))
        as_of = newest - dt.timedelta(days=days)
    earlier = as_of - dt.timedelta(days=days)
    returned = active.where((F.col("date") > F.lit(earlier)) & (F.col("date") <= F.lit(as_of))).select(
        "member_id", F.lit(1.0).alias("ordered")).distinct()
    habits = ["recency", "activity", "lately"]
    groups = _habits(active, earlier, days).join(returned, "member_id", "left").groupBy(*habits).agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("ordered"), F.lit(0.0)).alias("ordered"))
    # One row per combination of steps, so the shares of the wider groups are a small matter.
    everyone, alike = Window.partitionBy(F.lit(0)), Window.partitionBy("recency")

    def share(over, wider: Column) -> Column:
        n, k = (F.sum(x).over(over) if over is not None else F.col(x) for x in ("members", "ordered"))
        return (k + PRIOR_MEMBERS * wider) / (n + PRIOR_MEMBERS)

    shares = groups.withColumn("overall", share(everyone, F.lit(0.5))).withColumn(
        "by_recency", share(alike, F.col("overall"))).withColumn("share", share(None, F.col("by_recency")))
    overall = shares.select(F.max("overall")).first()[0]
    by_recency = shares.select("recency", "by_recency").distinct()
    return _habits(active, as_of, days).join(F.broadcast(shares.select(*habits, "share")), habits, "left").join(
        F.broadcast(by_recency), "recency", "left").select(
        "member_id", F.coalesce("share", "by_recency", F.lit(0.5 if overall is None else overall)).alias("probability"))
