"""How visitors behave: returning users, sessions per day, funnels, searches and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import day_of_seconds, listed_ids, split_ids, utc_seconds
from martlens.operators.categories import CLICK, NONE, ORDER, PAY, action_kind, is_click
from martlens.operators.joins import broadcast_if_small
from martlens.operators.ranking import top_n_per_group


def user_retention(actions: DataFrame) -> DataFrame:
    """Users active again, by the day they first appeared and the days since.

    A user is active on the day of each real ``action_time``. The rows that
    are compared per user are distinct days, so a very active user costs no
    more than the days covered.
    """
    days = actions.select("user_id", day_of_seconds(utc_seconds("action_time")).alias("day")).where("day is not null").distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("active_users"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("retention", F.col("active_users") / everyone)


def daily_site_report(actions: DataFrame) -> DataFrame:
    """Sessions, visitors, kinds of actions and session lengths per day.

    A session with all its rows belongs to the day it began. Rows without a
    real ``action_time`` are left out. Actions are counted per session and
    user before sessions are put together.
    """
    kinds = {"click_count": CLICK, "order_count": ORDER, "pay_count": PAY}
    timed = actions.select("session_id", "user_id", utc_seconds("action_time").alias("at"), action_kind().alias("kind"))
    visits = (
        timed.where("at is not null")
        .groupBy("session_id", "user_id")
        .agg(
            F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("actions"),
            *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()],
        )
    )
    session = Window.partitionBy("session_id")
    start = F.min("start").over(session)
    told_once = F.row_number().over(session.orderBy("user_id")) == 1  # a session's own figures go with its first user
    marked = visits.select(
        "user_id", *kinds,
        day_of_seconds(start).alias("day"),
        F.when(told_once, F.max("end").over(session) - start).alias("seconds"),
        F.when(told_once, F.sum("actions").over(session)).alias("session_actions"),
    )
    reached = lambda share: F.expr(f"percentile_disc({share}) within group (order by seconds)").cast("long")
    return marked.groupBy("day").agg(
        F.count("seconds").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(F.col("session_actions") == 1).alias("single_action_sessions"),
        *[F.sum(name).alias(name) for name in kinds],
        reached(0.5).alias("median_seconds"),
        reached(0.95).alias("p95_seconds"),
    )


def session_funnel_by_area(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Sessions that clicked, ordered and paid in each area, and the rates between them.

    A session counts once in every area where it did so. Actions of unknown
    cities are left out; cities without an area form a group of their own.
    """
    stages = {"clicked_sessions": CLICK, "ordered_sessions": ORDER, "paid_sessions": PAY}
    done = actions.select("session_id", "city_id", action_kind().alias("kind")).where(F.col("kind") != NONE)
    placed = done.join(broadcast_if_small(cities.select("city_id", "area")), "city_id")
    sessions = placed.groupBy("area", "session_id").agg(*[F.bool_or(F.col("kind") == kind).alias(n) for n, kind in stages.items()])
    areas = sessions.groupBy("area").agg(*[F.count_if(F.col(n)).alias(n) for n in stages])
    rate = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return areas.select(
        "area", *stages,
        rate("ordered_sessions", "clicked_sessions").alias("order_rate"),
        rate("paid_sessions", "ordered_sessions").alias("pay_rate"),
    )


def search_keyword_outcomes(actions: DataFrame) -> DataFrame:
    """Searches per keyword, and how many had a later click or order in their session.

    Whether anything followed shows in the time of the session's last click
    and last order, so each session adds one row to the join.
    """
    keyword = F.lower(F.trim("search_keyword"))
    searches = actions.select("session_id", "action_time", keyword.alias("keyword")).where("keyword <> ''")
    done = actions.select("session_id", "action_time", action_kind().alias("kind")).where(F.col("kind").isin(CLICK, ORDER))
    last = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("action_time")))
    outcomes = done.groupBy("session_id").agg(last(CLICK).alias("last_click"), last(ORDER).alias("last_order"))
    return (
        searches.join(outcomes, "session_id", "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_if(F.col("last_click") > F.col("action_time")).alias("clicked_searches"),
            F.count_if(F.col("last_order") > F.col("action_time")).alias("ordered_searches"),
        )
    )


def related_products(actions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often ordered together with each product.

    Every order also pairs a product with itself; that count is the number of
    its orders and always ranks first, so one pass gives the shares too.
    """
    numbers = F.filter(split_ids("order_product_ids"), lambda t: t.rlike("^[0-9]+$"))
    ids = F.array_distinct(F.array_compact(F.transform(numbers, lambda t: t.try_cast("long"))))
    together = (
        actions.select(ids.alias("ids"))
        .select("ids", F.explode("ids").alias("product_id"))
        .select("product_id", F.explode("ids").alias("related_id"))
        .groupBy("product_id", "related_id")
        .agg(F.count("*").alias("shared_orders"))
    )
    itself = F.col("product_id") == F.col("related_id")
    top = top_n_per_group(together, ["product_id"], [itself.desc(), F.desc("shared_orders"), F.asc("related_id")], n + 1)
    orders = F.max(F.when(itself, F.col("shared_orders"))).over(Window.partitionBy("product_id"))
    shares = top.withColumn("share", F.col("shared_orders") / orders).where("rank > 1")
    return shares.select("product_id", (F.col("rank") - 1).alias("rank"), "related_id", "shared_orders", "share")


def traffic_by_level(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks, sessions and users at every level of place (all, area, city), for all categories together and for each.

    A session or user counts once in every group, so groups of one level
    needn't add up to the next. Clicks are first counted per cell and session,
    and per cell and user. The first cell that a session or user has in a group
    is marked, and one pass adds up the marks of all levels: it holds a row per
    group, however many sessions and users there are. A null area is an area of
    its own: ``place_level`` tells it from a subtotal.
    """
    placed = actions.where(is_click()).join(broadcast_if_small(cities.select("city_id", "area")), "city_id")
    placed = placed.withColumn("category_id", F.col("click_category_id"))
    cell = ["area", "city_id", "category_id"]
    places = [[], ["area"], ["area", "city_id"]]
    levels = [c + p for c in ([], ["category_id"]) for p in places]
    number = lambda level: sum(4 >> i for i, c in enumerate(cell) if c not in level)  # as grouping_id() numbers it

    def marked(who: str) -> DataFrame:
        rows = placed.groupBy(*cell, who).agg(F.count("*").alias("n"))
        for level in levels[:-1]:
            rest = [c for c in cell if c not in level]
            first = F.row_number().over(Window.partitionBy(who, *level).orderBy(*rest)) == 1
            rows = rows.withColumn(f"first_{number(level)}", first & F.col(who).isNotNull())
        rows = rows.withColumn(f"first_{number(cell)}", F.col(who).isNotNull())
        return rows.drop(who).withColumn("who", F.lit(who))

    def distinct(who: str) -> Column:
        counts = [F.when(F.grouping_id() == n, F.count_if((F.col("who") == who) & F.col(f"first_{n}"))) for n in map(number, levels)]
        return F.coalesce(*counts, F.lit(0))

    marks = marked("session_id").unionByName(marked("user_id"))
    totals = marks.groupingSets(levels, *cell).agg(
        F.when(F.grouping("city_id") == 0, "city").when(F.grouping("area") == 0, "area").otherwise("all").alias("place_level"),
        (F.grouping("category_id") == 1).alias("all_categories"),
        F.sum(F.when(F.col("who") == "session_id", F.col("n"))).alias("click_count"),
        distinct("session_id").alias("session_count"),
        distinct("user_id").alias("user_count"),
    )
    return totals.select(
        "place_level", "all_categories", "area", "city_id", "category_id", "click_count", "session_count", "user_count"
    )


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that a user ordered later than they last paid for them, with the latest and the number of these orders.

    Lists of any row count, whatever else it records. Rows without a real
    ``action_time`` are left out.
    """
    timed = actions.withColumn("at", utc_seconds("action_time")).where("at is not null")
    listed = lambda ids: timed.select("user_id", "at", F.explode(F.array_distinct(listed_ids(ids))).alias("product_id"))
    paid = listed("pay_product_ids").groupBy("user_id", "product_id").agg(F.max("at").alias("paid"))
    ordered = listed("order_product_ids").groupBy("user_id", "product_id", "at").agg(F.count("*").alias("n"))
    open_orders = ordered.join(paid, ["user_id", "product_id"], "left").where("paid is null or at > paid")
    return open_orders.groupBy("user_id", "product_id").agg(
        F.timestamp_seconds(F.max("at")).alias("last_ordered"), F.sum("n").alias("open_orders")
    )
