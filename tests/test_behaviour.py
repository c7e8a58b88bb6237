"""Visitor behaviour and ad effects on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from martlens.operators import behaviour
from martlens.operators.sessions import page_flow_conversion
from martlens.plans.requests import category_reports_with_profiles
from martlens.schemas import USER_VISIT_ACTION

CLICKS = "event_ms long, day date, user_id string, ads_id string"


def action(at, user=1, session="s", page=1, search=None, click=-1, order=None, products=None, pay=None, city=1):
    return (at[:10], user, session, page, at, search, click, -1, order, products, pay, None, city)


def actions(spark, *rows):
    return spark.createDataFrame(list(rows), USER_VISIT_ACTION)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(n):
    return dt.date(2026, 3, n)


def test_retention_goes_by_real_days(spark):
    df = actions(
        spark,
        action("2026-03-01 23:59:59", user=1), action("2026-03-02 00:00:00", user=1), action("2026-03-02 00:00:00", user=1),
        action("2026-03-01 10:00:00", user=2), action("2026-02-30 10:00:00", user=2), action("2026-03-03T10:00:00", user=2),
    )
    assert result(behaviour.user_retention(df)) == [(day(1), 0, 2, 1.0), (day(1), 1, 1, 0.5)]


def test_sessions_belong_to_the_day_they_began(spark):
    df = actions(
        spark,
        action("2026-03-01 23:59:50", user=1, session="late", click=3),
        action("2026-03-02 00:00:20", user=2, session="late", order="1,"),
        action("2026-03-01 08:00:00", user=1, session="single", pay=" 4"),
        action("no time", user=9, session="single", click=3),
        action("2026-03-02 09:00:00", user=3, session="own", order=" , "),
    )
    assert result(behaviour.daily_site_report(df)) == [(day(1), 2, 2, 1, 1, 1, 1, 0, 30), (day(2), 1, 1, 1, 0, 0, 0, 0, 0)]


def test_funnel_counts_a_session_once_per_area(spark):
    at = "2026-03-01 08:00:00"
    df = actions(
        spark,
        action(at, session="a", click=1, city=1), action(at, session="a", click=2, city=2), action(at, session="b", click=1, city=1),
        action(at, session="a", order="5", city=2), action(at, session="c", pay="5", city=3), action(at, session="d", click=1, city=99),
    )
    cities = spark.createDataFrame([(1, "x", "east"), (2, "y", "east"), (3, "z", None)], "city_id long, city_name string, area string")
    assert result(behaviour.session_funnel_by_area(df, cities)) == [("east", 2, 1, 0, 0.5, 0.0), (None, 0, 0, 1, None, None)]


def test_searches_need_a_strictly_later_action(spark):
    df = actions(
        spark,
        action("2026-03-01 08:00:00", search=" Tea "), action("2026-03-01 08:00:05", search="tea", click=4),
        action("2026-03-01 08:00:01", order="1"), action("2026-03-01 08:00:00", search="  "),
        action("2026-03-01 07:00:00", session="other", search="ÉTÉ"),
    )
    assert result(behaviour.search_keyword_outcomes(df)) == [("tea", 2, 1, 1), ("été", 1, 0, 0)]


def test_related_products_share_orders(spark):
    at = "2026-03-01 08:00:00"
    df = actions(spark, *[action(at, products=p) for p in ("1, 2,2", "2,1,x", "1,10", "1,9,", "3", None)])
    expected = [(1, 1, 2, 2, 0.5), (1, 2, 9, 1, 0.25), (2, 1, 1, 2, 1.0), (9, 1, 1, 1, 1.0), (10, 1, 1, 1, 1.0)]
    assert result(behaviour.related_products(df, n=2)) == sorted([*expected], key=repr)


def test_requests_narrow_their_cohort_by_profile(spark):
    at = "2026-03-01 08:00:00"
    df = actions(spark, action(at, user=1, click=3), action(at, user=2, click=4, city=None), action(at, user=3, order="5,5", city=2))
    users = spark.createDataFrame(
        [(1, 30, "Engineer ", "F"), (2, 40, "engineer", None), (3, None, "nurse", "f")], "user_id long, age int, professional string, gender string"
    )
    asked = [("all", "{}"), ("job", '{professionals:"ENGINEER"}'), ("women", '{gender:" f "}'), ("city", "{city:2}"), ("aged", "{startAge:35}")]
    requests = spark.createDataFrame(asked, "request_id string, params string")
    got = {(r[0], r[2]): tuple(r[3:]) for r in category_reports_with_profiles(requests, df, users).collect()}
    click, orders = (1, 0, 0), (0, 2, 0)
    assert got == {
        ("all", 3): click, ("all", 4): click, ("all", 5): orders, ("job", 3): click, ("job", 4): click,
        ("women", 3): click, ("women", 5): orders, ("city", 5): orders, ("aged", 4): click,
    }


def test_page_flow_reads_the_actions_twice_at_most(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/user_visit_action.parquet")
    plan = page_flow_conversion(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
