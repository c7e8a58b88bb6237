"""Cohort, classification, category ranking and top sessions on hand-built rows."""

from __future__ import annotations

from martlens.operators import categories as cat
from martlens.operators import cohort as coh
from martlens.schemas import USER_INFO, USER_VISIT_ACTION

START, END = "2018-11-01", "2019-12-28"


def _action(date, user, session, click=-1, orders=None, pays=None):
    return (date, user, session, 1, f"{date} 00:00:00", None, click, -1, orders, None, pays, None, 1)


# Made-up actions and users for the test.
ACTIONS = [
    _action("2018-11-01", 1, "s1", click=1),  # lower bounds are inclusive
    _action("2018-11-26", 1, "s1", click=1),  # repeat click
    _action("2018-11-26", 2, "s_2", click=1),  # delimiter inside a session id
    _action("2018-11-26", 2, "s_2", click=2, orders="3"),  # a click beats an order
    _action("2018-11-26", 2, "s_2", orders="2,2,3,", pays="1"),  # order beats pay; repeat, trailing comma
    _action("2019-12-28", 2, "s3", orders="", pays="3,4"),  # upper bound inclusive; empty list falls through
    _action("2018-11-26", 1, "s1"),  # a search counts for nothing
    _action("2018-11-26", 3, "s4", click=5),  # too old, except in legacy mode
    _action("2018-11-26", 4, "s5", click=5),  # too young
    _action("2018-11-26", 9, "s6", click=5),  # unknown user
    _action("2019-12-29", 2, "s7", click=5),  # past the end date
]
USERS = [(1, "u1", "n1", 20, "x", "m"), (2, "u2", "n2", 50, "x", "f"), (3, "u3", "n3", 55, "x", "m"),
         (4, "u4", "n4", 19, "x", "f")]


def _frames(spark):
    return spark.createDataFrame(ACTIONS, USER_VISIT_ACTION), spark.createDataFrame(USERS, USER_INFO)


def _cohort(spark, legacy):
    actions, users = _frames(spark)
    return coh.cohort_actions(actions, users, START, END, 20, 50, legacy=legacy)


def test_cohort_bounds(spark):
    assert _cohort(spark, False).count() == 7
    legacy = _cohort(spark, True)
    assert sorted(r.session_id for r in legacy.collect()) == ["s3", "s4", "s_2", "s_2", "s_2"]


def test_top_categories_default(spark):
    rows = cat.top_categories(_cohort(spark, False)).collect()
    got = [(r["rank"], r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows]
    assert sorted(got) == [(1, 1, 3, 0, 0), (2, 2, 1, 2, 0), (3, 3, 0, 1, 1), (4, 4, 0, 0, 1)]


def test_top_categories_legacy(spark):
    rows = cat.top_categories(_cohort(spark, True)).collect()
    got = sorted((r["rank"], r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows)
    assert got == [(1, 2, 1, 2, 0), (2, 1, 1, 0, 0), (3, 5, 1, 0, 0), (4, 3, 0, 1, 1), (5, 4, 0, 0, 1)]


def test_top_sessions(spark):
    cohort = _cohort(spark, False)
    rows = cat.top_sessions(cohort, cat.top_categories(cohort)).collect()
    assert sorted((r.category_id, r.session_id, r.click_count) for r in rows) == [
        (1, "s1", 2), (1, "s_2", 1), (2, "s_2", 1)
    ]
    legacy = _cohort(spark, True)
    rows = cat.top_sessions(legacy, cat.top_categories(legacy)).collect()
    assert sorted((r.category_id, r.session_id, r.click_count) for r in rows) == [
        (1, "s_2", 1), (2, "s_2", 1), (5, "s4", 1)
    ]


def test_classification_and_lists(spark):
    actions, _ = _frames(spark)
    tags = {(r.session_id, r.action) for r in cat.classify_actions(actions).collect()}
    assert ("s3", "pay") in tags and ("s1", "none") in tags
    exploded = cat.explode_categories(actions.where("session_id = 's_2'")).collect()
    assert sorted((r.action, r.category_id) for r in exploded) == [
        ("click", 1), ("click", 2), ("order", 2), ("order", 2), ("order", 3)
    ]


def test_top_sessions_ties_are_cut(spark):
    rows = [_action("2018-11-26", 1, f"t{i:02d}", click=7) for i in range(12)]
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION)
    top = spark.createDataFrame([(7,)], "category_id long")
    out = cat.top_sessions(actions, top).collect()
    assert sorted(r.session_id for r in out) == [f"t{i:02d}" for i in range(10)]


def test_null_and_padded_lists(spark):
    rows = [
        _action("2018-11-26", 1, "a", click=None, orders=" 4 , ,4"),
        _action("2018-11-26", 1, "b", orders=" , ", pays=None),
    ]
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION)
    counts = {r.category_id: (r.click_count, r.order_count) for r in cat.category_counts(actions).collect()}
    assert counts == {4: (0, 2)}
    tags = dict((r.session_id, r.action) for r in cat.classify_actions(actions).collect())
    assert tags == {"a": "order", "b": "none"}


def test_reduced_cohort_counts_equal_the_joined_cohort(spark):
    actions, users = _frames(spark)
    users = users.unionByName(users.where("user_id = 2"))  # a user listed twice doubles its actions
    acts = coh.filter_dates(actions, START, END)
    people = coh.filter_ages(users, 20, 50)
    reduced = cat.rank_categories(cat.cohort_category_counts(acts, people)).collect()
    joined = cat.top_categories(coh.join_users(acts, people)).collect()
    assert [tuple(r) for r in reduced] == [tuple(r) for r in joined]
    assert {r.category_id: r.click_count for r in reduced}[1] == 4
    sessions = cat.cohort_top_sessions(acts, people, cat.rank_categories(cat.cohort_category_counts(acts, people)))
    plain = cat.top_sessions(coh.join_users(acts, people), cat.top_categories(coh.join_users(acts, people)))
    assert sorted(map(tuple, sessions.collect())) == sorted(map(tuple, plain.collect()))


def test_profile_filters_trim_and_lower_case(spark):
    # Made-up users for the test.
    people = [
        (1, "u1", "n1", 30, "Engineer ", "F"),
        (2, "u2", "n2", 30, "TEACHER", "female"),
        (3, "u3", "n3", 30, None, "female"),
        (4, "u4", "n4", 30, "engineer", " Female "),
    ]
    users = spark.createDataFrame(people, USER_INFO)
    acts = spark.createDataFrame(
        [_action("2018-11-26", u, f"s{u}") for u in (1, 2, 3, 4)] + [
            ("2018-11-26", 4, "s4b", 1, "x", None, -1, -1, None, None, None, None, 9)
        ],
        USER_VISIT_ACTION,
    )
    out = coh.cohort_profile_actions(
        acts, users, START, END, 20, 50, professionals=["engineer", " teacher"], genders=["female"], city_ids=[1]
    )
    assert sorted(r.session_id for r in out.collect()) == ["s2", "s4"]
