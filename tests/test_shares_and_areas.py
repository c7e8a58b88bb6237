"""City share remarks and the area product ranking on hand-built rows."""

from __future__ import annotations

import pytest

from martlens.functions.shares import register_city_remark
from martlens.operators import products as prod
from martlens.operators.shares import share_summary
from martlens.plans.reports import area_top_products_sql
from martlens.schemas import CITY_INFO, PRODUCT_INFO, USER_VISIT_ACTION

REMARKS = [
    ({"A": 1}, "A:100.0%"),
    ({"A": 2, "B": 1}, "A:66.7%,B:33.3%"),
    ({"A": 1, "B": 1, "C": 1}, "A:33.3%,B:33.3%,其他:33.4%"),
    ({"A": 5, "B": 3, "C": 1, "D": 1}, "A:50.0%,B:30.0%,其他:20.0%"),
    ({"A": 201, "B": 199}, "A:50.2%,B:49.8%"),
    ({"A": 5000, "B": 4999, "C": 1}, "A:50.0%,B:50.0%,其他:0.0%"),
    ({"A": 4000, "B": 4001, "C": 1999}, "B:40.0%,A:40.0%,其他:20.0%"),
]


@pytest.mark.parametrize("counts,expected", REMARKS)
def test_share_remark(spark, counts, expected):
    rows = [("g", label, n) for label, n in counts.items()]
    df = spark.createDataFrame(rows, "g string, label string, n long")
    out = share_summary(df, ["g"]).collect()
    assert out[0].city_remark == expected
    assert out[0].total == sum(counts.values())


def test_share_remark_as_an_sql_aggregate(spark):
    """From counts per city and from single clicks, each group gets the text that the DataFrame operator gives it."""
    register_city_remark(spark)
    rows = [(i, label, n) for i, (counts, _) in enumerate(REMARKS) for label, n in counts.items()]
    counted = spark.createDataFrame(rows, "area int, label string, n long")
    expected = [(i, text) for i, (_, text) in enumerate(REMARKS)]
    assert sorted(map(tuple, share_summary(counted, ["area"]).select("area", "city_remark").collect())) == expected
    counted.createOrReplaceTempView("clicks_by_city")
    found = spark.sql("SELECT area, city_remark(collect_list(struct(label, n))) FROM clicks_by_city GROUP BY area")
    assert sorted(map(tuple, found.collect())) == expected
    clicks = "SELECT area, label FROM clicks_by_city LATERAL VIEW explode(sequence(1, n)) AS click"
    found = spark.sql(f"SELECT area, city_remark(approx_top_k(label, 5000, 10000)) FROM ({clicks}) GROUP BY area")
    assert sorted(map(tuple, found.collect())) == expected


def _click(product, city):
    return ("2018-11-26", 1, "s", 1, "2018-11-26 00:00:00", None, 1, product, None, None, None, None, city)


def _area_fixture(spark):
    clicks = []
    for product, n in [(0, 9), (1, 5), (2, 5), (3, 4), (4, 3), (5, 2)]:
        clicks += [_click(product, 1 + (i % 3)) for i in range(n)]
    clicks += [_click(5, 99) for _ in range(10)]  # an unknown city
    actions = spark.createDataFrame(clicks, USER_VISIT_ACTION)
    cities = spark.createDataFrame([(1, "A", "north"), (2, "B", "north"), (3, "C", "north")], CITY_INFO)
    products = spark.createDataFrame([(p, f"p{p}", None) for p in (0, 1, 2, 4, 5)], PRODUCT_INFO)
    return actions, cities, products


def test_area_ranking_keeps_ties_and_names_after_rank(spark):
    actions, cities, products = _area_fixture(spark)
    out = prod.area_top_products(actions, cities, products).collect()
    assert sorted((r.product_id, r.click_count, r["rank"]) for r in out) == [(1, 5, 1), (2, 5, 1), (4, 3, 3)]
    remarks = {r.product_id: r.city_remark for r in out}
    assert remarks[1] == "A:40.0%,B:40.0%,其他:20.0%"
    assert remarks[4] == "A:33.3%,B:33.3%,其他:33.4%"


def test_area_ranking_sql_form_agrees(spark):
    actions, cities, products = _area_fixture(spark)
    df_rows = prod.area_top_products(actions, cities, products).collect()
    sql_rows = area_top_products_sql(spark, actions, cities, products).collect()
    assert sorted((r.area, r.product_name, r.click_count, r.city_remark) for r in df_rows) == sorted(
        (r.area, r.product_name, r.clickcount, r.city_remark) for r in sql_rows
    )


def test_null_area_and_null_city_name(spark):
    clicks = [_click(7, 1), _click(7, 2), _click(7, 2)]
    actions = spark.createDataFrame(clicks, USER_VISIT_ACTION)
    cities = spark.createDataFrame([(1, None, None), (2, "B", None)], CITY_INFO)
    products = spark.createDataFrame([(7, "p7", None), (7, "p7 again", None)], PRODUCT_INFO)
    out = prod.area_top_products(actions, cities, products).collect()
    assert sorted((r.area, r.product_name, r.city_remark) for r in out) == [
        (None, "p7", "B:66.7%,unknown:33.3%"),
        (None, "p7 again", "B:66.7%,unknown:33.3%"),
    ]
