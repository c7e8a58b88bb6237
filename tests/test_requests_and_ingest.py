"""Lenient request parameters, ingestion with quarantine, and table write-back."""

from __future__ import annotations

import datetime as dt
from martlens.operators.categories import explode_categories
from martlens.plans.nightly import nightly_run
from martlens.schemas import USER_VISIT_ACTION
from martlens.session import fresh_location
from martlens.sources.sinks import replace_table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _action(date):
    return (date, 1, "s", 1, "2026-03-01 00:00:00", None, -1, -1, None, None, None, None, 1)


def test_a_plain_read_of_a_replaced_table_gives_one_copy(spark):
    place = fresh_location(spark, "replace-test")
    df = spark.createDataFrame([(" 4711",), ("x",), ("x",)], "user_id string")
    for _ in range(2):
        replace_table(df, "replaced_users", place)
    assert sorted(r.user_id for r in spark.table("replaced_users").collect()) == [" 4711", "x", "x"]
    replace_table(df.limit(1), "replaced_users", place)
    assert spark.table("replaced_users").count() == 1


def test_reports_read_the_ingested_table_by_day(spark, sf0001):
    from martlens.plans import shop_reports

    for _ in range(2):
        loaded = shop_reports.ingest_visit_actions(spark, sf0001).count()
    shop_reports.ingest_dimensions(spark, sf0001)
    assert spark.table("user_visit_action").count() == loaded
    days = shop_reports.actions_in_date_range(spark, "catalog:default")
    assert "PartitionFilters: [isnotnull(date" in days._jdf.queryExecution().executedPlan().toString()
    top = lambda root: [tuple(r) for r in shop_reports.top_categories(spark, root).collect()]
    assert len(top("catalog:default")) == 10


def test_the_written_blacklist_is_the_one_extended_next(spark, sf0001):
    from martlens.plans import ad_reports

    name = f"blacklist_{fresh_location(spark, 'x')[-12:]}"
    first = {r.user_id for r in ad_reports.merged_blacklist(spark, sf0001, 20, name).collect()}
    added = spark.table(name).union(spark.createDataFrame([("someone else",)], "user_id string"))
    replace_table(added, name, fresh_location(spark, "blacklist"))
    again = {r.user_id for r in ad_reports.merged_blacklist(spark, sf0001, 20, name).collect()}
    assert first and again == first | {"someone else"}


def test_a_second_nightly_run_writes_the_same_rows_under_its_own_id(spark, sf0001):
    store = fresh_location(spark, "nightly-test")
    first, second = (sorted(map(tuple, nightly_run(spark, sf0001, store).collect())) for _ in range(2))
    assert first == second and len(first) == 7 and all(n for _, n in first)
    counts = dict(first)
    for name in ("user_visit_action", "user_info", "product_info", "city_info"):
        assert spark.table(name).count() == counts[name]
    reports = {name: spark.read.parquet(f"{store}/{name}") for name in ("category_top10", "top10_cid_top10_sid_count", "area_product_top3_info")}
    assert all(rows.count() == 2 * counts[name] for name, rows in reports.items())
    ids = [{r.task_id for r in reports[name].collect()} for name in ("category_top10", "top10_cid_top10_sid_count")]
    assert ids[0] == ids[1] and len(ids[0]) == 2
    assert all("%" in r.city_remark for r in reports["area_product_top3_info"].collect())


def test_listed_ids_that_are_no_numbers_are_left_out(spark):
    row = ("2026-03-01", 1, "s", 1, "2026-03-01 00:00:00", None, -1, -1, "5,x, 7", None, None, None, 1)
    found = explode_categories(spark.createDataFrame([row], USER_VISIT_ACTION)).collect()
    assert sorted(r.category_id for r in found) == [5, 7]
