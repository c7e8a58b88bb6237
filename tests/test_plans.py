"""Plan checks: batch reports stay in the JVM, push filters to the scan and never cross-join."""

from __future__ import annotations

import pytest

from martlens.plans import ad_reports, shop_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (shop_reports, "top_categories"),
    (shop_reports, "top_sessions_per_category"),
    (shop_reports, "area_top_products"),
    (shop_reports, "category_reports_per_request"),
    (shop_reports, "page_flow_conversion"),
    (ad_reports, "replay_ad_admission"),
    (ad_reports, "area_top_ads_json"),
]


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_no_python_and_no_cartesian(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_cohort_filters_reach_the_scan(spark, sf001):
    plan = _plan(shop_reports.cohort_actions(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-01)" in plan
    assert "LessThanOrEqual(age,50)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shop_reports.top_categories(spark, sf001))
    assert "search_keyword" not in plan and "action_time" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(shop_reports.top_sessions_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_actions_are_not_paired_with_every_request(spark, sf001):
    assert "NestedLoop" not in _plan(shop_reports.category_reports_with_profiles(spark, sf001))
