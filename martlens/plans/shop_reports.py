"""Clickstream reports over the shop's tables, one function per report.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Cohort parameters default to the standard nightly cohort:
2026-03-01 to 2026-03-30, ages 20 to 50.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.functions.conditions import parse_conditions
from martlens.operators import behaviour
from martlens.operators import categories as cat
from martlens.operators import cohort as coh
from martlens.operators import products as prod
from martlens.operators import sessions as ses
from martlens.plans import daily_categories, ingest, nightly, reports, requests
from martlens.schemas import ACTION_COLUMNS
from martlens.session import fresh_location
from martlens.sources.tables import read_table


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_info")


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_info")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_info")


def _cohort(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    return coh.cohort_actions(_actions(spark, root), _users(spark, root), legacy=legacy)


def cohort_actions(spark: SparkSession, root: str) -> DataFrame:
    return _cohort(spark, root)


def cohort_actions_legacy_ages(spark: SparkSession, root: str) -> DataFrame:
    return _cohort(spark, root, legacy=True)


def actions_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    return coh.filter_dates(_actions(spark, root)).select(*ACTION_COLUMNS)


def users_in_age_range(spark: SparkSession, root: str) -> DataFrame:
    return coh.filter_ages(_users(spark, root))


def classified_actions(spark: SparkSession, root: str) -> DataFrame:
    return cat.classify_actions(_actions(spark, root))


def exploded_action_categories(spark: SparkSession, root: str) -> DataFrame:
    return cat.explode_categories(_actions(spark, root))


def category_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return cat.category_counts(_actions(spark, root))


def _cohort_parts(spark: SparkSession, root: str, legacy: bool = False) -> tuple[DataFrame, DataFrame]:
    """Date-bounded actions and age-bounded users, not yet joined."""
    return coh.filter_dates(_actions(spark, root)), coh.filter_ages(_users(spark, root), legacy=legacy)


def _top_categories(spark: SparkSession, root: str, legacy: bool) -> DataFrame:
    actions, users = _cohort_parts(spark, root, legacy)
    return cat.rank_categories(cat.cohort_category_counts(actions, users))


def _top_sessions(spark: SparkSession, root: str, legacy: bool) -> DataFrame:
    actions, users = _cohort_parts(spark, root, legacy)
    top = cat.rank_categories(cat.cohort_category_counts(actions, users))
    return cat.cohort_top_sessions(actions, users, top)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return _top_categories(spark, root, legacy=False)


def top_categories_legacy_ages(spark: SparkSession, root: str) -> DataFrame:
    return _top_categories(spark, root, legacy=True)


def top_categories_per_day(spark: SparkSession, root: str) -> DataFrame:
    actions, users = _cohort_parts(spark, root)
    return cat.rank_categories_per_day(cat.cohort_category_counts(actions, users, by=("date",)))


def session_category_clicks(spark: SparkSession, root: str) -> DataFrame:
    return cat.session_category_clicks(_actions(spark, root))


def top_sessions_per_category(spark: SparkSession, root: str) -> DataFrame:
    return _top_sessions(spark, root, legacy=False)


def top_sessions_legacy_ages(spark: SparkSession, root: str) -> DataFrame:
    return _top_sessions(spark, root, legacy=True)


def category_funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    return cat.category_funnel_rates(_actions(spark, root))


def actions_with_city(spark: SparkSession, root: str) -> DataFrame:
    return prod.actions_with_city(_actions(spark, root), _cities(spark, root))


def area_product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return prod.area_product_clicks(prod.product_city_counts(_actions(spark, root), _cities(spark, root)))


def product_city_share_remarks(spark: SparkSession, root: str) -> DataFrame:
    counts = prod.product_city_counts(_actions(spark, root), _cities(spark, root))
    return prod.product_city_share_remarks(counts)


def area_top_products(spark: SparkSession, root: str) -> DataFrame:
    return prod.area_top_products(_actions(spark, root), _cities(spark, root), _products(spark, root))


def area_top_products_per_day(spark: SparkSession, root: str) -> DataFrame:
    return prod.area_top_products_per_day(_actions(spark, root), _cities(spark, root), _products(spark, root))


def cohort_area_top_products(spark: SparkSession, root: str) -> DataFrame:
    actions, users = _cohort_parts(spark, root)
    counts = prod.cohort_product_city_counts(actions, users, _cities(spark, root))
    ranked = prod.ranked_area_products(counts, _products(spark, root))
    return ranked.select("area", "product_id", "product_name", "click_count", "rank")


def category_city_share_remarks(spark: SparkSession, root: str) -> DataFrame:
    return prod.category_city_share_remarks(_actions(spark, root), _cities(spark, root))


# Profile filters of the standard profile cohort: two professions, one gender
# and three action cities.
PROFILE_PROFESSIONALS = ("engineer", "teacher")
PROFILE_GENDERS = ("female",)
PROFILE_CITY_IDS = (3, 5, 8)


def cohort_profile_filters(spark: SparkSession, root: str) -> DataFrame:
    rows = coh.cohort_profile_actions(
        _actions(spark, root),
        _users(spark, root),
        professionals=PROFILE_PROFESSIONALS,
        genders=PROFILE_GENDERS,
        city_ids=PROFILE_CITY_IDS,
    )
    return rows.select("date", "user_id", "session_id", "city_id", "click_category_id")


def sessions_with_keywords(spark: SparkSession, root: str) -> DataFrame:
    return ses.sessions_with_keywords(_actions(spark, root))


def sessions_with_categories(spark: SparkSession, root: str) -> DataFrame:
    return ses.sessions_with_categories(_actions(spark, root))


def page_flow_conversion(spark: SparkSession, root: str) -> DataFrame:
    return ses.page_flow_conversion(_actions(spark, root))


def request_conditions_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_conditions(read_table(spark, root, "report_requests"))


def category_reports_per_request(spark: SparkSession, root: str) -> DataFrame:
    return requests.category_reports_per_request(
        read_table(spark, root, "report_requests"), _actions(spark, root), _users(spark, root)
    )


def category_reports_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    return requests.category_reports_with_profiles(
        read_table(spark, root, "report_requests"), _actions(spark, root), _users(spark, root)
    )


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.user_retention(_actions(spark, root))


def daily_site_report(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.daily_site_report(_actions(spark, root))


def session_funnel_by_area(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.session_funnel_by_area(_actions(spark, root), _cities(spark, root))


def search_keyword_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.search_keyword_outcomes(_actions(spark, root))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.related_products(_actions(spark, root))


def traffic_by_level(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.traffic_by_level(_actions(spark, root), _cities(spark, root))


def unpaid_order_reminders(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.unpaid_orders(_actions(spark, root))


def daily_category_update(spark: SparkSession, root: str) -> DataFrame:
    """Every date loaded one after the other, as night after night would, and the last one once more."""
    actions, store = _actions(spark, root), fresh_location(spark, "daily-categories")
    dates = [r.date for r in actions.where(ingest.valid_day()).select("date").distinct().orderBy("date").collect()]  # a row per day
    for date in [*dates, *dates[-1:]]:
        daily_categories.load_date(actions, date, store)
    return daily_categories.daily_category_counts(spark, store)


def page_flow_per_request(spark: SparkSession, root: str) -> DataFrame:
    return requests.page_flow_per_request(
        read_table(spark, root, "report_requests"), _actions(spark, root), _users(spark, root)
    )


def category_report_job(spark: SparkSession, root: str, task_id: str | None = None) -> DataFrame:
    """Run the nightly category report into fresh report tables; returns the category rows."""
    out = fresh_location(spark, "category-report")
    return reports.category_report_job(
        spark,
        _actions(spark, root),
        _users(spark, root),
        category_target=f"{out}/category_top10",
        session_target=f"{out}/top10_cid_top10_sid_count",
        task_id=task_id,
    )


def area_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_location(spark, "area-report")
    return reports.area_top_products_job(
        spark, _actions(spark, root), _cities(spark, root), _products(spark, root), f"{out}/area_product_top3_info"
    )


def nightly_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Everything that runs at night, from raw tables to stored reports; returns the rows written per table."""
    return nightly.nightly_run(spark, root, fresh_location(spark, "nightly"))


def ingest_visit_actions(spark: SparkSession, root: str) -> DataFrame:
    """Loads into the catalog tables ``user_visit_action`` and ``user_visit_action_quarantine``."""
    location = fresh_location(spark, "ingest-actions")
    return ingest.ingest_visit_actions(
        spark, _actions(spark, root), "user_visit_action", "user_visit_action_quarantine", location
    )


def ingest_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Loads into the catalog tables ``user_info``, ``product_info`` and ``city_info``."""
    return ingest.ingest_dimensions(
        spark,
        _users(spark, root),
        _products(spark, root),
        _cities(spark, root),
        {name: name for name in ("user_info", "product_info", "city_info")},
        fresh_location(spark, "ingest-dimensions"),
    )
