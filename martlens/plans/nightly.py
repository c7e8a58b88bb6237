"""One nightly run: raw shop tables in, stored copies and all batch reports out.

The actions with a real day and the three dimension tables replace their stored
copies; actions with a malformed day are set aside. The category and area
reports read these copies and append their rows to the report tables, the rows
of one run under one task id. Every count is taken while the rows are written,
so no table is read again to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlens.operators.categories import cohort_category_counts, cohort_top_sessions, rank_categories
from martlens.operators.cohort import (
    DEFAULT_END_AGE, DEFAULT_END_DATE, DEFAULT_START_AGE, DEFAULT_START_DATE, filter_ages, filter_dates,
)
from martlens.plans.ingest import valid_day
from martlens.plans.reports import area_top_products_sql, new_task_id, with_task_id
from martlens.session import fresh_location
from martlens.sources.sinks import append_rows, replace_table
from martlens.sources.tables import read_table

DIMENSIONS = ("user_info", "product_info", "city_info")


def nightly_run(
    spark: SparkSession, tables: str, store: str, report_target: str | None = None, start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE, start_age: int | None = DEFAULT_START_AGE, end_age: int | None = DEFAULT_END_AGE,
    jdbc_properties: dict[str, str] | None = None, n: int = 10, task_id: str | None = None,
) -> DataFrame:
    """Runs everything over the raw ``tables``; returns the rows written to each of the seven tables.

    The stored copies become catalog tables of their usual names, with their
    files below ``store``. Reports go to a ``jdbc:`` target, with
    ``jdbc_properties`` such as user and password, or to a folder each below
    ``report_target``, by default ``store``. The first failure ends the run.
    """
    target, task, written = report_target or store, task_id or new_task_id(), []

    def counted(name: str, rows: DataFrame) -> DataFrame:
        seen = Observation(name)
        written.append((name, seen))
        return rows.observe(seen, F.count(F.lit(1)).alias("rows"))

    def append(name: str, rows: DataFrame) -> None:
        append_rows(counted(name, rows), target if target.startswith("jdbc:") else f"{target}/{name}", jdbc_properties, table=name)

    raw = read_table(spark, tables, "user_visit_action")
    replace_table(raw.where(~valid_day()), "user_visit_action_quarantine", f"{store}/user_visit_action_quarantine")
    by_day = counted("user_visit_action", raw.where(valid_day())).hint("rebalance", "date")
    actions = replace_table(by_day, "user_visit_action", f"{store}/user_visit_action", ("date",))
    users, products, cities = (replace_table(counted(d, read_table(spark, tables, d)), d, f"{store}/{d}") for d in DIMENSIONS)

    cohort, people = filter_dates(actions, start_date, end_date), filter_ages(users, start_age, end_age)
    ranked = fresh_location(spark, "top-categories")  # ranked once, so that both reports name the same categories
    rank_categories(cohort_category_counts(cohort, people), n).drop("rank").write.parquet(ranked)
    top = spark.read.parquet(ranked)
    append("category_top10", with_task_id(top, task))
    append("top10_cid_top10_sid_count", with_task_id(cohort_top_sessions(cohort, people, top, n), task))
    append("area_product_top3_info", area_top_products_sql(spark, actions, cities, products))
    return spark.createDataFrame([(name, seen.get["rows"]) for name, seen in written], "table_name string, row_count long")
