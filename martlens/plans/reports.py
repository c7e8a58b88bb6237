"""Batch report jobs: the nightly category report and the daily area report.

Each job reads its inputs with fixed schemas, computes with the operators of
this package and appends its rows to a report table, either a relational
table over JDBC or a Parquet table path. Write errors are raised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.functions.shares import register_city_remark
from martlens.operators.categories import cohort_category_counts, cohort_top_sessions, rank_categories
from martlens.operators.cohort import (
    DEFAULT_END_AGE,
    DEFAULT_END_DATE,
    DEFAULT_START_AGE,
    DEFAULT_START_DATE,
    filter_ages,
    filter_dates,
)
from martlens.session import fresh_location
from martlens.sources.sinks import append_rows

CATEGORY_REPORT = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("pay_count", T.LongType()),
    ]
)
SESSION_REPORT = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)
AREA_REPORT = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("clickcount", T.LongType()),
        T.StructField("city_remark", T.StringType()),
    ]
)


def new_task_id() -> str:
    """One id per run, shared by every row the run writes."""
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Stamp every row with the run's id (one literal, not a per-row uuid())."""
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)


def category_report_job(
    spark: SparkSession,
    actions: DataFrame,
    users: DataFrame,
    category_target: str,
    session_target: str,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
    start_age: int | None = DEFAULT_START_AGE,
    end_age: int | None = DEFAULT_END_AGE,
    task_id: str | None = None,
    n: int = 10,
    legacy_ages: bool = False,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Top-n categories of a cohort and the top-n sessions of each, under one task id.

    ``jdbc_properties`` (user, password, driver) go with ``jdbc:`` targets.

    Both reports reduce actions per user before joining the cohort's users,
    so the hot users cost a few rows each. The category rows are appended
    first and read back, and the session report ranks sessions of exactly the
    stored categories. Returns the stored category rows of this run.
    """
    task = task_id or new_task_id()
    acts = filter_dates(actions, start_date, end_date)
    people = filter_ages(users, start_age, end_age, legacy_ages)
    top = with_task_id(
        rank_categories(cohort_category_counts(acts, people), n).drop("rank"), task
    )
    append_rows(top, category_target, jdbc_properties, table="category_top10")
    stored = read_report(spark, category_target, CATEGORY_REPORT, "category_top10", jdbc_properties).where(
        F.col("task_id") == F.lit(task)
    )
    sessions = with_task_id(cohort_top_sessions(acts, people, stored, n), task)
    append_rows(sessions, session_target, jdbc_properties, table="top10_cid_top10_sid_count")
    return stored


def read_report(
    spark: SparkSession, target: str, schema: T.StructType, table: str, jdbc_properties: dict[str, str] | None = None
) -> DataFrame:
    if target.startswith("jdbc:"):
        return spark.read.jdbc(target, table, properties=jdbc_properties or {})
    return spark.read.schema(schema).parquet(target)


# Area report as SQL over the views ``report_actions``, ``report_cities`` and
# ``report_products``, with the ``city_remark`` SQL function. Clicks on real
# products are counted per (area, product, city) once, and the cities of each
# (area, product) make its remark; ranks are dense and kept up to n with ties;
# names are joined after ranking.
AREA_TOP_PRODUCTS_SQL = """
WITH clicks AS (
  SELECT c.area, a.click_product_id AS product_id, coalesce(c.city_name, 'unknown') AS label
  FROM report_actions a JOIN report_cities c ON a.city_id = c.city_id
  WHERE a.click_product_id > 0
), city_counts AS (
  SELECT area, product_id, label, count(*) AS n FROM clicks GROUP BY area, product_id, label
), summary AS (
  SELECT area, product_id, sum(n) AS click_count, city_remark(collect_list(struct(label, n))) AS city_remark
  FROM city_counts GROUP BY area, product_id
), ranked AS (
  SELECT * FROM (
    SELECT *, dense_rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rnk FROM summary)
  WHERE rnk <= {n}
)
SELECT r.area, p.product_name, r.click_count AS clickcount, r.city_remark
FROM ranked r JOIN report_products p ON r.product_id = p.product_id
"""


def area_top_products_sql(
    spark: SparkSession, actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """The area report written in SQL, using the registered ``city_remark`` function."""
    register_city_remark(spark)
    actions.select("click_product_id", "city_id").createOrReplaceTempView("report_actions")
    cities.select("city_id", "city_name", "area").createOrReplaceTempView("report_cities")
    products.select("product_id", "product_name").createOrReplaceTempView("report_products")
    return spark.sql(AREA_TOP_PRODUCTS_SQL.format(n=int(n)))


def area_top_products_job(
    spark: SparkSession,
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    target: str,
    n: int = 3,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append each area's top products with a city remark to the area report table.

    Takes no cohort arguments: every date and user counts. Returns the rows
    of this run; the table, which has no run id, keeps those of earlier ones.
    ``jdbc_properties`` (user, password, driver) go with a ``jdbc:`` target.
    """
    rows = area_top_products_sql(spark, actions, cities, products, n)
    run = fresh_location(spark, "area-report-run")
    rows.write.parquet(run)
    rows = spark.read.schema(AREA_REPORT).parquet(run)
    append_rows(rows, target, jdbc_properties, table="area_product_top3_info")
    return rows
