"""Area product rankings with a city share remark.

Product clicks (a product id above 0) are joined to their city, counted per
(area, product, city) once, and everything else is derived from those
counts: clicks per (area, product), the dense top-3 per area, and the city
remark. Product names are joined only after ranking, so a product missing
from the dimension takes its rank and then disappears, and a product listed
twice gives two rows. A NULL area is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.shares import UNKNOWN_LABEL
from martlens.operators.joins import broadcast_if_small
from martlens.operators.ranking import dense_top_per_group
from martlens.operators.shares import label_counts, share_summary

# The city dimension is broadcast only when it has at most this many rows.
CITY_BROADCAST_ROWS = 100_000


def product_clicks(actions: DataFrame) -> DataFrame:
    """Clicks on a real product: ``click_product_id > 0`` (NULL, 0 and -1 excluded)."""
    return actions.where(F.col("click_product_id") > 0)


def with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join on city_id adding city_name and area; NULL or unknown cities drop."""
    dim = broadcast_if_small(cities.select("city_id", "city_name", "area"), CITY_BROADCAST_ROWS)
    return actions.join(dim, "city_id", "inner")


def actions_with_city(actions: DataFrame, cities: DataFrame) -> DataFrame:
    return with_city(
        actions.select("session_id", "user_id", "date", "click_product_id", "city_id"), cities
    ).select("session_id", "user_id", "date", "click_product_id", "city_id", "city_name", "area")


def product_city_counts(actions: DataFrame, cities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Product clicks per (by..., area, product_id, city label)."""
    clicks = with_city(
        product_clicks(actions).select(*by, "click_product_id", "city_id"), cities
    ).withColumnRenamed("click_product_id", "product_id")
    return label_counts(clicks, [*by, "area", "product_id"], F.col("city_name"))


def cohort_product_city_counts(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Product clicks per (area, product_id, city label) over the actions of ``users``.

    Clicks are reduced per (user, city, product) before the join to users, so
    a hot user adds a few rows to the join instead of all of their clicks.
    """
    per_user = (
        product_clicks(actions)
        .groupBy("user_id", "city_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    joined = with_city(per_user.join(users.select("user_id"), "user_id", "inner"), cities)
    return joined.groupBy(
        "area", "product_id", F.coalesce(F.col("city_name"), F.lit(UNKNOWN_LABEL)).alias("label")
    ).agg(F.sum("w").cast("long").alias("n"))


def area_product_clicks(city_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clicks per (by..., area, product) from the per-city counts."""
    return city_counts.groupBy(*by, "area", "product_id").agg(F.sum("n").cast("long").alias("click_count"))


def product_city_share_remarks(city_counts: DataFrame) -> DataFrame:
    """Every (area, product) with its total clicks and city share remark."""
    return share_summary(city_counts, ["area", "product_id"])


def ranked_area_products(
    city_counts: DataFrame, products: DataFrame, n: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Products in each area's n highest click counts (dense rank), then named."""
    per_product = area_product_clicks(city_counts, by)
    ranked = dense_top_per_group(
        per_product, [*by, "area"], [F.col("click_count").desc()], n
    )
    names = products.select("product_id", "product_name")
    return ranked.join(names, "product_id", "inner")


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Each area's top-n products by clicks, named, with rank and city share remark.

    One window pass over the per-city counts yields every (area, product)
    total and remark; the dense ranking then runs on those totals and the
    names are joined last.
    """
    counts = product_city_counts(actions, cities)
    summary = share_summary(counts, ["area", "product_id"], total_col="click_count")
    ranked = dense_top_per_group(summary, ["area"], [F.col("click_count").desc()], n)
    named = ranked.join(products.select("product_id", "product_name"), "product_id", "inner")
    return named.select("area", "product_id", "product_name", "click_count", "rank", "city_remark")


def area_top_products_per_day(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """The area product ranking computed separately for every date value."""
    counts = product_city_counts(actions, cities, by=("date",))
    ranked = ranked_area_products(counts, products, n, by=("date",))
    return ranked.select("date", "area", "product_id", "product_name", "click_count", "rank")


def category_city_counts(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Click rows per (category, city label)."""
    clicks = actions.where(F.coalesce(F.col("click_category_id") != F.lit(-1), F.lit(False)))
    joined = with_city(clicks.select(F.col("click_category_id").alias("category_id"), "city_id"), cities)
    return label_counts(joined, ["category_id"], F.col("city_name"))


def category_city_share_remarks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    return share_summary(category_city_counts(actions, cities), ["category_id"])
