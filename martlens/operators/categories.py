"""Category rankings: classify actions, count per category, rank, and find top sessions.

An action row has no tag column. It is a click when ``click_category_id`` is
set (not -1 or NULL); else an order when its order list holds an id; else a
payment when its pay list does; otherwise it counts for nothing. Lists are
comma separated; tokens are trimmed, empty tokens dropped and repeats
counted, so ``2,2,3,`` lists category 2 twice.

All three counts come from one pass over the actions: one row per touched
category is generated with ``explode`` and reduced with conditional counts,
partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import listed_ids, split_ids
from martlens.operators.ranking import top_n, top_n_per_group

CLICK, ORDER, PAY, NONE = "click", "order", "pay", "none"


def is_click() -> Column:
    return F.coalesce(F.col("click_category_id") != F.lit(-1), F.lit(False))


def action_kind() -> Column:
    """click, order, pay or none, by the first rule that matches."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(F.size(split_ids("order_category_ids")) > 0, F.lit(ORDER))
        .when(F.size(split_ids("pay_category_ids")) > 0, F.lit(PAY))
        .otherwise(F.lit(NONE))
    )


def classify_actions(actions: DataFrame) -> DataFrame:
    """One row per action with its tag."""
    return actions.select("session_id", "user_id", "date", action_kind().alias("action"))


def touched_categories() -> Column:
    """The categories an action touches, as an array of ids (repeats kept)."""
    return (
        F.when(is_click(), F.array(F.col("click_category_id")))
        .when(F.size(split_ids("order_category_ids")) > 0, listed_ids("order_category_ids"))
        .when(F.size(split_ids("pay_category_ids")) > 0, listed_ids("pay_category_ids"))
        .otherwise(F.array().cast("array<long>"))
    )


def explode_categories(actions: DataFrame, keep: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """One row per category an action touches: the clicked one or each listed one."""
    return actions.select(
        *keep,
        action_kind().alias("action"),
        F.explode(touched_categories()).alias("category_id"),
    )


def _count_columns() -> list[Column]:
    return [
        F.count_if(F.col("action") == F.lit(CLICK)).alias("click_count"),
        F.count_if(F.col("action") == F.lit(ORDER)).alias("order_count"),
        F.count_if(F.col("action") == F.lit(PAY)).alias("pay_count"),
    ]


def category_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Click, order and pay counts per category (and per ``by`` columns)."""
    exploded = explode_categories(actions, keep=by)
    return exploded.groupBy(*by, "category_id").agg(*_count_columns())


def ranking_order() -> list[Column]:
    """Clicks, then orders, then payments, descending; then the id as text."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").cast("string").asc(),
    ]


def rank_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n categories of ``counts`` with most clicks, then orders, then payments."""
    ranked = top_n(counts, ranking_order(), n)
    return ranked.select("rank", "category_id", "click_count", "order_count", "pay_count")


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with most clicks, then orders, then payments; rank 1..n."""
    return rank_categories(category_counts(actions), n)


def rank_categories_per_day(counts: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(counts, ["date"], ranking_order(), n)
    return ranked.select("date", "rank", "category_id", "click_count", "order_count", "pay_count")


def top_categories_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The category ranking computed separately for each date value."""
    return rank_categories_per_day(category_counts(actions, by=("date",)), n)


def cohort_category_counts(actions: DataFrame, users: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Category counts over the actions of ``users``, reduced per user before the join.

    Joining per-user counts instead of raw actions keeps the join input to
    one row per (user, category) and removes the skew of a hot user, whose
    rows are combined map-side. A user listed twice still doubles its counts.
    """
    per_user = category_counts(actions, by=(*by, "user_id"))
    joined = per_user.join(users.select("user_id"), "user_id", "inner")
    return joined.groupBy(*by, "category_id").agg(
        F.sum("click_count").cast("long").alias("click_count"),
        F.sum("order_count").cast("long").alias("order_count"),
        F.sum("pay_count").cast("long").alias("pay_count"),
    )


def cohort_top_sessions(
    actions: DataFrame, users: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """Top sessions per listed category over the actions of ``users``, reduced before the join."""
    ids = F.broadcast(categories.select(F.col("category_id").alias("click_category_id")).distinct())
    clicks = actions.where(is_click()).join(ids, "click_category_id", "left_semi")
    per_user = clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_user.join(users.select("user_id"), "user_id", "inner")
    counts = joined.groupBy("category_id", "session_id").agg(F.sum("n").cast("long").alias("click_count"))
    ranked = top_n_per_group(
        counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], n
    )
    return ranked.select("category_id", "session_id", "click_count")


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Click rows per (category, session); session ids kept whole."""
    return (
        actions.where(is_click())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions(actions: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """For each category of ``categories``, the n sessions with most clicks in it.

    ``categories`` is a top-n list, so its size is bounded by n and it is
    broadcast into a semi-join that filters click rows before they are
    counted and shuffled. Ties are broken by session id and cut at n.
    """
    ids = F.broadcast(categories.select(F.col("category_id").alias("click_category_id")).distinct())
    clicks = actions.where(is_click()).join(ids, "click_category_id", "left_semi")
    ranked = top_n_per_group(
        session_category_clicks(clicks), ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], n
    )
    return ranked.select("category_id", "session_id", "click_count")


def _ratio(numerator: str, divisor: str) -> Column:
    return F.when(F.col(divisor) > 0, F.col(numerator).cast("double") / F.col(divisor).cast("double"))


def category_funnel_rates(actions: DataFrame) -> DataFrame:
    """Per category: counts, orders per click and payments per order (NULL on a zero divisor)."""
    counts = category_counts(actions)
    return counts.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        _ratio("order_count", "click_count").alias("order_per_click"),
        _ratio("pay_count", "order_count").alias("pay_per_order"),
    )

