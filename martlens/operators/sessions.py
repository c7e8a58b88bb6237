"""Session-level analyses: keyword and category matches, page-flow conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import normalized_text

DEFAULT_KEYWORDS = ("phone case", "机械键盘")
DEFAULT_CATEGORY_IDS = (3, 7, 11)
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def sessions_with_keywords(actions: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Sessions with a search equal to a keyword, both trimmed and lower-cased.

    Inner blanks and accents count as written; NULL never matches. The
    keyword list is small and is compared with ``isin``.
    """
    wanted = sorted({k.strip().lower() for k in keywords if k is not None})
    matched = actions.where(F.coalesce(normalized_text("search_keyword").isin(wanted), F.lit(False)))
    return matched.groupBy("session_id").agg(F.count(F.lit(1)).alias("matched_searches"))


def sessions_with_categories(
    actions: DataFrame, category_ids: Sequence[int] = DEFAULT_CATEGORY_IDS
) -> DataFrame:
    """Sessions that clicked a listed category; -1 and NULL never match."""
    ids = [int(c) for c in category_ids if int(c) != -1]
    matched = actions.where(F.coalesce(F.col("click_category_id").isin(ids), F.lit(False)))
    return matched.groupBy("session_id").agg(F.count(F.lit(1)).alias("matched_clicks"))


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int, int]]:
    """Adjacent (position, from, to) pairs of a page path, positions from 1."""
    pages = [int(p) for p in flow]
    return [(i + 1, pages[i], pages[i + 1]) for i in range(len(pages) - 1)]


# Characters of action_time that name its hour bucket ("yyyy-MM-dd HH").
HOUR_PREFIX = 13


def next_page(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each action with the page of the next action in its session.

    Sessions are ordered by action time, then page; repeated rows are
    separate actions. A very long session is not sorted in one task: the
    ordering runs per (session, hour of action_time), and the last action of
    each hour takes the first page of the session's next active hour. The
    hour is a prefix of the sort key, so the result equals one ordering of
    the whole session.
    """
    keys = [*by, "session_id"]
    rows = actions.select(*keys, "action_time", "page_id").withColumn(
        "hour", F.substring("action_time", 1, HOUR_PREFIX)
    )
    in_hour = Window.partitionBy(*keys, "hour").orderBy("action_time", "page_id")
    stepped = rows.withColumn("next_in_hour", F.lead("page_id").over(in_hour))
    first = F.min(F.struct("action_time", "page_id"))["page_id"]
    firsts = rows.groupBy(*keys, "hour").agg(first.alias("first_page"))
    following = firsts.withColumn(
        "next_hour_page", F.lead("first_page").over(Window.partitionBy(*keys).orderBy("hour"))
    ).select(*keys, "hour", "next_hour_page")
    joined = stepped.join(following, [*keys, "hour"], "left")
    return joined.select(
        *keys,
        "page_id",
        F.coalesce(F.col("next_in_hour"), F.col("next_hour_page")).alias("next_page_id"),
    )


def page_flow_from_steps(
    steps: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Visits and jumps per flow pair from (by..., page_id, next_page_id) steps.

    ``pairs`` has (by..., position, from_page, to_page). Steps are first
    reduced to counts per (page, next page), so the join to the pairs is
    small.
    """
    per_step = steps.groupBy(*by, F.col("page_id").alias("from_page"), "next_page_id").agg(F.count(F.lit(1)).alias("n"))
    jumped = F.when(F.col("next_page_id") == F.col("to_page"), F.col("n"))
    counts = (
        pairs.join(per_step, [*by, "from_page"], "left")
        .groupBy(*by, "position", "from_page", "to_page")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("visits"), F.coalesce(F.sum(jumped), F.lit(0)).alias("jumps"))
    )
    return counts.withColumn("rate", F.when(F.col("visits") > 0, F.col("jumps") / F.col("visits")))


def page_flow_conversion(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Single-step conversion rates along a target page path."""
    spark = actions.sparkSession
    pairs = spark.createDataFrame(
        flow_pairs(flow), "position int, from_page long, to_page long"
    )
    pages = sorted({int(p) for p in flow})
    steps = next_page(actions).where(F.col("page_id").isin(pages))
    return page_flow_from_steps(steps, pairs, ())
