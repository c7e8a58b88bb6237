"""Ad-click reports over a stored click log, one function per report.

Each function takes a session and the folder holding the tables and returns
a DataFrame. They are backfills of what the streaming job maintains: the
same blacklist rule in closed form over the whole log.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators import ad_effects, ads
from martlens.session import fresh_location
from martlens.sources.sinks import replace_table
from martlens.sources.tables import read_table


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return ads.parse_ads_log(read_table(spark, root, "ads_log"))


def _blacklist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_blacklist")


def _replayed(spark: SparkSession, root: str, threshold: int, lag_batches: int = 0) -> DataFrame:
    return ads.replay_admission(_clicks(spark, root), _blacklist(spark, root), threshold, lag_batches)


def _admitted(spark: SparkSession, root: str, threshold: int) -> DataFrame:
    return ads.admitted_clicks(_replayed(spark, root, threshold))


def _bans(spark: SparkSession, root: str, threshold: int) -> DataFrame:
    kept = ads.drop_listed_users(_clicks(spark, root), _blacklist(spark, root))
    return ads.ban_events(kept, threshold)


def _top_ads(spark: SparkSession, root: str, threshold: int) -> DataFrame:
    totals = ads.ad_click_totals(_admitted(spark, root, threshold))
    return ads.area_top_ads(ads.area_ad_totals(totals))


def parse_ads_log(spark: SparkSession, root: str) -> DataFrame:
    return _clicks(spark, root).select(*ads.CLICK_COLUMNS)


def ads_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ads.ads_log_rejects(read_table(spark, root, "ads_log"))


def daily_user_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    return ads.daily_user_ad_clicks(_clicks(spark, root))


def user_ad_pairs_over_threshold(
    spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD
) -> DataFrame:
    return ads.over_threshold(ads.daily_user_ad_clicks(_clicks(spark, root)), threshold)


def replay_ad_admission(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return _replayed(spark, root, threshold).select(
        "kafka_partition", "kafka_offset", "batch", "day", "user_id", "ads_id", "admitted"
    )


def ad_admission_with_stale_blacklist(
    spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD, queued_batches: int = 1
) -> DataFrame:
    """Admission when each batch reads a blacklist ``queued_batches`` batches old."""
    return _replayed(spark, root, threshold, queued_batches).select(
        "kafka_partition", "kafka_offset", "batch", "day", "user_id", "ads_id", "admitted"
    )


def banned_ad_users(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return _bans(spark, root, threshold)


def admitted_ad_clicks(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return _admitted(spark, root, threshold).select(*ads.CLICK_COLUMNS)


def batchwise_ad_admission(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return _admitted(spark, root, threshold).select(
        "kafka_partition", "kafka_offset", "batch", "user_id", "ads_id", "day"
    )


def ad_click_totals(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.ad_click_totals(_admitted(spark, root, threshold))


def daily_area_ad_totals(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.area_ad_totals(ads.ad_click_totals(_admitted(spark, root, threshold)))


def area_top_ads(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return _top_ads(spark, root, threshold)


def area_top_ads_json(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.area_top_ads_json(_top_ads(spark, root, threshold))


def daily_area_top_ads_map(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.daily_area_map(ads.area_top_ads_json(_top_ads(spark, root, threshold)))


def merged_blacklist(
    spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD, table: str | None = None
) -> DataFrame:
    """The merged blacklist, written back to the catalog table ``table`` and returned as stored.

    A ``table`` that exists already is the list that is extended; its first
    run, and a run without a name, start from the stored ``ad_blacklist``.
    """
    extended = table is not None and spark.catalog.tableExists(table)
    stored = spark.table(table) if extended else _blacklist(spark, root)
    table = table or f"ad_blacklist_{uuid.uuid4().hex[:12]}"
    merged = ads.merged_blacklist(stored, ads.ban_events(ads.drop_listed_users(_clicks(spark, root), stored), threshold))
    return replace_table(merged, table, fresh_location(spark, "blacklist"))


def drop_listed_users(spark: SparkSession, root: str) -> DataFrame:
    kept = ads.drop_listed_users(_clicks(spark, root), _blacklist(spark, root))
    return kept.select("kafka_partition", "kafka_offset", "day", "area", "city", "user_id", "ads_id")


def late_ad_click_counts(spark: SparkSession, root: str) -> DataFrame:
    return ads.late_click_counts(_clicks(spark, root))


def ad_clicks_per_minute(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Admitted clicks per ad and event-time minute: the click trend of every ad."""
    return ads.clicks_per_minute(_admitted(spark, root, threshold))


def _tagged(spark: SparkSession, root: str, threshold: int) -> DataFrame:
    """Listed users keep that reason whether or not the rule would ban them too, so the rule may see all clicks."""
    clicks = _clicks(spark, root).where(F.col("user_id").isNotNull())
    return ads.tag_clicks(clicks, _blacklist(spark, root), ads.ban_events(clicks, threshold))


def blocked_click_share(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.blocked_click_share(_tagged(spark, root, threshold))


def click_totals_key_values(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ads.click_totals_key_values(ads.ad_click_totals(_admitted(spark, root, threshold)))


def blacklist_key_values(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    merged = ads.merged_blacklist(_blacklist(spark, root), _bans(spark, root, threshold))
    return ads.blacklist_key_values(merged)


def counter_and_ranking_key_values(
    spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD
) -> DataFrame:
    admitted = _admitted(spark, root, threshold)
    counters = ads.counter_key_values(ads.daily_user_ad_clicks(admitted))
    top = ads.area_top_ads(ads.area_ad_totals(ads.ad_click_totals(admitted)))
    rankings = ads.ranking_key_values(ads.area_top_ads_json(top))
    return counters.unionByName(rankings)


def blocked_clicks_by_reason(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Per day, blocked clicks split by why: listed before the stream, or banned by the rule."""
    return ads.blocked_clicks_by_reason(_tagged(spark, root, threshold))


def ads_per_user_daily_reach(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    return ad_effects.daily_ad_reach(_clicks(spark, root), _blacklist(spark, root), threshold)


def ad_order_attribution(spark: SparkSession, root: str, window_hours: int = 24) -> DataFrame:
    actions = read_table(spark, root, "user_visit_action")
    return ad_effects.ad_order_attribution(_clicks(spark, root), actions, window_hours)


REACH_PERIODS = (("2026-03-30", "2026-03-30"), ("2026-03-24", "2026-03-30"), ("2026-03-01", "2026-03-30"))


def ad_reach_any_period(spark: SparkSession, root: str, periods: Sequence[tuple[str, str]] = REACH_PERIODS) -> DataFrame:
    """Distinct users per ad over any days; the log is read once, to store a summary per day and ad."""
    stored = fresh_location(spark, "ad-reach")
    ad_effects.reach_summaries(_clicks(spark, root)).write.partitionBy("day").parquet(stored)
    return ad_effects.reach_in_periods(spark.read.parquet(stored), periods)


def ads_during_shop_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ad_effects.ads_during_sessions(_clicks(spark, root), read_table(spark, root, "user_visit_action"))
