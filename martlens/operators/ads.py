"""Ad-click analytics: parsing the click log, the blacklist rule, totals and rankings.

The click topic delivers one text line per click, ``epoch_ms area city user
ads``, split at single blanks. A user is banned from ad counting once their
clicks on one ad in one day reach a threshold; the ban is permanent, covers
all ads and days, and takes effect from the next arrival batch (the batch
that crosses the threshold counts in full).

Because no click of a user is dropped before the ban, the feedback loop has
a closed form that needs no iteration: a user's ban batch is the first batch
in which any running (day, ad) count, over the unfiltered clicks, reaches
the threshold, and a click is admitted when its batch is not later than
that. Every operator here is a plain DataFrame transformation, so the same
code serves backfills over a stored log and each micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import LAST_MILLIS, arrival_batch, event_day, ranked_json, utc_day
from martlens.operators.joins import broadcast_if_small
from martlens.operators.ranking import top_n_per_group
from martlens.sources.sinks import key_value_view

DEFAULT_THRESHOLD = 100
RECORD_KEY = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "event_ms",
    "day",
    "area",
    "city",
    "user_id",
    "ads_id",
]
# Rejection reasons for unparseable log lines.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"


def _split_fields(log: DataFrame) -> DataFrame:
    # An exploded array of one is computed once; a plain column would be split anew wherever the fields are used.
    log = log.select("*", F.explode(F.array(F.split("value", " ", -1))).alias("__fields"))
    fields = F.col("__fields")
    first = F.get(fields, 0)
    n = F.coalesce(F.size(fields), F.lit(0))
    number = F.when(first.rlike("^[0-9]+$"), first.try_cast("long"))
    millis = F.when(number <= LAST_MILLIS, number)
    reason = (
        F.when(n < 5, F.lit(TOO_FEW_FIELDS))
        .when(millis.isNull(), F.lit(BAD_TIME))
    )
    return log.select(
        "*",
        millis.alias("event_ms"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ads_id"),
        reason.alias("reason"),
    ).drop("__fields")


def parse_lines(log: DataFrame) -> DataFrame:
    """Typed clicks of the valid lines of ``log``, keeping arrival time and batch.

    A line is valid with five or more fields and a decimal-integer first field
    (epoch milliseconds up to the year 9999); extra fields are ignored. Blanks are not trimmed, so
    a doubled blank shifts the fields and a tab-separated line is invalid.
    """
    parsed = _split_fields(log).where(F.col("reason").isNull())
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "event_ms",
        event_day(F.col("event_ms")).alias("day"),
        "area",
        "city",
        "user_id",
        "ads_id",
        "broker_time",
        arrival_batch("broker_time").alias("batch"),
    )


def reject_lines(log: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, unchanged, with the reason."""
    return (
        _split_fields(log)
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "kafka_offset", "value", "reason")
    )


def parse_ads_log(log: DataFrame) -> DataFrame:
    """Distinct valid clicks of a stored log, with arrival time and batch.

    Copies of a record are equal in every column, so lines are parsed first
    and the typed rows deduplicated with a hash aggregate: the shuffle
    carries the parsed fields, not the raw lines and their junk tails.
    """
    return parse_lines(log).distinct()


def ads_log_rejects(log: DataFrame) -> DataFrame:
    """Distinct unparseable records of a stored log, with the reason."""
    return reject_lines(log).distinct()


def daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user, ad)."""
    return clicks.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("click_count"))


def over_threshold(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Counters that reached the threshold (reaching it is enough)."""
    return counts.where(F.col("click_count") >= F.lit(threshold))


def listed_users(blacklist: DataFrame) -> DataFrame:
    """Distinct user ids of a stored blacklist, exactly as stored."""
    return blacklist.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def drop_listed_users(clicks: DataFrame, blacklist: DataFrame, check_size: bool = True) -> DataFrame:
    """Clicks whose user id is not on ``blacklist`` (exact text, no trimming).

    With ``check_size`` the list is broadcast after a bounded count proves it
    small; without, the planner decides from file sizes and runtime stats.
    """
    listed = listed_users(blacklist)
    return clicks.join(broadcast_if_small(listed) if check_size else listed, "user_id", "left_anti")


def ban_events(
    clicks: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """First batch in which each user's running (day, ad) count reaches the threshold.

    ``clicks`` must hold every click of the users concerned (none filtered by
    a ban yet); ``prior_counts`` (day, user_id, ads_id, click_count) adds
    counts from earlier batches, as a stream keeps them. Counts are first
    reduced per (user, day, ad, batch), so a hot user costs one row per
    batch, not one per click. Returns user_id, ban_batch and the smallest
    (day, ads_id) that reached the threshold in that batch.
    """
    per_batch = clicks.groupBy("user_id", "day", "ads_id", "batch").agg(F.count(F.lit(1)).alias("n"))
    if prior_counts is not None:
        per_batch = per_batch.join(
            prior_counts.select("user_id", "day", "ads_id", F.col("click_count").alias("prior")),
            ["user_id", "day", "ads_id"],
            "left",
        )
        start = F.coalesce(F.col("prior"), F.lit(0))
    else:
        start = F.lit(0)
    w = (
        Window.partitionBy("user_id", "day", "ads_id")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_batch.withColumn("running", F.sum("n").over(w) + start)
    crossed = running.where(F.col("running") >= F.lit(threshold))
    first = top_n_per_group(crossed, ["user_id"], [F.col("batch"), F.col("day"), F.col("ads_id")], 1, "pos")
    return first.select("user_id", F.col("batch").alias("ban_batch"), "day", "ads_id")


def apply_bans(clicks: DataFrame, bans: DataFrame, lag_batches: int = 0) -> DataFrame:
    """Mark each click admitted unless its batch is later than its user's ban takes hold.

    With ``lag_batches`` = 0 a ban holds from the batch after it; a larger
    lag models batches that queue up and read an older blacklist.
    """
    b = bans.select("user_id", "ban_batch")
    out = clicks.join(b, "user_id", "left")
    admitted = F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch") + F.lit(lag_batches))
    return out.withColumn("admitted", admitted).drop("ban_batch")


def replay_admission(
    clicks: DataFrame,
    blacklist: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    lag_batches: int = 0,
) -> DataFrame:
    """Backfill of the streaming blacklist over stored clicks.

    Users already on ``blacklist`` are dropped; every other click is kept with
    its batch and whether the threshold rule admitted it.
    """
    # Parsed clicks always have a user. Saying so here gives the ban rule and the join below
    # equal inputs, so the deduplicated log is shuffled once and reused.
    kept = drop_listed_users(clicks.where(F.col("user_id").isNotNull()), blacklist)
    return apply_bans(kept, ban_events(kept, threshold), lag_batches)


def admitted_clicks(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("admitted")).drop("admitted")


def ad_click_totals(admitted: DataFrame) -> DataFrame:
    """Admitted clicks per (day, area, city, ad)."""
    return admitted.groupBy("day", "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_ad_totals(totals: DataFrame) -> DataFrame:
    """Click totals per (day, area, ad), summed over cities."""
    return totals.groupBy("day", "area", "ads_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def area_top_ads(area_totals: DataFrame, n: int = 3) -> DataFrame:
    """The n most-clicked ads per (day, area); ties by ad id as text, then cut."""
    ranked = top_n_per_group(
        area_totals, ["day", "area"], [F.col("click_count").desc(), F.col("ads_id").asc()], n
    )
    return ranked.select("day", "area", "rank", "ads_id", "click_count")


def area_top_ads_json(top: DataFrame) -> DataFrame:
    """Per (day, area) the ranked ads as JSON text, e.g. ``[{"7":120},{"3":55}]``."""
    grouped = top.groupBy("day", "area").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ads_id", "click_count"))).alias("ranked")
    )
    return grouped.select("day", "area", ranked_json(F.col("ranked")).alias("top_ads"))


def daily_area_map(ranked_json_rows: DataFrame) -> DataFrame:
    """One row per day mapping each area to its ranking JSON."""
    return ranked_json_rows.groupBy("day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("area", "top_ads")))).alias("areas")
    )


def merged_blacklist(blacklist: DataFrame, bans: DataFrame) -> DataFrame:
    """Distinct union of stored members (kept as stored) and newly banned users."""
    return listed_users(blacklist).unionByName(bans.select("user_id")).distinct()


def late_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks arriving after their own day ended, per event day and whole days late."""
    lateness = F.datediff(utc_day("broker_time"), F.col("day")).cast("int")
    return (
        clicks.withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") >= 1)
        .groupBy("day", "lateness_days")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def clicks_per_minute(admitted: DataFrame) -> DataFrame:
    """Admitted clicks per ad and minute of event time (UTC), for click-trend charts."""
    minute = F.timestamp_millis(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(60_000)))
    return admitted.groupBy("ads_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("click_count"))


def tag_clicks(clicks: DataFrame, blacklist: DataFrame, bans: DataFrame) -> DataFrame:
    """Every click with ``fate``: ``listed`` before the stream, ``banned`` by the rule, or ``admitted``."""
    listed = broadcast_if_small(listed_users(blacklist)).withColumn("is_listed", F.lit(True))
    tagged = apply_bans(clicks.join(listed, "user_id", "left"), bans)
    fate = F.when(F.col("is_listed"), "listed").when(~F.col("admitted"), "banned").otherwise("admitted")
    return tagged.withColumn("fate", fate).drop("is_listed", "admitted")


def blocked_clicks_by_reason(tagged: DataFrame) -> DataFrame:
    """Per day, blocked clicks split by why: listed before the stream, or banned by the rule."""
    return tagged.groupBy("day").agg(
        F.count_if(F.col("fate") == "listed").alias("pre_listed_clicks"),
        F.count_if(F.col("fate") == "banned").alias("rule_blocked_clicks"),
    )


def blocked_click_share(tagged: DataFrame) -> DataFrame:
    """Per day: all valid clicks, those the blacklist blocked, and the blocked share."""
    per_day = tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_clicks"), F.count_if(F.col("fate") != "admitted").alias("blocked_clicks")
    )
    return per_day.withColumn("blocked_share", F.col("blocked_clicks").cast("double") / F.col("total_clicks").cast("double"))


def _day_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def click_totals_key_values(totals: DataFrame) -> DataFrame:
    """Totals as hash entries: key ``day_area_city_ad_count``, field ``day:area:city:ad``."""
    return key_value_view(
        totals,
        F.lit("day_area_city_ad_count"),
        F.concat_ws(":", _day_text(F.col("day")), "area", "city", "ads_id"),
        F.col("click_count"),
    )


def blacklist_key_values(members: DataFrame) -> DataFrame:
    """Blacklist members as entries of the set ``blacklist``."""
    return key_value_view(members, F.lit("blacklist"), F.col("user_id"), F.lit(""))


def counter_key_values(counters: DataFrame) -> DataFrame:
    """Counters as hash entries: key ``user_click_ad:<day>``, field ``<user>_<ad>``."""
    return key_value_view(
        counters,
        F.concat(F.lit("user_click_ad:"), _day_text(F.col("day"))),
        F.concat_ws("_", "user_id", "ads_id"),
        F.col("click_count"),
    )


def ranking_key_values(ranked_json_rows: DataFrame) -> DataFrame:
    """Rankings as hash entries: key ``area_ads_top3:<day>``, field the area."""
    return key_value_view(
        ranked_json_rows,
        F.concat(F.lit("area_ads_top3:"), _day_text(F.col("day"))),
        F.col("area"),
        F.col("top_ads"),
    )
