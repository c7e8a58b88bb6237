"""The click stream under conditions that production brings. All click lines are made up."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from martlens.operators import ads
from martlens.schemas import AD_BLACKLIST, ADS_LOG
from martlens.session import fresh_location
from martlens.streaming import clicks_stream
from martlens.streaming.source import highest_offsets, read_file_click_stream

START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
MILLIS = int(START.timestamp() * 1000)


def click(offset, seconds, user="1", ad="9", partition=0, time=MILLIS):
    return (partition, offset, START + dt.timedelta(seconds=seconds), f"{time} east town {user} {ad}")


@pytest.fixture
def topic(spark):
    """Delivers records, then runs a stage over what is available."""
    folder = fresh_location(spark, "topic")

    def deliver(records, run):
        spark.createDataFrame(records, ADS_LOG).repartition(2).write.mode("append").parquet(folder)
        run(read_file_click_stream(spark, folder))

    return deliver


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_equal_to_backfill(spark, job, clicks):
    """Every table of the job equals what the batch operators find in the whole log."""
    parsed = ads.parse_ads_log(spark.createDataFrame(clicks, ADS_LOG))
    expected = ads.admitted_clicks(ads.replay_admission(parsed, spark.createDataFrame([], AD_BLACKLIST), 3))
    totals = ads.ad_click_totals(expected)
    assert rows(job.admitted().select(ads.RECORD_KEY)) == rows(expected.select(ads.RECORD_KEY))
    assert rows(job.totals()) == rows(totals)
    assert rows(job.counters()) == rows(ads.daily_user_ad_clicks(expected))
    bans = ads.ban_events(parsed, 3)
    assert rows(job.bans()) == rows(bans)
    assert rows(job.blacklist()) == rows(bans.select("user_id"))
    assert rows(job.rankings()) == rows(ads.area_top_ads(ads.area_ad_totals(totals)))


def test_late_partitions_lose_nothing_and_redelivery_adds_nothing(spark, topic):
    out = fresh_location(spark, "dedup")
    run = lambda stream: clicks_stream.run_dedup(stream, out)
    first = [click(i, 3 * 3600 + i, partition=0) for i in range(4)]
    late = [click(i, i, partition=1) for i in range(4)]
    for part in (first, late, first + late, [click(4, 9, partition=1), click(4, 9, partition=1)]):
        topic(part, run)
    assert clicks_stream.read_records(spark, out).count() == 9


def test_a_time_beyond_the_calendar_is_set_aside(spark, topic):
    out = fresh_location(spark, "parse")
    records = [click(0, 0), click(1, 1, time=1_772_323_205_663_000_000), click(2, 2, time=253_402_300_799_999)]
    topic(records, lambda stream: clicks_stream.run_parse(stream, out))
    assert [r.kafka_offset for r in clicks_stream.read_parsed(spark, out).orderBy("kafka_offset").collect()] == [0, 2]
    assert rows(clicks_stream.read_rejects(spark, out).select("kafka_offset", "reason")) == [(1, "bad_time")]
    log = spark.createDataFrame(records, ADS_LOG)
    assert ads.parse_ads_log(log).count() == 2 and ads.ads_log_rejects(log).count() == 1


def test_the_filter_reads_the_blacklist_anew_for_every_batch(spark, topic):
    shared, out = fresh_location(spark, "shared"), fresh_location(spark, "out")
    add = lambda user: spark.createDataFrame([(user,)], AD_BLACKLIST).write.mode("append").parquet(shared)
    run = lambda stream: clicks_stream.run_drop_listed(stream, lambda: spark.read.schema(AD_BLACKLIST).parquet(shared), out)
    add("7")
    topic([click(0, 0, user="1"), click(1, 1, user="7")], run)
    add("1")
    topic([click(2, 6, user="1"), click(3, 7, user="2")], run)
    assert rows(clicks_stream.read_unlisted(spark, out).select("kafka_offset")) == [(0,), (3,)]


def test_starting_at_the_latest_offsets_goes_by_partition(spark, topic):
    """Partition 1 lags: its new records are older than what partition 0 had before the start."""
    out = fresh_location(spark, "latest")
    before = [click(0, 100), click(1, 101), click(0, 5, partition=1)]
    marks = highest_offsets(spark.createDataFrame(before, ADS_LOG))
    run = lambda stream: clicks_stream.run_parse(stream, out, start_after=marks)
    topic(before, run)
    topic([click(2, 102), click(1, 6, partition=1), click(0, 7, partition=2)], run)
    found = clicks_stream.read_parsed(spark, out).select("kafka_partition", "kafka_offset")
    assert rows(found) == [(0, 2), (1, 1), (2, 0)]
