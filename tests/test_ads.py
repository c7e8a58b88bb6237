"""Click-log parsing and the blacklist rule, against hand rows and a brute-force loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from martlens.operators import ads
from martlens.schemas import AD_BLACKLIST, ADS_LOG

DAY26 = 1543190400000  # 2018-11-26 00:00 UTC
DAY27 = 1543276800000  # 2018-11-27 00:00 UTC
EPOCH = dt.datetime(2018, 11, 26, tzinfo=dt.timezone.utc)


def _log(spark, batches):
    """Records from (batch, line, times) triples; batch b arrives in its own 5-second window."""
    rows, offset = [], 0
    for batch, line, times in batches:
        for _ in range(times):
            arrival = EPOCH + dt.timedelta(seconds=5 * batch + 1)
            rows.append((0, offset, arrival, line))
            offset += 1
    return spark.createDataFrame(rows, ADS_LOG)


# Made-up click lines for the test: (arrival batch, line, copies).
FEEDBACK = [
    (0, f"{DAY26} 华北 北京 1 1", 2),
    (0, f"{DAY26} 华北 天津 2 1", 2),
    (0, f"{DAY26} 华北 天津 2 2", 2),
    (1, f"{DAY26} 华北 北京 1 1", 2),
    (1, f"{DAY27} 华北 天津 2 1", 1),
    (2, f"{DAY27} 华北 北京 1 2", 1),
    (2, f"{DAY26} 华北 天津 2 1", 1),
    (3, f"{DAY27} 华北 天津 2 3", 1),
    (3, f"{DAY26} 华北 北京 3 3", 1),
    (3, f"{DAY26} 华北 北京 3 4", 1),
]


def test_feedback_loop_threshold_three(spark):
    log = _log(spark, FEEDBACK)
    base = int(EPOCH.timestamp() * 1_000_000) // 5_000_000
    clicks = ads.parse_ads_log(log)
    empty = spark.createDataFrame([], AD_BLACKLIST)
    bans = {r.user_id: r.ban_batch - base for r in ads.ban_events(clicks, 3).collect()}
    assert bans == {"1": 1, "2": 2}
    replayed = ads.replay_admission(clicks, empty, 3)
    admitted = ads.admitted_clicks(replayed)
    assert admitted.count() == 12
    totals = {
        (str(r.day), r.city, r.ads_id): r.click_count for r in ads.ad_click_totals(admitted).collect()
    }
    assert totals == {
        ("2018-11-26", "北京", "1"): 4,
        ("2018-11-26", "北京", "3"): 1,
        ("2018-11-26", "北京", "4"): 1,
        ("2018-11-26", "天津", "1"): 3,
        ("2018-11-26", "天津", "2"): 2,
        ("2018-11-27", "天津", "1"): 1,
    }
    top = ads.area_top_ads(ads.area_ad_totals(ads.ad_click_totals(admitted)))
    json_rows = {str(r.day): r.top_ads for r in ads.area_top_ads_json(top).collect()}
    assert json_rows == {"2018-11-26": '[{"1":7},{"2":2},{"3":1}]', "2018-11-27": '[{"1":1}]'}


def test_pre_listed_users_are_exact_text(spark):
    log = _log(spark, [(0, f"{DAY26} a c 4711 1", 1), (0, f"{DAY26} a c 5 1", 1)])
    listed = spark.createDataFrame([(" 4711",), ("5",)], AD_BLACKLIST)
    kept = ads.drop_listed_users(ads.parse_ads_log(log), listed)
    assert [r.user_id for r in kept.collect()] == ["4711"]


def test_parsing_rules(spark):
    # Made-up log lines for the test, including deliberately broken ones.
    lines = [
        f"{DAY27 - 1} 华北 北京 1 1",
        f"{DAY27} 华北 北京 1 1 extra",
        f"{DAY27} 华北 北京 1",
        "abc 华北 北京 1 1",
        "",
        f"{DAY27}\t华北\t北京\t1\t1",
        f"{DAY27}  华北 北京 1 1",
    ]
    rows = [(0, i, EPOCH, v) for i, v in enumerate(lines)]
    log = spark.createDataFrame(rows + [rows[0]], ADS_LOG)  # the first record is delivered twice
    clicks = {r.kafka_offset: r for r in ads.parse_ads_log(log).collect()}
    assert sorted(clicks) == [0, 1, 6]
    assert str(clicks[0].day) == "2018-11-26" and str(clicks[1].day) == "2018-11-27"
    assert (clicks[6].area, clicks[6].city, clicks[6].user_id, clicks[6].ads_id) == ("", "华北", "北京", "1")
    rejects = {r.kafka_offset: r.reason for r in ads.ads_log_rejects(log).collect()}
    assert rejects == {2: "too_few_fields", 3: "bad_time", 4: "too_few_fields", 5: "too_few_fields"}


def _brute_force(records, listed, threshold):
    """Batch-by-batch loop: filter by the current list, count, then ban."""
    banned = set(listed)
    counters = defaultdict(int)
    admitted = set()
    for batch in sorted({r[0] for r in records}):
        rows = [r for r in records if r[0] == batch and r[2] not in banned]
        for _, key, user, day, ad in rows:
            admitted.add(key)
            counters[(day, user, ad)] += 1
        for (day, user, ad), n in counters.items():
            if n >= threshold:
                banned.add(user)
    return admitted


def test_closed_form_equals_batch_loop(spark):
    rng = random.Random(7)
    lines, records = [], []
    for offset in range(600):
        batch = rng.randrange(40)
        user = str(rng.choice([1, 2, 2, 2, 3, 4, 5]))
        ad = str(rng.choice([1, 7, 7]))
        day = DAY26 + rng.choice([0, 0, 86_400_000])
        arrival = EPOCH + dt.timedelta(seconds=5 * batch + 2)
        lines.append((offset % 3, offset, arrival, f"{day} x y {user} {ad}"))
        records.append((batch, (offset % 3, offset), user, day, ad))
    log = spark.createDataFrame(lines, ADS_LOG)
    listed = spark.createDataFrame([("5",)], AD_BLACKLIST)
    got = {
        (r.kafka_partition, r.kafka_offset)
        for r in ads.admitted_clicks(ads.replay_admission(ads.parse_ads_log(log), listed, 9)).collect()
    }
    assert got == _brute_force(records, {"5"}, 9)


def test_a_line_is_split_once(spark):
    log = spark.createDataFrame([], ADS_LOG)
    for found in (ads.parse_lines(log), ads.reject_lines(log)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
