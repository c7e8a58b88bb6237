"""Traffic levels, ad reach, session overlap and daily updates on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from martlens.operators import behaviour
from martlens.schemas import CITY_INFO, USER_VISIT_ACTION

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
MILLIS = int(DAY.timestamp() * 1000)
MINUTE = 60_000
CLICKS = "kafka_partition int, kafka_offset long, event_ms long, day date, user_id string, ads_id string"


def action(time, session="s", user=1, category=-1, orders=None, date="2026-03-05", city=1):
    return (date, user, session, 1, time, None, category, -1, orders, None, None, None, city)


def test_a_null_area_is_no_subtotal(spark):
    cities = spark.createDataFrame([(1, "A", "north"), (2, "B", None), (3, "C", None)], CITY_INFO)
    clicks = [action("x", f"s{c % 2}", c, 7, city=c) for c in (1, 2, 3)] + [action("x", "s0", 1, 7, city=9), action("x", "s0", 1, city=1)]
    rows = behaviour.traffic_by_level(spark.createDataFrame(clicks, USER_VISIT_ACTION), cities).where("all_categories").collect()
    found = {(r.place_level, r.area, r.city_id): (r.click_count, r.session_count, r.user_count) for r in rows}
    assert found == {
        ("all", None, None): (3, 2, 3), ("area", "north", None): (1, 1, 1), ("area", None, None): (2, 2, 2),
        ("city", "north", 1): (1, 1, 1), ("city", None, 2): (1, 1, 1), ("city", None, 3): (1, 1, 1),
    }


def test_distinct_visitors_of_all_levels_without_copying_them_per_level(spark):
    rng = random.Random(5)
    cities = [(c, str(c), rng.choice(["north", "south", None])) for c in range(6)] + [(5, "5", "west")]
    clicks = [action("x", rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, None]), rng.choice([7, 8]), city=rng.randrange(7)) for _ in range(60)]
    found = behaviour.traffic_by_level(spark.createDataFrame(clicks, USER_VISIT_ACTION), spark.createDataFrame(cities, CITY_INFO))
    expected = {}
    for click in clicks:
        for city, _, area in cities:
            if city == click[12]:
                for place in (("all", None, None), ("area", area, None), ("city", area, city)):
                    for category in (None, click[6]):
                        expected.setdefault((*place, category), []).append((click[2], click[1]))
    distinct = lambda values: len(set(values) - {None})
    assert {(r.place_level, r.area, r.city_id, r.category_id): (r.click_count, r.session_count, r.user_count) for r in found.collect()} == {
        group: (len(seen), *map(distinct, zip(*seen))) for group, seen in expected.items()
    }
    copied = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("session_id#" in line or "user_id#" in line for line in copied)
