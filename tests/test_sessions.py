"""Next-page steps of long sessions equal a plain sort of each session."""

from __future__ import annotations

import random

from martlens.operators.sessions import next_page, page_flow_conversion
from martlens.schemas import USER_VISIT_ACTION


def _rows(n: int, seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        session = rng.choice(["long", "long", "long", "short", "x_1"])
        hour = rng.randrange(0, 30)
        t = f"2026-03-{1 + hour // 24:02d} {hour % 24:02d}:{rng.randrange(60):02d}:{rng.randrange(3):02d}"
        rows.append(("2026-03-01", 1, session, rng.randrange(1, 6), t, None, -1, -1, None, None, None, None, 1))
    return rows + rows[:20]  # repeated rows are separate actions


def _brute_force(rows):
    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append((r[4], r[3]))
    steps = []
    for session, acts in by_session.items():
        acts.sort()
        for i, (_, page) in enumerate(acts):
            steps.append((session, page, acts[i + 1][1] if i + 1 < len(acts) else None))
    return sorted(steps, key=repr)


def test_next_page_matches_a_sort(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = sorted(((r.session_id, r.page_id, r.next_page_id) for r in next_page(df).collect()), key=repr)
    assert got == _brute_force(rows)


def test_conversion_rates(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    steps = _brute_force(rows)
    out = {r.position: r for r in page_flow_conversion(df, (1, 2, 3)).collect()}
    visits = sum(1 for _, p, _ in steps if p == 1)
    jumps = sum(1 for _, p, q in steps if p == 1 and q == 2)
    assert (out[1].visits, out[1].jumps) == (visits, jumps)
    assert out[1].rate == jumps / visits


def _search(session, keyword, click=-1):
    return ("2026-03-01", 1, session, 1, "2026-03-01 00:00:00", keyword, click, -1, None, None, None, None, 1)


def test_keyword_and_category_matches(spark):
    from martlens.operators.sessions import sessions_with_categories, sessions_with_keywords

    # Made-up searches for the test.
    rows = [
        _search("a", " Phone Case"),
        _search("a", "PHONE CASE "),
        _search("b", "phone  case"),  # inner blanks count as written
        _search("c", "机械键盘"),
        _search("d", None),
        _search("e", "phone cases"),
        _search("f", None, click=7),
        _search("f", None, click=-1),
        _search("g", None, click=None),
    ]
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = {r.session_id: r.matched_searches for r in sessions_with_keywords(df).collect()}
    assert got == {"a": 2, "c": 1}
    clicks = {r.session_id: r.matched_clicks for r in sessions_with_categories(df, (7, -1)).collect()}
    assert clicks == {"f": 1}
