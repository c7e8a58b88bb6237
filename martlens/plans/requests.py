"""Reports for every queued request at once, each over its own cohort.

Instead of looping over requests on the driver, the requests become rows
that join the data. Category counts are first reduced to the cells that
cohorts are made of, such as (date, age, category), and the requests' bounds
select among these few rows. Page flows need the actions themselves; there
each request is paired with the distinct dates and ages it admits, and the
data joins those pairs on ``date`` and ``age``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import normalized_text
from martlens.functions.conditions import parse_conditions
from martlens.operators.categories import category_counts, ranking_order
from martlens.operators.joins import broadcast_if_small, count_at_most
from martlens.operators.ranking import top_n_per_group
from martlens.operators.sessions import next_page, page_flow_from_steps

# Requests, distinct dates and distinct ages are broadcast only within this
# many rows each; request pairs only within PAIR_ROWS (a product of counts).
SMALL_ROWS = 100_000
PAIR_ROWS = 1_000_000


def _date_ok(date: Column, start: Column, end: Column) -> Column:
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def _age_ok(age: Column, start: Column, end: Column) -> Column:
    ok = (start.isNull() | (age >= start)) & (end.isNull() | (age <= end))
    return F.coalesce(ok, F.lit(False))


def _bounded(df: DataFrame, n: int | None, other: int | None, limit: int) -> DataFrame:
    """Broadcast ``df`` when its proven size bound ``n * other`` is within ``limit``."""
    if n is not None and other is not None and n * other <= limit:
        return F.broadcast(df)
    return df


def _request_keys(
    requests: DataFrame, actions: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(request_id, date) and (request_id, age) pairs each request's cohort admits.

    Non-equi joins between small tables whose sizes are counted with a
    bound; the large tables meet these pairs only in equi-joins.
    """
    n_req = count_at_most(requests, SMALL_ROWS)
    date_values = actions.select("date").distinct()
    age_values = users.select("age").distinct()
    n_dates = count_at_most(date_values, SMALL_ROWS)
    n_ages = count_at_most(age_values, SMALL_ROWS)
    req = _bounded(requests, n_req, 1, SMALL_ROWS)
    d = _bounded(date_values, n_dates, 1, SMALL_ROWS)
    a = _bounded(age_values, n_ages, 1, SMALL_ROWS)
    dates = req.select("request_id", "start_date", "end_date").join(
        d, _date_ok(d["date"], req["start_date"], req["end_date"]), "inner"
    ).select("request_id", "date")
    ages = req.select("request_id", "start_age", "end_age").join(
        a, _age_ok(a["age"], req["start_age"], req["end_age"]), "inner"
    ).select("request_id", F.col("age").alias("request_age"))
    return _bounded(dates, n_req, n_dates, PAIR_ROWS), _bounded(ages, n_req, n_ages, PAIR_ROWS)


def _with_request(rows: DataFrame, dates: DataFrame, ages: DataFrame) -> DataFrame:
    """Rows carrying (date, age), once per request whose cohort holds them."""
    by_date = rows.join(dates, "date")
    return by_date.join(
        ages, (by_date["request_id"] == ages["request_id"]) & by_date["age"].eqNullSafe(ages["request_age"])
    ).drop(ages["request_id"]).drop("request_age")


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("click_count", "order_count", "pay_count")]


def _ranked_per_request(cells: DataFrame, conds: DataFrame, admitted: Column, n: int) -> DataFrame:
    """Top-n categories per request from counts per cohort cell; ``admitted`` says which cells a request takes."""
    counts = cells.join(broadcast_if_small(conds, SMALL_ROWS), admitted).groupBy("request_id", "category_id").agg(*_totals())
    return _top_per_request(counts, n)


def _top_per_request(counts: DataFrame, n: int) -> DataFrame:
    ranked = top_n_per_group(counts, ["request_id"], ranking_order(), n)
    return ranked.select("request_id", "rank", "category_id", "click_count", "order_count", "pay_count")


def _in_bounds() -> Column:
    dates = _date_ok(F.col("date"), F.col("start_date"), F.col("end_date"))
    return dates & _age_ok(F.col("age"), F.col("start_age"), F.col("end_age"))


def category_reports_per_request(
    requests: DataFrame, actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """The top-n category ranking of every request over its own date and age cohort.

    A request's cohort depends only on an action's date and its user's age,
    so counts are reduced to (date, age, category) before any request is
    involved: the requests then meet a table bounded by dates x ages x
    categories, never users or actions.
    """
    conds = parse_conditions(requests).select("request_id", "start_date", "end_date", "start_age", "end_age")
    per_user_day = category_counts(actions, by=("date", "user_id"))
    cells = per_user_day.join(users.select("user_id", "age"), "user_id").groupBy("date", "age", "category_id").agg(*_totals())
    return _ranked_per_request(cells, conds, _in_bounds(), n)


def category_reports_with_profiles(
    requests: DataFrame, actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """The same ranking, over cohorts that profession, gender and city lists narrow further.

    Professions and genders compare trimmed and lower-cased; a null value is
    in no list. Requests without a list take all.

    Each user gets the numbers of the requests that admit them. Users with
    equal numbers then count as one, and dates and cities narrow the numbers
    of these cells, so no action is ever paired with a request that leaves it
    out. The queued requests travel as one value with every task.
    """
    normalized = lambda name: F.transform(name, normalized_text).alias(f"{name}_in")
    conds = parse_conditions(requests).select(
        "request_id", "start_date", "end_date", "start_age", "end_age",
        normalized("professionals"), normalized("gender"),
        F.transform("city", lambda c: c.try_cast("long")).alias("city_in"),
    )
    queue = conds.agg(F.array_sort(F.collect_list(F.struct(*conds.columns))).alias("queue")).scalar()
    listed = lambda wanted, value: wanted.isNull() | F.coalesce(F.array_contains(wanted, value), F.lit(False))

    def admits_user(number: Column) -> Column:
        r = F.get("queue", number)
        ages = _age_ok(F.col("age"), r["start_age"], r["end_age"])
        return ages & listed(r["professionals_in"], normalized_text("professional")) & listed(r["gender_in"], normalized_text("gender"))

    def admits_cell(number: Column) -> Column:
        r = F.get("queue", number)
        return F.coalesce(_date_ok(F.col("date"), r["start_date"], r["end_date"]), F.lit(False)) & listed(r["city_in"], F.col("city_id"))

    numbers = F.transform("queue", lambda _, i: i)
    people = users.withColumn("queue", queue).select("user_id", F.filter(numbers, admits_user).alias("admitted_by"))
    cells = (
        category_counts(actions, by=("date", "city_id", "user_id"))
        .join(people.where(F.size("admitted_by") > 0), "user_id")
        .groupBy("date", "city_id", "admitted_by", "category_id")
        .agg(*_totals())
        .withColumn("queue", queue)
    )
    taken = cells.withColumn("number", F.explode(F.filter("admitted_by", admits_cell)))
    counts = taken.groupBy(F.get("queue", F.col("number"))["request_id"].alias("request_id"), "category_id").agg(*_totals())
    return _top_per_request(counts, n)


def page_flow_per_request(requests: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Page-path conversion rates of every request with a target flow, over its cohort."""
    conds = parse_conditions(requests).where(F.col("target_page_flow").isNotNull())
    rows = actions.select("date", "user_id", "session_id", "action_time", "page_id").join(
        users.select("user_id", "age"), "user_id", "inner"
    )
    dates, ages = _request_keys(conds, actions, users)
    cohort = _with_request(rows, dates, ages)
    flows = conds.select(
        "request_id", F.posexplode(F.transform("target_page_flow", lambda p: p.cast("long"))).alias("i", "page")
    )
    pairs = (
        flows.alias("a")
        .join(flows.alias("b"), (F.col("a.request_id") == F.col("b.request_id")) & (F.col("b.i") == F.col("a.i") + 1))
        .select(
            F.col("a.request_id").alias("request_id"),
            (F.col("a.i") + 1).cast("int").alias("position"),
            F.col("a.page").alias("from_page"),
            F.col("b.page").alias("to_page"),
        )
    )
    flow_pages = flows.select("request_id", F.col("page").alias("page_id")).distinct()
    steps = next_page(cohort, by=("request_id",)).join(flow_pages, ["request_id", "page_id"], "left_semi")
    out = page_flow_from_steps(steps, pairs, ("request_id",))
    return out.select("request_id", "position", "from_page", "to_page", "visits", "jumps", "rate")
