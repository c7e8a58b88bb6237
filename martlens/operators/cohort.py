"""User cohorts: actions of known users inside optional date and age bounds.

Bounds are inclusive and an empty or missing bound is skipped. Dates are
compared as the stored text, so a malformed day compares by its characters.
The join to users is an inner equi-join: unknown users drop, and a user id
listed twice doubles its actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import normalized_text
from martlens.schemas import ACTION_COLUMNS

DEFAULT_START_DATE = "2026-03-01"
DEFAULT_END_DATE = "2026-03-30"
DEFAULT_START_AGE = 20
DEFAULT_END_AGE = 50


def _is_set(value) -> bool:
    return value is not None and not (isinstance(value, str) and value.strip() == "")


def date_condition(start_date: str | None, end_date: str | None, col: str = "date") -> Column:
    conds = []
    if _is_set(start_date):
        conds.append(F.col(col) >= F.lit(start_date))
    if _is_set(end_date):
        conds.append(F.col(col) <= F.lit(end_date))
    if not conds:
        return F.lit(True)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def filter_dates(
    actions: DataFrame,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
) -> DataFrame:
    """Actions with ``start_date <= date <= end_date`` as text; pushed down to the scan."""
    return actions.where(date_condition(start_date, end_date))


def age_condition(start_age: int | None, end_age: int | None, legacy: bool = False) -> Column:
    """Inclusive age bounds; a NULL age fails any set bound (the filter drops NULL).

    ``legacy=True`` keeps the long-standing report selection, where the upper
    bound also acts as a lower bound (20 and 50 keep ages of 50 and up), so
    reports stay comparable with those produced before the bounds were fixed.
    """
    conds = []
    if _is_set(start_age):
        conds.append(F.col("age") >= F.lit(int(start_age)))
    if _is_set(end_age):
        bound = F.lit(int(end_age))
        conds.append((F.col("age") >= bound) if legacy else (F.col("age") <= bound))
    if not conds:
        return F.lit(True)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def filter_ages(
    users: DataFrame,
    start_age: int | None = DEFAULT_START_AGE,
    end_age: int | None = DEFAULT_END_AGE,
    legacy: bool = False,
) -> DataFrame:
    return users.where(age_condition(start_age, end_age, legacy))


def join_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join on user_id keeping only the action columns, in their order.

    Only ``user_id`` of the user side is read. The action side is the large
    one; adaptive execution splits the partition of a hot user.
    """
    joined = actions.join(users.select("user_id"), "user_id", "inner")
    cols = [c for c in ACTION_COLUMNS if c in actions.columns] + [
        c for c in actions.columns if c not in ACTION_COLUMNS
    ]
    return joined.select(*cols)


def cohort_actions(
    actions: DataFrame,
    users: DataFrame,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
    start_age: int | None = DEFAULT_START_AGE,
    end_age: int | None = DEFAULT_END_AGE,
    legacy: bool = False,
) -> DataFrame:
    """Actions of known users within the date and age bounds."""
    return join_users(
        filter_dates(actions, start_date, end_date),
        filter_ages(users, start_age, end_age, legacy),
    )


def _text_in(col: str, values: Sequence[str]) -> Column:
    wanted = sorted({v.strip().lower() for v in values if v is not None and v.strip() != ""})
    return F.coalesce(normalized_text(col).isin(wanted), F.lit(False))


def profile_users(
    users: DataFrame,
    professionals: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
) -> DataFrame:
    """Users whose profession and gender, trimmed and lower-cased, equal a listed value.

    An empty or missing list is no filter; a NULL value never matches a list.
    """
    out = users
    if professionals:
        out = out.where(_text_in("professional", professionals))
    if genders:
        out = out.where(_text_in("gender", genders))
    return out


def cohort_profile_actions(
    actions: DataFrame,
    users: DataFrame,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
    start_age: int | None = DEFAULT_START_AGE,
    end_age: int | None = DEFAULT_END_AGE,
    professionals: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    city_ids: Sequence[int] | None = None,
) -> DataFrame:
    """The cohort narrowed by profession, gender and the action's city."""
    acts = filter_dates(actions, start_date, end_date)
    if city_ids:
        acts = acts.where(F.col("city_id").isin([int(c) for c in city_ids]))
    people = profile_users(filter_ages(users, start_age, end_age), professionals, genders)
    return join_users(acts, people)
