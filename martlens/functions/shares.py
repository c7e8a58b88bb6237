"""Share remarks: the two busiest labels of a group with percentages, plus the rest.

A remark reads ``A:50.2%,B:49.8%`` or, with three or more labels,
``A:50.0%,B:30.0%,其他:20.0%``. Shares are computed in doubles exactly as
``floor(count / total * 1000 + 0.5) / 10``; the remainder is 100 minus both
rounded shares, rounded the same way. So 201 of 400 gives 50.2, not the
exact 50.3.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Label of the remainder bucket ("other") in a remark.
OTHER_LABEL = "其他"
# Label used for a NULL city name.
UNKNOWN_LABEL = "unknown"


def percent_share(count: Column, total: Column) -> Column:
    """Percentage to one decimal, rounded half up, in double arithmetic."""
    return F.floor(count.cast("double") / total.cast("double") * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)


def round_tenths(x: Column) -> Column:
    return F.floor(x * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)


def format_share(label: Column, pct: Column) -> Column:
    """``label:12.5%``; whole numbers keep their ``.0``."""
    return F.concat(label, F.lit(":"), pct.cast("string"), F.lit("%"))


def remark(
    first_label: Column,
    first_count: Column,
    second_label: Column,
    second_count: Column,
    total: Column,
    n_labels: Column,
) -> Column:
    """Assemble a remark from the two busiest labels, the group total and label count."""
    p1 = percent_share(first_count, total)
    p2 = percent_share(second_count, total)
    rest = round_tenths(F.lit(100.0) - p1 - p2)
    parts = F.array(
        format_share(first_label, p1),
        F.when(second_label.isNotNull(), format_share(second_label, p2)),
        F.when(n_labels > 2, format_share(F.lit(OTHER_LABEL), rest)),
    )
    return F.array_join(parts, ",")


# The same remark in SQL, over the cities of a group. A group's array holds one
# entry per city, so it is bounded by the number of cities, not of clicks.
SQL_FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION largest_shares(cities ARRAY<STRUCT<city: STRING, n: BIGINT>>)
RETURNS ARRAY<STRUCT<city: STRING, percent: DOUBLE>>
RETURN transform(
  slice(array_sort(cities, (a, b) -> CASE WHEN a.n > b.n OR a.n = b.n AND a.city < b.city THEN -1 ELSE 1 END), 1, 2),
  c -> struct(c.city, floor(cast(c.n AS DOUBLE) / aggregate(cities, 0L, (t, x) -> t + x.n) * 1000.0D + 0.5D) / 10.0D))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION city_remark(cities ARRAY<STRUCT<city: STRING, n: BIGINT>>)
RETURNS STRING
RETURN array_join(concat(
  transform(largest_shares(cities), s -> concat(s.city, ':', s.percent, '%')),
  CASE WHEN size(cities) > 2
    THEN array(concat('其他:', floor(aggregate(largest_shares(cities), 100.0D, (rest, s) -> rest - s.percent) * 10.0D + 0.5D) / 10.0D, '%'))
    ELSE array() END), ',')""",
)


def register_city_remark(spark: SparkSession) -> None:
    """Make ``city_remark`` callable from SQL in this session, as an aggregate over a group's cities.

    From clicks counted per city, ``city_remark(collect_list(struct(city, n)))``
    is exact. From single clicks, so is ``city_remark(approx_top_k(city, 5000,
    10000))`` up to that many cities, in one pass.
    """
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
