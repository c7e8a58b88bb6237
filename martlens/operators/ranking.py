"""Top-k operators.

Three kinds of top-k appear in the reports, and they differ on ties:

* ``top_n``: one global list, ties cut by the given order (categories).
* ``top_n_per_group``: at most n rows per group, ties cut (sessions, ads).
* ``dense_top_per_group``: every row whose dense rank is within n, so ties
  all survive and a group can return more than n rows (area products).

The per-group forms are ``row_number``/``dense_rank`` filters over a window.
Spark plans them with a partial ``WindowGroupLimit`` before the shuffle, so a
hot group is cut down in every map task and never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """Global top n by ``order``; planned as a single ``TakeOrderedAndProject``."""
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most n rows per group of ``keys``; ties beyond n are cut by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def dense_top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose dense rank within their group is at most n; ties all kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("int")).where(F.col(rank_col) <= n)
