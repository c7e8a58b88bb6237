"""Share summaries per group: the two busiest labels with percentages, and the rest.

The work is two reductions, both distributed: rows are first counted per
(group, label) with map-side partial aggregation, then each group's label
counts are ranked in one window that also yields the group total and its
number of labels. A group therefore holds one row per distinct label, never
one per click, so a hot product costs no more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.shares import UNKNOWN_LABEL, remark


def label_counts(rows: DataFrame, keys: Sequence[str], label: Column) -> DataFrame:
    """Rows per (keys, label); a NULL label counts as ``unknown``."""
    return rows.groupBy(*keys, F.coalesce(label, F.lit(UNKNOWN_LABEL)).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def share_summary(
    counts: DataFrame,
    keys: Sequence[str],
    remark_col: str = "city_remark",
    total_col: str = "total",
) -> DataFrame:
    """One row per group of ``keys`` with its total and remark, from (keys, label, n) rows.

    The two busiest labels come first, ties by label ascending; a remainder
    appears when a group has three or more labels. A single window pass
    ranks the labels and yields the group total, the label count and the
    runner-up (via ``lead``), so no second aggregation is needed.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("label").asc())
    whole = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        F.col("label").alias("l1"),
        F.col("n").alias("n1"),
        F.lead("label").over(order).alias("l2"),
        F.lead("n").over(order).alias("n2"),
        F.row_number().over(order).alias("pos"),
        F.sum("n").over(whole).cast("long").alias("total"),
        F.count(F.lit(1)).over(whole).cast("long").alias("n_labels"),
    ).where(F.col("pos") == 1)
    return ranked.select(
        *keys,
        F.col("total").alias(total_col),
        remark(F.col("l1"), F.col("n1"), F.col("l2"), F.col("n2"), F.col("total"), F.col("n_labels")).alias(
            remark_col
        ),
    )
