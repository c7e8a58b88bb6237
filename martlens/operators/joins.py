"""Join helpers with a checked broadcast.

A side is broadcast only when a cheap ``limit(max_rows + 1).count()`` proves
it small. Beyond that bound the join stays a shuffle join, which adaptive
execution may still turn into a broadcast from runtime sizes, or split when
one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast on a checked count.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """The row count of ``df`` when it is at most ``max_rows``, else None."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven within ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df

