"""Joins with a checked broadcast.

A side is broadcast only after a bounded count proves it small: the check
reads at most ``max_rows + 1`` rows, so it costs little even when the side is
large. Otherwise the join is left to Spark's planner and adaptive execution,
which shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to be small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_small_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to a lookup table, broadcasting the lookup when it is small."""
    return facts.join(broadcast_if_small(lookup, max_rows), on, how)
