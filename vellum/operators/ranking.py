"""Ranking rows within groups without putting a hot group on one task.

``top_k_per_group`` keeps the first k rows per group. Spark plans the
``row_number() <= k`` filter with a partial group limit before the shuffle,
so each map task forwards at most k rows per group.

``rank_within_groups`` numbers *every* row of each group. A window
partitioned by the group would sort a group holding a third of all rows on
one task, so the rows are instead sorted globally by (group, order). Range
partitioning splits a hot group over many tasks. Each row's position inside
its sorted partition comes from ``monotonically_increasing_id``; per
(partition, group) the first position and the row count are aggregated, and a
small window over those summaries (one row per partition a group touches)
gives the number of the group's rows in earlier partitions. The rank is the
local offset plus that count. The sorted, positioned rows are checkpointed
to the shared checkpoint folder once, so both uses see the same positions
and the sort is not repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.columns import as_column
from vellum.sources.workspace import ensure_checkpoint_dir

_LOW_BITS = 33


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k as an int."""
    w = Window.partitionBy(as_column(group)).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Number all rows of each group 1, 2, 3, ... by ``order`` (ties broken
    arbitrarily, so make ``order`` total when ranks must be reproducible)."""
    g = as_column(group)
    ensure_checkpoint_dir(df.sparkSession)
    positioned = df.orderBy(g.asc_nulls_first(), *order).withColumn("_pos", F.monotonically_increasing_id())
    positioned = (
        positioned.withColumn("_part", F.shiftright("_pos", _LOW_BITS))
        .withColumn("_idx", F.col("_pos").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
        .checkpoint()
    )
    spans = positioned.groupBy("_part", g.alias("_grp")).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_grp").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = positioned.join(
        spans,
        (positioned["_part"] == spans["_part"]) & g.eqNullSafe(spans["_grp"]),
    )
    rank = (F.col("_idx") - F.col("_first") + 1 + F.col("_before")).cast("int")
    return joined.select(*[positioned[c] for c in df.columns], rank.alias(rank_name))
