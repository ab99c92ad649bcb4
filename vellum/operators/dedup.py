"""Collapsing repeated deliveries of reviews and votes.

A review may be delivered several times: exact repeats share ``review_id``
and ``ingested_at``; later snapshots carry a later ``ingested_at``. A vote may
be redelivered (identical row) or retried (identical but for a later
``received_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshots(reviews: DataFrame, key: str = "review_id", order: str = "ingested_at", earliest: bool = False) -> DataFrame:
    """One row per ``key``: its row with the greatest ``order`` value (the
    least with ``earliest``).

    Rows tied on (key, order) are identical copies, so which one is kept does
    not matter. One shuffle on ``key``, after a per-task limit of one row per
    key; each key has only a few rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc() if earliest else F.col(order).desc())
    return reviews.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_votes(votes: DataFrame) -> DataFrame:
    """Each vote once, by its earliest received row.

    Copies tied on (vote_id, received_at) are identical, so which of them is
    kept does not matter. If a retry disagrees with the first arrival, the
    first arrival's values count. Spark keeps the earliest row per vote on
    the map side (a partial group limit) before the shuffle.
    """
    return latest_snapshots(votes, key="vote_id", order="received_at", earliest=True)
