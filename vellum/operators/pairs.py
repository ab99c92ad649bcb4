"""All pairs of the members of each group, whatever a group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.joins import broadcast_if_small

#: Members of a group that one task pairs with as many others.
BLOCK_MEMBERS = 1_000


def pairs_within(rows: DataFrame, key: str, member: str) -> DataFrame:
    """``a, b`` (``a < b``) for all pairs of members that share a key.

    A key with more than ``BLOCK_MEMBERS`` members is cut into blocks of about
    that size, and every two blocks meet under a join key of their own."""
    size = F.count(F.lit(1))
    crowded = rows.groupBy(key).agg(F.ceil(size / BLOCK_MEMBERS).cast("int").alias("blocks")).where("blocks > 1")
    placed = rows.join(broadcast_if_small(crowded), key, "left").select(key, member, F.coalesce("blocks", F.lit(1)).alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    own, last = F.col("block"), F.col("blocks") - 1
    left = placed.select(key, F.col(member).alias("x"), own.alias("i"), F.explode(F.sequence(own, last)).alias("j"))
    right = placed.select(key, F.col(member).alias("y"), F.explode(F.sequence(F.lit(0), own)).alias("i"), own.alias("j"))
    met = left.join(right, [key, "i", "j"]).where("x != y and (i < j or x < y)")
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
