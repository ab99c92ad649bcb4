"""Connected components by random contraction.

Each round, every node is represented by whichever of itself and its
neighbours has the smallest hash, and the links are redrawn between
representatives. Links inside one representative vanish, so a constant share
of the nodes is expected to go each round, and long chains and wide stars
alike are gone after a number of rounds that grows with the logarithm of the
graph. There is no round limit. Each round's small tables are written to
the shared work folder, so a lost executor costs one round at most.

A node with any number of links is folded by partial aggregation, and never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.sources.workspace import ensure_checkpoint_dir, written_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link to another one;
    ``component`` is the smallest node that it is connected to. Links with a
    null end and links from a node to itself are passed over."""
    ensure_checkpoint_dir(links.sparkSession)
    left = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        turn = F.lit(len(rounds))
        both = left.union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(
            F.min(F.xxhash64("b", turn)).alias("least"), F.min_by("b", F.xxhash64("b", turn)).alias("b")
        )
        chosen = nearest.select(
            F.col("a").alias("node"),
            F.when(F.col("least") < F.xxhash64("a", turn), F.col("b")).otherwise(F.col("a")).alias("label"),
        ).checkpoint()
        rounds.append(chosen)
        ends = chosen.toDF("a", "to_a"), chosen.toDF("b", "to_b")
        redrawn = left.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
        left = written_table(redrawn.select("to_a", "to_b").distinct().toDF("a", "b"))
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("label", "final")
        labels = rounds.pop().join(later, "label", "left").select("node", F.coalesce("final", "label").alias("label"))
    labels = labels.checkpoint()
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")


def linked_components(edges: DataFrame, item: str, member: str) -> DataFrame:
    """``item, component, size`` for every item in ``edges`` (pairs of
    ``member`` and ``item``, neither null), where items are linked when one
    member touches both. ``component`` is the smallest item id of the item's
    component.

    Each member links its smallest item to its others, so a member of n items
    gives n - 1 links and not n².
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(member).alias("m"), F.col(item).alias("i")).distinct().checkpoint()
    links = pairs.join(pairs.groupBy("m").agg(F.min("i").alias("first")), "m").where("i != first")
    found = connected_components(links, "first", "i")
    items = pairs.select("i").distinct()
    labels = items.join(found.withColumnRenamed("node", "i"), "i", "left").select(
        "i", F.coalesce("component", "i").alias("component")
    )
    labels = labels.checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("i").alias(item), "component", "size")
