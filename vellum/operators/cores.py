"""How tightly the nodes of a graph are tied together.

A node's core number is the largest k for which some group of nodes includes it
and ties each member to at least k others of the group. Every node starts with its
number of links as a bound. Then each bound is lowered to the largest k such that
k neighbours still have a bound of k or more, until no bound changes; what remains
are the core numbers.

A bound k holds while k neighbours have one as high. So a node is looked at again only
when a neighbour's bound falls from its own or more to less than that. A node's
neighbours are counted by their bounds, and a graph of m links has few different bounds
(below 2 * sqrt(m)), so no task ever gathers the neighbours of a busy node. Long chains
lose a link at each end a round and take as many rounds as half their length.

Links and bounds lie in buckets by node. A round moves the lowered bounds to the links
and the links of the nodes in question to their other ends, never all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.sources.workspace import BucketedTables, written_table


def core_numbers(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, links, core`` for every node with a link to another one. Repeated
    links count once; links with a null end and from a node to itself don't count."""
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    once = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    with BucketedTables(links.sparkSession) as tables:
        both = tables.write(once.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))), "a")
        cores = tables.write(both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links")).withColumn("core", F.col("links")), "node")
        asked = both
        while True:
            own, other = cores.select(F.col("node").alias("a"), F.col("core").alias("own")), cores.select(F.col("node").alias("b"), F.col("core").alias("other"))
            bounds = asked.join(own.hint("merge"), "a").join(other.hint("merge"), "b").groupBy("a", "own", F.least("own", "other").alias("k")).agg(F.count(F.lit(1)).alias("n"))
            at_least_k = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("k")))
            held = bounds.withColumn("held", F.least("k", at_least_k)).groupBy("a", "own").agg(F.max("held").alias("lower"))
            lowered = written_table(held.where("lower < own").withColumnRenamed("a", "node"))
            if lowered.isEmpty():
                return written_table(cores)
            changed = cores.join(lowered.hint("merge"), "node", "left")
            cores = tables.write(changed.select("node", "links", F.coalesce("lower", "core").alias("core")), "node")
            told = both.join(lowered.hint("merge"), F.col("a") == F.col("node")).select(F.col("b").alias("node"), "lower", "own")
            touched = told.join(cores.hint("merge"), "node").where("lower < core and core <= own").select(F.col("node").alias("a")).distinct()
            asked = both.join(touched.hint("merge"), "a")
