"""Trust in reviewers, handed on by the people who find their reviews helpful.

Everybody starts with the same trust and hands 85% of what they hold to the
authors they endorse, in proportion to their endorsements. What people who endorse
nobody hold goes to all alike. That last part only scales the scores, so they are
worked out without it and scaled to a sum of one at the end:

    handed(0) = 1 for everybody
    handed(k) = 0.85 * what arrives of handed(k - 1)
    trust     = the sum of all handed(k), by person, over the total

The rounds stop when all that could still arrive is too little to matter to the
person with the least. Every round reads only people who still have trust to hand on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.cores import core_numbers
from vellum.operators.dedup import first_votes, latest_snapshots
from vellum.sources.tables import read_table
from vellum.sources.workspace import BucketedTables, ensure_checkpoint_dir

HANDED_ON = 0.85
#: The largest relative error of a score.
TOLERANCE = 1e-4


def trust_scores(endorsements: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``customer_id, trust`` from ``voter, author``, one row per endorsement."""
    ensure_checkpoint_dir(endorsements.sparkSession)
    links = endorsements.groupBy("voter", "author").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    given = links.groupBy("voter").agg(F.sum("n").alias("given"))
    people = links.select(F.explode(F.array("voter", "author")).alias("customer_id")).distinct()
    handed = people.withColumn("trust", F.lit(1.0)).checkpoint()
    rounds, left = [handed], float("inf")
    with BucketedTables(endorsements.sparkSession) as tables:
        shares = tables.write(links.join(given, "voter").select("voter", "author", (HANDED_ON * F.col("n") / F.col("given")).alias("share")), "voter")
        while left > tolerance:
            # Joined where the shares lie: a broadcast would pass everybody's trust through the driver in each round.
            holders = handed.withColumnRenamed("customer_id", "voter").hint("shuffle_hash")
            arriving = shares.join(holders, "voter").groupBy(F.col("author").alias("customer_id"))
            handed = arriving.agg(F.sum(F.col("trust") * F.col("share")).alias("trust")).checkpoint()
            rounds.append(handed)
            # Each later round hands on at most 85% of the one before.
            left = (handed.agg(F.sum("trust")).first()[0] or 0.0) * HANDED_ON / (1 - HANDED_ON)
    held = reduce(DataFrame.unionByName, rounds).groupBy("customer_id").agg(F.sum("trust").alias("trust")).checkpoint()
    total = held.agg(F.sum("trust")).first()[0] or 1.0
    return held.withColumn("trust", F.col("trust") / total)


def reviewer_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's endorsements by others and the trust these give."""
    ensure_checkpoint_dir(spark)
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "ingested_at", "customer_id")
    authors = latest_snapshots(reviews).select("review_id", F.col("customer_id").alias("author"))
    votes = first_votes(read_table(spark, data_dir, "vote_events")).where("helpful")
    pairs = votes.select(F.col("voter_id").alias("voter"), "review_id").distinct()
    endorsements = pairs.join(authors, "review_id").where("voter != author").checkpoint()
    received = endorsements.groupBy(F.col("author").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("endorsements"), F.count_distinct("voter").alias("endorsers")
    )
    scored = trust_scores(endorsements).join(received, "customer_id", "left").na.fill(0, ["endorsements", "endorsers"])
    return scored.select("customer_id", "endorsements", "endorsers", "trust")


def vote_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each person is tied to by helpful votes, given or received, and
    the core number among them; a ring that votes for one another stands out by it."""
    columns = ["review_id", "ingested_at", "customer_id"]
    reviews = (read_table(spark, data_dir, name).select(*columns) for name in ("reviews", "recent_reviews"))
    votes = (read_table(spark, data_dir, name) for name in ("vote_events", "recent_votes"))
    authors = latest_snapshots(reduce(DataFrame.unionByName, reviews)).select("review_id", "customer_id")
    helpful = first_votes(reduce(DataFrame.unionByName, votes)).where("helpful").select("review_id", "voter_id").distinct()
    return core_numbers(helpful.join(authors, "review_id"), "voter_id", "customer_id").withColumnRenamed("node", "customer_id")
