"""Streaming jobs over helpfulness votes.

A vote may be redelivered or retried, and it counts by its earliest received
copy. The stream arrives in ``received_at`` order, so across micro-batches
the first copy seen is the earliest; inside one micro-batch the rows are
first hash-partitioned on ``vote_id`` and each task keeps only the earliest
copy of each vote, so the stateful dedup that follows never has to choose
between copies of one batch. Spark cannot tell that the Arrow step keeps the
partitioning, so the narrow vote rows are shuffled once more before the
dedup: the price of counting each vote by its earliest copy exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.functions.time import utc_hour_start
from vellum.streaming.first_seen import PARTS, first_seen
from vellum.streaming.sinks import current_rows, read_totals, start_stream

LATE_VOTE_SECONDS = 3 * 24 * 3600


def _earliest_copy_reader():
    """``mapInArrow`` function: within a task's rows, keep each vote's
    earliest received copy (a vectorised sort, no per-row Python)."""

    def keep_earliest(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        if table.num_rows == 0:
            return
        order = pc.sort_indices(table, sort_keys=[("vote_id", "ascending"), ("received_at", "ascending")])
        table = table.take(order)
        ids = table.column("vote_id").to_numpy()
        first = np.ones(len(ids), dtype=bool)
        first[1:] = ids[1:] != ids[:-1]
        yield from table.filter(pa.array(first)).to_batches()

    return keep_earliest


def earliest_copies(votes: DataFrame) -> DataFrame:
    """Each vote's earliest copy within the current micro-batch (or within
    the whole input, for a batch DataFrame)."""
    return votes.repartition("vote_id").mapInArrow(_earliest_copy_reader(), votes.schema)


def vote_tally_updates(votes: DataFrame) -> DataFrame:
    """Running per-review counts of distinct votes (update mode).

    Retries can come any time later, so each vote id is remembered for good:
    the dedup state grows with the number of votes and is spread over the
    shuffle partitions (use the RocksDB state store at scale).
    """
    h = F.col("helpful")
    return earliest_copies(votes).dropDuplicates(["vote_id"]).groupBy("review_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(h, 1)).alias("helpful"),
        F.count(F.when(~h, 1)).alias("unhelpful"),
        F.count(F.when(h.isNull(), 1)).alias("unknown"),
        F.min("voted_at").alias("first_voted_at"),
        F.max("voted_at").alias("last_voted_at"),
    )


def start_vote_tallies(votes: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Start the running per-review vote tallies."""
    return start_stream(vote_tally_updates(votes), checkpoint, "update", changelog=changelog, **trigger)


def read_vote_tallies(spark: SparkSession, changelog: str) -> DataFrame:
    """Current per-review tallies: each review's latest published row."""
    return current_rows(spark, changelog, ["review_id"]).select(
        "review_id", "votes", "helpful", "unhelpful", "unknown", "first_voted_at", "last_voted_at"
    )


def hourly_arrivals(votes: DataFrame, parts: int = PARTS) -> DataFrame:
    """The first arrival of each vote received within three days of being cast,
    with the UTC hour it was cast in.

    No later copy can count once three days have passed since a vote was cast, so it
    is forgotten then. A vote dated ahead is remembered until that time comes.
    """
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("voted_at"))
    on_time = votes.where(lag <= F.lit(LATE_VOTE_SECONDS * 1_000_000)).select(
        "*", utc_hour_start("voted_at").alias("window_start"), F.coalesce("helpful", F.lit(False)).cast("int").alias("helped")
    )
    ids, last = {"votes": F.col("vote_id").cast("string")}, F.col("voted_at") + F.make_dt_interval(secs=F.lit(LATE_VOTE_SECONDS))
    return first_seen(on_time, ids, F.col("vote_id"), last, "received_at", "3 days", ["review_id", "window_start", "helped"], parts)


def start_hourly_votes(votes: DataFrame, checkpoint: str, changelog: str, parts: int = PARTS, **trigger) -> StreamingQuery:
    """Start the hourly vote counts per review. Needs the RocksDB state store
    (``vellum.streaming.sinks.use_rocksdb_state``)."""
    return start_stream(hourly_arrivals(votes, parts), checkpoint, "append", changelog=changelog, total_by=["review_id", "window_start"], **trigger)


def read_hourly_votes(spark: SparkSession, changelog: str) -> DataFrame:
    """Current hourly counts of each review."""
    return read_totals(spark, changelog, ["review_id", "window_start"]).select(
        "review_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "votes", F.col("helped").alias("helpful")
    )
