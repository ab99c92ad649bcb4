"""Streaming jobs over review rows as they are delivered.

Each job reads Parquet files as they land in a folder (``readStream`` with
the table's schema), keeps its progress and state in a checkpoint folder, and
can be stopped and restarted at any point without losing or double-counting
a row: file sources replay deterministically, state is versioned with the
offsets, and the sinks are idempotent per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vellum.functions.time import utc_date
from vellum.functions.validation import checked_int, guarded_ratio, rating_value, valid_review
from vellum.streaming.first_seen import PARTS, first_seen
from vellum.streaming.sinks import current_rows, read_totals, start_stream

# A delivered row is late for the daily counts when it arrives more than this
# many days after the day it was written.
DAILY_COUNT_LATENESS_DAYS = 30
# How far out of delivery order rows may arrive.
DELIVERY_DISORDER = "7 days"


def read_landing(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing anywhere under ``folder``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def product_summary_updates(reviews: DataFrame) -> DataFrame:
    """Running per-product summary of valid rows (update mode).

    State holds per product the vote sums and the sums and counts behind the
    two means, so a product's mean is over all its valid rows so far, never a
    mean of batch means.
    """
    valid = reviews.where(valid_review())
    agg = valid.groupBy("product_id").agg(
        F.sum("total_votes").alias("_total"),
        F.sum("helpful_votes").alias("_helpful"),
        F.avg(rating_value()).alias("mean_rating"),
        F.avg(guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))).alias("mean_helpfulness"),
    )
    return agg.select(
        "product_id",
        checked_int(F.col("_total"), "32-bit sum overflow").alias("grand_total_votes"),
        checked_int(F.col("_helpful"), "32-bit sum overflow").alias("total_helpful_votes"),
        "mean_rating",
        "mean_helpfulness",
    )


def start_product_summary(reviews: DataFrame, checkpoint: str, changelog: str, **trigger) -> StreamingQuery:
    """Start the running product summary, publishing changed products per micro-batch."""
    return start_stream(product_summary_updates(reviews), checkpoint, "update", changelog=changelog, **trigger)


def read_product_summary(spark: SparkSession, changelog: str) -> DataFrame:
    """The summary as published so far: each product's latest row."""
    return current_rows(spark, changelog, ["product_id"]).select(
        "product_id", "grand_total_votes", "total_helpful_votes", "mean_rating", "mean_helpfulness"
    )


def deduplicated_reviews(reviews: DataFrame) -> DataFrame:
    """Each (review_id, ingested_at) once (append mode), however late it arrives.

    Every key is remembered, so the state grows with the rows and belongs in
    RocksDB (``vellum.streaming.sinks.use_rocksdb_state``).
    """
    return reviews.dropDuplicates(["review_id", "ingested_at"])


def start_review_dedup(reviews: DataFrame, checkpoint: str, output: str, **trigger) -> StreamingQuery:
    """Start the dedup stream, appending each new (review_id, ingested_at) row once."""
    return start_stream(deduplicated_reviews(reviews), checkpoint, "append", path=output, **trigger)


def daily_arrivals(reviews: DataFrame, parts: int = PARTS) -> DataFrame:
    """Rows that count for their marketplace and day of writing: ``rows`` is true
    for the first copy of a delivered row, ``reviews`` for a review's first row.

    Only rows delivered within ``DAILY_COUNT_LATENESS_DAYS`` of their day count, so
    what is known of a day goes once the stream has passed that. Time is the
    delivery time: a review dated ahead does not make the stream drop later ones.
    """
    day = F.col("review_date")
    kept = reviews.where(day.isNotNull() & (F.datediff(utc_date("ingested_at"), day) <= DAILY_COUNT_LATENESS_DAYS))
    # In the column's own calendar, so that the session's time zone plays no part.
    midnight = F.timestamp_seconds(F.unix_date(F.date_add(day, DAILY_COUNT_LATENESS_DAYS)) * F.lit(24 * 3600))
    review = F.concat_ws("|", "marketplace", "review_id")
    ids = {"rows": F.concat_ws("|", F.unix_micros("ingested_at").cast("string"), review), "reviews": review}
    return first_seen(kept, ids, F.col("review_id"), midnight, "ingested_at", DELIVERY_DISORDER, ["marketplace", "review_date"], parts)


def start_marketplace_daily_counts(reviews: DataFrame, checkpoint: str, changelog: str, parts: int = PARTS, **trigger) -> StreamingQuery:
    """Start the daily counts of rows and reviews per marketplace. Needs the RocksDB
    state store (``vellum.streaming.sinks.use_rocksdb_state``)."""
    return start_stream(daily_arrivals(reviews, parts), checkpoint, "append", changelog=changelog, total_by=["marketplace", "review_date"], **trigger)


def read_marketplace_daily_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """Current distinct rows and distinct reviews per marketplace and day."""
    return read_totals(spark, changelog, ["marketplace", "review_date"])
