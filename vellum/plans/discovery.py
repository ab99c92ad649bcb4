"""Finding copied reviews, review rings and rater bias.

* near-duplicate review texts (MinHash with exact verification);
* products connected through shared reviewers (connected components);
* product and reviewer rating biases fitted jointly (ridge-regularised
  additive model), to compare products net of harsh or generous reviewers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.validation import rating_value, valid_rating
from vellum.operators.biases import fit_biases
from vellum.operators.components import linked_components
from vellum.operators.dedup import latest_snapshots
from vellum.operators.minhash import near_duplicate_pairs
from vellum.sources.tables import read_table

NEAR_DUPLICATE_THRESHOLD = 0.8
BIAS_PENALTY = 10.0


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different reviews (latest snapshots) whose bodies share at
    least 80% of their 3-word shingles; bodies under 10 words are skipped."""
    latest = latest_snapshots(read_table(spark, data_dir, "reviews").select("review_id", "ingested_at", "review_body"))
    return near_duplicate_pairs(latest, "review_id", "review_body", threshold=NEAR_DUPLICATE_THRESHOLD)


def product_co_reviewer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's component in the graph linking products that share a
    reviewer, named by its smallest product id, with the component's size."""
    reviews = read_table(spark, data_dir, "reviews").where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return linked_components(reviews.select("customer_id", "product_id"), item="product_id", member="customer_id")


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product bias and bias-adjusted rating from a joint fit of product and
    reviewer biases over latest snapshots with a valid rating."""
    latest = latest_snapshots(
        read_table(spark, data_dir, "reviews").select("review_id", "ingested_at", "customer_id", "product_id", "star_rating")
    )
    rated = latest.where(valid_rating() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", "customer_id", rating_value().alias("rating")
    )
    mu, products, _ = fit_biases(rated, item="product_id", user="customer_id", rating="rating", lam=BIAS_PENALTY)
    return products.select(
        "product_id", F.col("n").alias("ratings"), "bias", (F.lit(mu) + F.col("bias")).alias("adjusted")
    )
