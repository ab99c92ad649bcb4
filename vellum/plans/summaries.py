"""Review reports grouped by category, parent, marketplace, reviewer and time.

Each report is one scan of ``reviews`` (only the columns it needs, with the
validity filter pushed into Parquet) and one partially aggregated shuffle on
its grouping keys. The marketplace lookup is joined after aggregation, when
both sides are a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.time import month_start, utc_date
from vellum.functions.validation import (
    guarded_ratio,
    rating_value,
    rejection_reason,
    valid_rating,
    valid_review,
)
from vellum.operators.grouping import rating_split_by, summarize_valid_by
from vellum.operators.joins import join_small_lookup
from vellum.sources.parquet import scan_parquet, sink_parquet
from vellum.sources.tables import read_table
from vellum.sources.workspace import fresh_path


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def category_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary aggregates per product category, with a count of valid reviews."""
    return summarize_valid_by(_reviews(spark, data_dir), ["product_category"])


def parent_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary aggregates per product parent (all formats of one title)."""
    return summarize_valid_by(
        _reviews(spark, data_dir),
        ["product_parent"],
        extra=[F.count_distinct("product_id").alias("distinct_products")],
    )


def reviewer_helpfulness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary aggregates per reviewer."""
    return summarize_valid_by(
        _reviews(spark, data_dir),
        ["customer_id"],
        extra=[F.count_distinct("review_id").alias("distinct_reviews")],
    )


def product_marketplace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary aggregates per (product, marketplace) pair."""
    return summarize_valid_by(_reviews(spark, data_dir), ["product_id", "marketplace"])


def marketplace_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary aggregates per marketplace text, labelled from the lookup table.

    The lookup is joined to the aggregated rows (one per marketplace text),
    so neither side grows with the number of reviews.
    """
    per_market = summarize_valid_by(_reviews(spark, data_dir), ["marketplace"])
    lookup = read_table(spark, data_dir, "marketplaces").select("marketplace", "country", "currency")
    joined = join_small_lookup(per_market, lookup, "marketplace")
    return joined.select(
        "marketplace",
        "country",
        "currency",
        "valid_reviews",
        "grand_total_votes",
        "total_helpful_votes",
        "mean_rating",
        "mean_helpfulness",
    )


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review counts, mean rating and vote totals per category and month."""
    valid = _reviews(spark, data_dir).where(valid_review())
    return valid.groupBy("product_category", month_start("review_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("valid_reviews"),
        F.avg(rating_value()).alias("mean_rating"),
        F.sum("total_votes").alias("grand_total_votes"),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many rows carry each star rating from 1 to 5."""
    rated = _reviews(spark, data_dir).where(valid_rating())
    r = F.col("star_rating")
    counts = [F.count(F.when(r == str(k), 1)).alias(f"stars_{k}") for k in range(1, 6)]
    return rated.groupBy("product_id").agg(*counts, F.count(F.lit(1)).alias("rated"))


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of verified purchases against other reviews, per category."""
    return rating_split_by(_reviews(spark, data_dir), "product_category", "verified_purchase", "Y", "N", "verified", "other")


def vine_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of reviewer-programme reviews against others, per category."""
    return rating_split_by(_reviews(spark, data_dir), "product_category", "vine", "Y", "N", "vine", "other")


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text length (in code points) for each valid star rating."""
    rated = _reviews(spark, data_dir).where(valid_rating())
    body = F.col("review_body")
    return rated.groupBy(rating_value().alias("rating")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(body.isNull() | (body == ""), 1)).alias("empty_bodies"),
        F.avg(F.char_length(body)).alias("mean_chars"),
        F.max(F.char_length(body)).alias("max_chars"),
    )


def helpfulness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of valid reviews' helpfulness in tenths; exactly one and
    above one are their own buckets, negative ratios bucket -1."""
    valid = _reviews(spark, data_dir).where(valid_review() & F.col("helpful_votes").isNotNull())
    h = guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))
    bucket = (
        F.when(h < 0, F.lit(-1))
        .when(h < 1, F.floor(h * 10).cast("int"))
        .when(h == 1, F.lit(10))
        .otherwise(F.lit(11))
    )
    counts = valid.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    # At most 13 buckets: the total over them is a tiny single-partition window.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("bucket", "rows", (F.col("rows") / total).alias("share"))


def validation_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped by the summary's validation, per marketplace and reason."""
    reviews = _reviews(spark, data_dir)
    reason = F.coalesce(rejection_reason(), F.lit("valid"))
    return reviews.groupBy("marketplace", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("review_id").alias("distinct_reviews"),
    )


def rejected_rows(reviews: DataFrame) -> DataFrame:
    """Every row the summary's validation drops, raw values kept, with the reason."""
    reason = rejection_reason()
    return reviews.select(
        "review_id", "product_id", "star_rating", "helpful_votes", "total_votes", "ingested_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table beside a summary run and return it."""
    output = fresh_path(spark, "rejected_reviews")
    sink_parquet(rejected_rows(_reviews(spark, data_dir)), output)
    return scan_parquet(spark, output)


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of delivery, rows delivered more than 30 days after writing."""
    reviews = _reviews(spark, data_dir)
    delivered = utc_date("ingested_at")
    late = F.datediff(delivered, F.col("review_date")) > 30
    out = reviews.groupBy(month_start(delivered).alias("ingest_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("review_date").isNull(), 1)).alias("undated"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def rating_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day count and mean of valid ratings per category and day.

    Rows are first folded to one row per (category, day), so the window runs
    over days, not reviews; a category's days are at most a few thousand per
    decade, whatever the number of reviews.
    """
    reviews = _reviews(spark, data_dir).where(valid_rating() & F.col("review_date").isNotNull())
    daily = reviews.groupBy("product_category", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating_value()).alias("s")
    )
    day_number = F.unix_date(F.col("day"))
    w = Window.partitionBy("product_category").orderBy(day_number).rangeBetween(-27, 0)
    return daily.select(
        "product_category",
        "day",
        F.sum("n").over(w).alias("rows_28d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("mean_28d"),
    )


def marketplace_late_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketplace and UTC month of delivery: rows, undated rows, rows
    delivered more than 30 days after they were written, and their share.
    Feed monitoring: a store whose exports start lagging shows up here."""
    reviews = _reviews(spark, data_dir)
    delivered = utc_date("ingested_at")
    late = F.datediff(delivered, F.col("review_date")) > 30
    out = reviews.groupBy("marketplace", month_start(delivered).alias("ingest_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("review_date").isNull(), 1)).alias("undated"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def vote_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marketplace, how many rows carry vote counts that cannot be right:
    null or negative totals, null helpful counts, and helpful counts above
    the total. A data-quality report for the export's producer."""
    reviews = _reviews(spark, data_dir)
    hv, tv = F.col("helpful_votes"), F.col("total_votes")
    return reviews.groupBy("marketplace").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(tv.isNull(), 1)).alias("null_total"),
        F.count(F.when(tv < 0, 1)).alias("negative_total"),
        F.count(F.when(tv == 0, 1)).alias("zero_total"),
        F.count(F.when(hv.isNull(), 1)).alias("null_helpful"),
        F.count(F.when(hv > tv, 1)).alias("helpful_above_total"),
    )


# Reference SQL over DuckDB views named after the tables.

_VALID = "star_rating IN ('1', '2', '3', '4', '5') AND total_votes > 0"
_SUMS = """count(*) AS valid_reviews,
       CAST(sum(total_votes) AS BIGINT) AS grand_total_votes,
       CAST(sum(helpful_votes) AS BIGINT) AS total_helpful_votes,
       avg(CAST(star_rating AS INTEGER)) AS mean_rating,
       avg(helpful_votes / CAST(total_votes AS DOUBLE)) AS mean_helpfulness"""

CATEGORY_REVIEW_SUMMARY_SQL = f"""
SELECT product_category, {_SUMS}
FROM reviews WHERE {_VALID} GROUP BY product_category
"""

PARENT_REVIEW_SUMMARY_SQL = f"""
SELECT product_parent, count(DISTINCT product_id) AS distinct_products, {_SUMS}
FROM reviews WHERE {_VALID} GROUP BY product_parent
"""

REVIEWER_HELPFULNESS_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT review_id) AS distinct_reviews, {_SUMS}
FROM reviews WHERE {_VALID} GROUP BY customer_id
"""

PRODUCT_MARKETPLACE_SUMMARY_SQL = f"""
SELECT product_id, marketplace, {_SUMS}
FROM reviews WHERE {_VALID} GROUP BY product_id, marketplace
"""

MARKETPLACE_REVIEW_SUMMARY_SQL = f"""
SELECT s.marketplace, m.country, m.currency, s.valid_reviews, s.grand_total_votes,
       s.total_helpful_votes, s.mean_rating, s.mean_helpfulness
FROM (SELECT marketplace, {_SUMS} FROM reviews WHERE {_VALID} GROUP BY marketplace) s
LEFT JOIN marketplaces m ON s.marketplace = m.marketplace
"""

MONTHLY_CATEGORY_SUMMARY_SQL = f"""
SELECT product_category, CAST(date_trunc('month', review_date) AS DATE) AS review_month,
       count(*) AS valid_reviews, avg(CAST(star_rating AS INTEGER)) AS mean_rating,
       CAST(sum(total_votes) AS BIGINT) AS grand_total_votes
FROM reviews WHERE {_VALID} GROUP BY 1, 2
"""

RATING_DISTRIBUTION_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE star_rating = '1') AS stars_1,
       count(*) FILTER (WHERE star_rating = '2') AS stars_2,
       count(*) FILTER (WHERE star_rating = '3') AS stars_3,
       count(*) FILTER (WHERE star_rating = '4') AS stars_4,
       count(*) FILTER (WHERE star_rating = '5') AS stars_5,
       count(*) AS rated
FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5') GROUP BY product_id
"""

VERIFIED_RATING_GAP_SQL = """
SELECT product_category,
       count(*) FILTER (WHERE verified_purchase = 'Y') AS verified_rows,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE verified_purchase = 'Y') AS verified_mean,
       count(*) FILTER (WHERE verified_purchase = 'N') AS other_rows,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE verified_purchase = 'N') AS other_mean,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE verified_purchase = 'Y')
         - avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE verified_purchase = 'N') AS gap
FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5') GROUP BY product_category
"""

VINE_RATING_GAP_SQL = """
SELECT product_category,
       count(*) FILTER (WHERE vine = 'Y') AS vine_rows,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE vine = 'Y') AS vine_mean,
       count(*) FILTER (WHERE vine = 'N') AS other_rows,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE vine = 'N') AS other_mean,
       avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE vine = 'Y')
         - avg(TRY_CAST(star_rating AS INTEGER)) FILTER (WHERE vine = 'N') AS gap
FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5') GROUP BY product_category
"""

REVIEW_LENGTH_BY_RATING_SQL = """
SELECT CAST(star_rating AS INTEGER) AS rating, count(*) AS rows,
       count(*) FILTER (WHERE review_body IS NULL OR review_body = '') AS empty_bodies,
       avg(length(review_body)) AS mean_chars, max(length(review_body)) AS max_chars
FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5') GROUP BY 1
"""

HELPFULNESS_HISTOGRAM_SQL = f"""
WITH h AS (
  SELECT helpful_votes / CAST(total_votes AS DOUBLE) AS h FROM reviews
  WHERE {_VALID} AND helpful_votes IS NOT NULL
), b AS (
  SELECT CASE WHEN h < 0 THEN -1 WHEN h < 1 THEN CAST(floor(h * 10) AS INTEGER)
              WHEN h = 1 THEN 10 ELSE 11 END AS bucket FROM h
)
SELECT bucket, count(*) AS rows, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM b GROUP BY bucket
"""

VALIDATION_REJECT_COUNTS_SQL = """
SELECT marketplace,
       CASE WHEN star_rating IS NULL OR star_rating NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating'
            WHEN total_votes IS NULL OR total_votes <= 0 THEN 'no_votes' ELSE 'valid' END AS reason,
       count(*) AS rows, count(DISTINCT review_id) AS distinct_reviews
FROM reviews GROUP BY 1, 2
"""

REJECTED_REVIEWS_SQL = """
SELECT * FROM (
  SELECT review_id, product_id, star_rating, helpful_votes, total_votes, ingested_at,
         CASE WHEN star_rating IS NULL OR star_rating NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating'
              WHEN total_votes IS NULL OR total_votes <= 0 THEN 'no_votes' END AS reason
  FROM reviews) WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', ingested_at) AS DATE)) AS DATE) AS ingest_month,
       count(*) AS rows,
       count(*) FILTER (WHERE review_date IS NULL) AS undated,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - review_date > 30) AS late_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - review_date > 30) / CAST(count(*) AS DOUBLE) AS late_share
FROM reviews GROUP BY 1
"""

RATING_TREND_ROLLING_SQL = """
WITH d AS (
  SELECT product_category, review_date AS day, count(*) AS n, sum(CAST(star_rating AS INTEGER)) AS s
  FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5') AND review_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.product_category, a.day, sum(b.n) AS rows_28d, sum(b.s) / CAST(sum(b.n) AS DOUBLE) AS mean_28d
FROM d a JOIN d b ON a.product_category IS NOT DISTINCT FROM b.product_category
     AND b.day BETWEEN a.day - INTERVAL 27 DAY AND a.day
GROUP BY 1, 2
"""

MARKETPLACE_LATE_DELIVERY_TREND_SQL = """
SELECT marketplace,
       CAST(date_trunc('month', CAST(timezone('UTC', ingested_at) AS DATE)) AS DATE) AS ingest_month,
       count(*) AS rows,
       count(*) FILTER (WHERE review_date IS NULL) AS undated,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - review_date > 30) AS late_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - review_date > 30) / CAST(count(*) AS DOUBLE) AS late_share
FROM reviews GROUP BY 1, 2
"""

VOTE_COUNT_ANOMALIES_SQL = """
SELECT marketplace, count(*) AS rows,
       count(*) FILTER (WHERE total_votes IS NULL) AS null_total,
       count(*) FILTER (WHERE total_votes < 0) AS negative_total,
       count(*) FILTER (WHERE total_votes = 0) AS zero_total,
       count(*) FILTER (WHERE helpful_votes IS NULL) AS null_helpful,
       count(*) FILTER (WHERE helpful_votes > total_votes) AS helpful_above_total
FROM reviews GROUP BY marketplace
"""
