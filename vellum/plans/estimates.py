"""Cheap estimates for large review tables: distinct reviewers, helpfulness
quantiles and the products that skew per-product jobs.

Each is a mergeable sketch or an algebraic aggregate, so map tasks reduce
their rows to one small buffer per group before the shuffle. Where a sketch
cannot keep its error bound for every group, the count is exact instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.validation import guarded_ratio, valid_review
from vellum.sources.tables import read_table

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers and rows per product, counted exactly in two stages.

    A sketch per product (HyperLogLog) cannot bound the error of every
    product: with millions of products, some small ones suffer a register
    collision, and one collision among five reviewers is a 20% error. So the
    count is exact and built to stay cheap: first one row per (product,
    reviewer) pair with its row count, shuffled on both keys so a hot
    product is spread over many tasks; then per product, a partial aggregate
    of those pairs.
    """
    reviews = read_table(spark, data_dir, "reviews").where(F.col("product_id").isNotNull())
    pairs = reviews.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("product_id").agg(
        F.sum("n").alias("rows"),
        F.count("customer_id").alias("reviewers_estimate"),
    )


def approx_helpfulness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of valid reviews' helpfulness per
    category, from a Greenwald-Khanna sketch; each value is one of the
    category's own ratios."""
    valid = read_table(spark, data_dir, "reviews").where(valid_review() & F.col("helpful_votes").isNotNull())
    h = guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))
    grouped = valid.groupBy("product_category").agg(
        F.count(h).alias("rows"),
        F.percentile_approx(h, [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select("product_category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding more than 1% of all review rows.

    Row counts per product are partial aggregates (a hot product is one row
    per map task before the shuffle), so the counts are exact at the cost of
    one narrow shuffle; only products above the threshold are returned.
    """
    reviews = read_table(spark, data_dir, "reviews").select("product_id")
    total = reviews.count()
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    heavy = counts.where(F.col("rows_estimate") > F.lit(HEAVY_SHARE * total))
    return heavy.select("product_id", "rows_estimate", (F.col("rows_estimate") / F.lit(float(total))).alias("share_estimate"))


# Exact reference SQL: estimates are checked against these within their
# stated error bounds.

EXACT_DISTINCT_REVIEWERS_SQL = """
SELECT product_id, count(*) AS rows, count(DISTINCT customer_id) AS reviewers_estimate
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id
"""

EXACT_HEAVY_PRODUCTS_SQL = """
WITH t AS (SELECT count(*) AS n FROM reviews)
SELECT product_id, count(*) AS rows_estimate, count(*) / CAST(any_value(t.n) AS DOUBLE) AS share_estimate
FROM reviews, t GROUP BY product_id HAVING count(*) > 0.01 * any_value(t.n)
"""

HELPFULNESS_VALUES_SQL = """
SELECT product_category, helpful_votes / CAST(total_votes AS DOUBLE) AS h
FROM reviews
WHERE star_rating IN ('1', '2', '3', '4', '5') AND total_votes > 0 AND helpful_votes IS NOT NULL
"""
