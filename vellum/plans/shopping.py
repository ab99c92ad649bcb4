"""What buyers learn from each other's reviews: related products and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.dedup import latest_snapshots
from vellum.operators.pairs import pairs_within
from vellum.operators.ranking import top_k_per_group
from vellum.sources.tables import read_table
from vellum.sources.workspace import ensure_checkpoint_dir

RELATED_PRODUCTS = 10
LEAST_SHARED_REVIEWERS = 2
COMPLAINT_WORDS = 25
RECOMMENDED_PRODUCTS = 10


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten whose reviewers overlap most with its own.

    Only products with a common reviewer meet, and the products of a very busy
    reviewer are paired by many tasks.
    """
    ensure_checkpoint_dir(spark)
    reviewed = read_table(spark, data_dir, "reviews").select("customer_id", "product_id").na.drop().distinct().checkpoint()
    reviewers = reviewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    shared = pairs_within(reviewed, "customer_id", "product_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    related = shared.where(F.col("shared") >= LEAST_SHARED_REVIEWERS)
    sized = related.join(reviewers.toDF("a", "of_a"), "a").join(reviewers.toDF("b", "of_b"), "b")
    overlap = F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared"))
    sides = F.array(*(F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_product_id")) for x, y in ("ab", "ba")))
    directed = sized.select(F.inline(sides), "shared", overlap.alias("overlap"))
    ranked = top_k_per_group(directed, "product_id", [F.desc("overlap"), F.col("related_product_id")], RELATED_PRODUCTS)
    return ranked.select("product_id", "rank", "related_product_id", "shared", "overlap")


def recommended_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reviewer, the ten products to suggest next: those related to most of
    the products they rated 4 or 5 and haven't reviewed."""
    rated = read_table(spark, data_dir, "reviews").where("customer_id is not null and product_id is not null")
    likes = F.coalesce(F.max(F.col("star_rating").isin("4", "5")), F.lit(False))
    known = rated.groupBy("customer_id", "product_id").agg(likes.alias("liked"))
    related = related_products(spark, data_dir).select("product_id", "related_product_id", F.col("rank").alias("place"))
    offered = known.where("liked").join(related, "product_id").groupBy("customer_id", F.col("related_product_id").alias("product_id"))
    candidates = offered.agg(F.count(F.lit(1)).alias("supporters"), F.min("place").alias("best_rank"))
    new = candidates.join(known, ["customer_id", "product_id"], "left_anti")
    order = [F.desc("supporters"), F.col("best_rank"), F.col("product_id")]
    ranked = top_k_per_group(new, "customer_id", order, RECOMMENDED_PRODUCTS)
    return ranked.select("customer_id", "rank", "product_id", "supporters", "best_rank")


def category_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the 25 words that most set bad reviews apart from good ones."""
    columns = ["review_id", "ingested_at", "product_category", "star_rating", "review_body"]
    latest = latest_snapshots(read_table(spark, data_dir, "reviews").select(*columns))
    complaint = F.col("star_rating").isin("1", "2")
    judged = latest.where(F.col("star_rating").isin("1", "2", "4", "5"))
    runs = F.regexp_extract_all(F.replace("review_body", F.lit("<br />"), F.lit(" ")), F.lit(r"[\p{L}\p{M}]+"), 0)
    words = judged.select("product_category", complaint.alias("bad"), F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
    counted = words.groupBy("product_category", "word").agg(
        F.count(F.when(F.col("bad"), 1)).alias("complaints"), F.count(F.when(~F.col("bad"), 1)).alias("praises")
    )
    scored = counted.where("complaints > 0").withColumn("score", (F.col("complaints") + 1) / (F.col("praises") + 1))
    ranked = top_k_per_group(scored, "product_category", [F.desc("score"), F.col("word")], COMPLAINT_WORDS)
    return ranked.select("product_category", "rank", "word", "complaints", "praises", "score")


# Reference SQL over DuckDB views named after the tables.

RELATED_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT customer_id, product_id FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS reviewers FROM r GROUP BY product_id),
s AS (
  SELECT x.product_id, y.product_id AS related_product_id, count(*) AS shared
  FROM r x JOIN r y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  GROUP BY ALL HAVING count(*) >= 2
),
o AS (
  SELECT s.*, s.shared / CAST(a.reviewers + b.reviewers - s.shared AS DOUBLE) AS overlap
  FROM s JOIN n a ON a.product_id = s.product_id JOIN n b ON b.product_id = s.related_product_id
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_product_id, shared, overlap
FROM o WINDOW w AS (PARTITION BY product_id ORDER BY overlap DESC, related_product_id)
QUALIFY rank <= 10
"""

RECOMMENDED_PRODUCTS_SQL = f"""
WITH related AS ({RELATED_PRODUCTS_SQL}),
known AS (
  SELECT customer_id, product_id, coalesce(bool_or(star_rating IN ('4', '5')), false) AS liked FROM reviews
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT customer_id, related_product_id AS product_id, count(*) AS supporters, min(rank) AS best_rank
  FROM known JOIN related USING (product_id) WHERE liked GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, supporters, best_rank
FROM c ANTI JOIN known USING (customer_id, product_id)
WINDOW w AS (PARTITION BY customer_id ORDER BY supporters DESC, best_rank, product_id)
QUALIFY rank <= 10
"""

CATEGORY_COMPLAINT_WORDS_SQL = r"""
WITH latest AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1),
w AS (
  SELECT DISTINCT review_id, product_category, star_rating IN ('1', '2') AS bad,
         lower(unnest(regexp_extract_all(replace(review_body, '<br />', ' '), '[\p{L}\p{M}]+'))) AS word
  FROM latest WHERE star_rating IN ('1', '2', '4', '5')
),
c AS (
  SELECT product_category, word, count(*) FILTER (bad) AS complaints, count(*) FILTER (NOT bad) AS praises FROM w GROUP BY ALL
),
s AS (SELECT *, (complaints + 1) / CAST(praises + 1 AS DOUBLE) AS score FROM c WHERE complaints > 0)
SELECT product_category, CAST(row_number() OVER o AS INTEGER) AS rank, word, complaints, praises, score
FROM s WINDOW o AS (PARTITION BY product_category ORDER BY score DESC, word)
QUALIFY rank <= 25
"""
