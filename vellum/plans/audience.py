"""Who reviews, for how long they stay, and when their opinion of a product shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.validation import rating_value, valid_rating
from vellum.operators.dedup import latest_snapshots
from vellum.operators.periods import in_periods
from vellum.operators.reach import people_in_spans, read_daily_people, store_daily_people
from vellum.sources.tables import read_table
from vellum.sources.workspace import fresh_path

SPAN_DAYS = 180
#: What a further period must save in squared distances from the mean rating.
PERIOD_PRICE = 20


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the people who first wrote in a month, how many write in each later month.

    A person's months are gathered, which are no more than the calendar has."""
    reviews = read_table(spark, data_dir, "reviews").where("customer_id is not null and review_date is not null")
    months = reviews.groupBy("customer_id").agg(F.collect_set(F.trunc("review_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    counted = active.groupBy("cohort_month", after).agg(F.count(F.lit(1)).alias("active"))
    # Everybody of a cohort is active in its first month.
    size = F.max("active").over(Window.partitionBy("cohort_month"))
    return counted.select("*", size.alias("cohort_size"), (F.col("active") / size).alias("retention"))


def reviewers_in_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers of each product over the 180 days up to the end of
    every month in which it was reviewed, from stored daily sketches."""
    path = fresh_path(spark, "daily_reviewers")
    reviews = read_table(spark, data_dir, "reviews").select("product_id", "review_date", "customer_id")
    store_daily_people(reviews, "product_id", "review_date", "customer_id", path)
    daily = read_daily_people(spark, path)
    last = F.last_day("month")
    spans = daily.select("item", "month").distinct().select("item", F.date_sub(last, SPAN_DAYS - 1).alias("first"), last.alias("last"))
    return people_in_spans(daily, spans).toDF("product_id", "span_start", "span_end", "reviewers_estimate")


def product_rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's periods of steady ratings, with the shift from one to the next.

    Ratings are summed by day first, so a product brings no more values than the
    calendar has days."""
    columns = ["review_id", "ingested_at", "product_id", "review_date", "star_rating"]
    latest = latest_snapshots(read_table(spark, data_dir, "reviews").select(*columns))
    rated = latest.where(valid_rating() & F.col("product_id").isNotNull() & F.col("review_date").isNotNull())
    daily = rated.groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum(rating_value().cast("long")).alias("total"))
    series = daily.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("review_date", "n", "total"))).alias("days"))
    numbered = series.withColumn("periods", in_periods(F.col("days.n"), F.col("days.total"), PERIOD_PRICE))
    days = numbered.select("product_id", F.inline(F.arrays_zip("days", "periods")))
    periods = days.groupBy("product_id", F.col("periods").alias("period")).agg(
        F.min("days.review_date").alias("first_day"),
        F.max("days.review_date").alias("last_day"),
        F.sum("days.n").alias("ratings"),
        (F.sum("days.total") / F.sum("days.n")).alias("mean_rating"),
    )
    before = F.lag("mean_rating").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.withColumn("shift", F.col("mean_rating") - before)


# Reference SQL over DuckDB views named after the tables.

REVIEWER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', review_date) AS DATE) AS month FROM reviews
  WHERE customer_id IS NOT NULL AND review_date IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS active,
       any_value(cohort_size) AS cohort_size, count(*) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY ALL
"""

EXACT_REVIEWERS_IN_SPAN_SQL = """
WITH r AS (SELECT product_id, review_date, customer_id FROM reviews WHERE product_id IS NOT NULL AND review_date IS NOT NULL),
s AS (SELECT DISTINCT product_id, last_day(review_date) AS span_end FROM r)
SELECT product_id, span_end - 179 AS span_start, span_end, count(DISTINCT customer_id) AS reviewers
FROM s JOIN r USING (product_id) WHERE review_date BETWEEN span_end - 179 AND span_end GROUP BY ALL
"""
