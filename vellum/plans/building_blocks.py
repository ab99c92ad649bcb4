"""Each reusable operator of the library applied to the review tables.

These queries show one building block at a time on real data: scans and
sinks, field selection and validation, casts, the SQL step, flattening,
grouping and caller-supplied Python functions. They are the pieces the
product summary job is assembled from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.udf import udf_cast, udf_filter
from vellum.functions.validation import (
    cast_to_string,
    filter_full_match,
    filter_positive,
    guarded_ratio,
    parse_int_default,
    valid_rating,
)
from vellum.operators.aggregate import group_aggregate, group_mean, group_sum
from vellum.operators.transforms import (
    cast_fields,
    conform_schema,
    filter_fields,
    flatten_key_value,
    select_fields,
    sql_transform,
)
from vellum.plans.reviews import (
    HELPFULNESS_SCHEMA,
    REVIEW_FIELDS,
    TYPED_SCHEMA,
    helpful_reviews,
    summarize_products_grouped,
    typed_reviews,
    valid_reviews,
)
from vellum.sources import landed
from vellum.sources.parquet import parquet_round_trip, scan_parquet, scan_parquet_pattern
from vellum.sources.tables import read_table, table_path
from vellum.sources.workspace import fresh_path


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table read under the schema its files store."""
    return scan_parquet(spark, table_path(data_dir, "reviews"))


def scan_reviews_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file matching ``reviews*.parquet``, under the first match's schema."""
    return scan_parquet_pattern(spark, f"{data_dir.rstrip('/')}/reviews*.parquet")


def data_folder_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every Parquet file in the data folder, read from footers."""
    return landed.parquet_schema_catalog(spark, f"{data_dir.rstrip('/')}/*.parquet")


def data_folder_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, magic and footer status of every Parquet file in the data folder."""
    return landed.parquet_file_audit(spark, f"{data_dir.rstrip('/')}/*.parquet")


def sink_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, rated reviews written to a new Parquet folder and read back."""
    return parquet_round_trip(helpful_reviews(_reviews(spark, data_dir)), fresh_path(spark, "helpful_reviews"))


def select_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fields the summary uses."""
    return select_fields(_reviews(spark, data_dir), *REVIEW_FIELDS)


def filter_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fields, rows with a valid rating and positive votes."""
    return valid_reviews(_reviews(spark, data_dir))


def full_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose whole rating text is one digit from 1 to 5, by regex."""
    return _reviews(spark, data_dir).where(filter_full_match(F.col("star_rating"), "[12345]"))


def positive_vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a non-null, positive vote count."""
    return _reviews(spark, data_dir).where(filter_positive(F.col("total_votes")))


def cast_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows cast by position into the typed schema."""
    return typed_reviews(valid_reviews(_reviews(spark, data_dir)))


VOTE_BAND_STEP = """
SELECT review_id, product_id, star_rating, total_votes - helpful_votes AS unhelpful_votes,
       IF(total_votes < 10, 'few', 'many') AS vote_band
FROM PCOLLECTION
"""


def sql_vote_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhelpful votes and a band by number of votes, added by a SQL step over
    the typed rows."""
    return sql_transform(typed_reviews(valid_reviews(_reviews(spark, data_dir))), VOTE_BAND_STEP)


def flatten_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped summary's key and value fields lifted to top level."""
    return flatten_key_value(summarize_products_grouped(helpful_reviews(_reviews(spark, data_dir))))


def conform_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with their ratio, labelled with the declared seven-field schema."""
    ratio = guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))
    return conform_schema(typed_reviews(valid_reviews(_reviews(spark, data_dir))).withColumn("ratio", ratio), HELPFULNESS_SCHEMA)


def customer_ids_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's customer id in text form (null stays null)."""
    return _reviews(spark, data_dir).select("review_id", cast_to_string(F.col("customer_id")).alias("customer_id"))


def parse_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict integer parse of every valid rating text."""
    rated = _reviews(spark, data_dir).where(valid_rating())
    return rated.select("review_id", "star_rating", parse_int_default(F.col("star_rating")).alias("rating"))


def guarded_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-guarded helpfulness ratio on every row."""
    return _reviews(spark, data_dir).select(
        "review_id", guarded_ratio(F.col("helpful_votes"), F.col("total_votes")).alias("helpfulness")
    )


def group_vote_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bit sums of both vote counts per product over valid rows."""
    helpful = helpful_reviews(_reviews(spark, data_dir))
    return group_aggregate(
        helpful,
        ["product_id"],
        [("total_votes", group_sum, "grand_total_votes"), ("helpful_votes", group_sum, "total_helpful_votes")],
        nested=False,
    )


def group_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and mean helpfulness per product over valid rows."""
    helpful = helpful_reviews(_reviews(spark, data_dir))
    return group_aggregate(
        helpful,
        ["product_id"],
        [("star_rating", group_mean, "mean_rating"), ("helpfulness", group_mean, "mean_helpfulness")],
        nested=False,
    )


def _python_rating_check():
    """A caller's own rating check, as a plain Python function. It is built
    here, not at module level, so executors receive it by value."""

    def check(value) -> bool:
        return value is not None and re.fullmatch("[12345]", value) is not None

    return check


def _python_rating_parse():
    """A caller's own rating parse, as a plain Python function."""

    def parse(value):
        return 0 if value is None else int(value)

    return parse


def python_filtered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation by a plain Python predicate, then the strict cast: the
    predicate keeps its place before the cast, so the cast never sees a row
    the predicate drops."""
    selected = select_fields(_reviews(spark, data_dir), *REVIEW_FIELDS)
    checked = filter_fields(selected, {"star_rating": udf_filter(_python_rating_check()), "total_votes": filter_positive})
    return cast_fields(checked, TYPED_SCHEMA, {"customer_id": cast_to_string, "star_rating": parse_int_default})


def python_cast_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with the rating converted by a plain Python function."""
    valid = valid_reviews(_reviews(spark, data_dir))
    return cast_fields(
        valid, TYPED_SCHEMA, {"customer_id": cast_to_string, "star_rating": udf_cast(_python_rating_parse(), "int")}
    )


# Reference SQL over DuckDB views named after the tables.

_VALID = "star_rating IN ('1', '2', '3', '4', '5') AND total_votes > 0"
_TYPED = f"""SELECT CAST(customer_id AS VARCHAR) AS customer_id, product_id, review_id,
       CAST(star_rating AS INTEGER) AS star_rating, helpful_votes, total_votes
FROM reviews WHERE {_VALID}"""

SCAN_REVIEWS_SQL = "SELECT * FROM reviews"
SELECT_REVIEW_FIELDS_SQL = "SELECT customer_id, product_id, review_id, star_rating, helpful_votes, total_votes FROM reviews"
FILTER_REVIEW_FIELDS_SQL = (
    "SELECT customer_id, product_id, review_id, star_rating, helpful_votes, total_votes FROM reviews WHERE " + _VALID
)
FULL_MATCH_RATINGS_SQL = "SELECT * FROM reviews WHERE regexp_full_match(star_rating, '[12345]')"
POSITIVE_VOTE_ROWS_SQL = "SELECT * FROM reviews WHERE total_votes > 0"
CAST_REVIEW_FIELDS_SQL = _TYPED
VOTE_BANDS_SQL = f"""SELECT review_id, product_id, star_rating, total_votes - helpful_votes AS unhelpful_votes,
       CASE WHEN total_votes < 10 THEN 'few' ELSE 'many' END AS vote_band FROM ({_TYPED})"""
CONFORMED_HELPFULNESS_SQL = f"""SELECT *, CASE WHEN total_votes = 0 THEN NULL
       ELSE helpful_votes / CAST(total_votes AS DOUBLE) END AS helpfulness FROM ({_TYPED})"""
CUSTOMER_IDS_AS_TEXT_SQL = "SELECT review_id, CAST(customer_id AS VARCHAR) AS customer_id FROM reviews"
PARSE_VALID_RATINGS_SQL = """SELECT review_id, star_rating, CAST(star_rating AS INTEGER) AS rating
FROM reviews WHERE star_rating IN ('1', '2', '3', '4', '5')"""
GUARDED_HELPFULNESS_SQL = """SELECT review_id,
       CASE WHEN total_votes = 0 THEN NULL ELSE helpful_votes / CAST(total_votes AS DOUBLE) END AS helpfulness
FROM reviews"""
GROUP_VOTE_SUMS_SQL = f"""SELECT product_id, CAST(sum(total_votes) AS INTEGER) AS grand_total_votes,
       CAST(sum(helpful_votes) AS INTEGER) AS total_helpful_votes
FROM reviews WHERE {_VALID} GROUP BY product_id"""
GROUP_RATING_MEANS_SQL = f"""SELECT product_id, avg(CAST(star_rating AS INTEGER)) AS mean_rating,
       avg(helpful_votes / CAST(total_votes AS DOUBLE)) AS mean_helpfulness
FROM reviews WHERE {_VALID} GROUP BY product_id"""
