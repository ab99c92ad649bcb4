"""Per-group review statistics shared by many reports.

All aggregates here are algebraic (counts, sums, means, min/max, min_by), so
Spark computes them partially before the shuffle: a key that holds a third of
all rows is folded to one row per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import as_column
from vellum.functions.validation import guarded_ratio, rating_value, valid_review
from vellum.operators.aggregate import group_sum


def vote_summary_columns(wide_sums: bool = True) -> list[Column]:
    """Aggregates of the product summary over already-validated rows.

    ``valid_reviews`` counts rows; sums are 64-bit (``wide_sums``) or 32-bit;
    the means are of the integer rating and of each row's helpfulness ratio,
    never a ratio of sums.
    """
    bits = 64 if wide_sums else 32
    return [
        F.count(F.lit(1)).alias("valid_reviews"),
        group_sum("total_votes", bits).alias("grand_total_votes"),
        group_sum("helpful_votes", bits).alias("total_helpful_votes"),
        F.avg(rating_value("star_rating")).alias("mean_rating"),
        F.avg(guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))).alias("mean_helpfulness"),
    ]


def summarize_valid_by(reviews: DataFrame, keys: Sequence[str | Column], extra: Sequence[Column] = ()) -> DataFrame:
    """The product summary's aggregates grouped by any keys, over valid rows.

    Output: the keys, then ``extra`` aggregates, then ``valid_reviews``,
    ``grand_total_votes``, ``total_helpful_votes`` (64-bit), ``mean_rating``
    and ``mean_helpfulness``. Null keys form their own groups.
    """
    valid = reviews.where(valid_review())
    return valid.groupBy(*[as_column(k) if isinstance(k, str) else k for k in keys]).agg(
        *extra, *vote_summary_columns(wide_sums=True)
    )


def rating_split_by(reviews: DataFrame, key: str, flag: str, yes: str, no: str, yes_name: str, no_name: str) -> DataFrame:
    """Mean valid rating per ``key`` for rows whose ``flag`` is exactly ``'Y'``
    against rows where it is exactly ``'N'``, with counts and the gap."""
    rated = reviews.where(as_column("star_rating").isin("1", "2", "3", "4", "5"))
    rating = rating_value("star_rating")
    f = as_column(flag)
    out = rated.groupBy(as_column(key)).agg(
        F.count(F.when(f == yes, 1)).alias(f"{yes_name}_rows"),
        F.avg(F.when(f == yes, rating)).alias(f"{yes_name}_mean"),
        F.count(F.when(f == no, 1)).alias(f"{no_name}_rows"),
        F.avg(F.when(f == no, rating)).alias(f"{no_name}_mean"),
    )
    return out.withColumn("gap", F.col(f"{yes_name}_mean") - F.col(f"{no_name}_mean"))
