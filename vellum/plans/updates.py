"""Merging the review change feed: upserts, deletes, history and rejects.

A change is an ``op`` of ``U`` (insert or replace ratings, votes and text)
or ``D`` (delete), after trimming and upper-casing; anything else is
ignored, as are changes to reviews the table never had. Each review's
versions are its latest delivered snapshot (timed at ``ingested_at``) and
its changes (timed at ``updated_at``); at equal times the snapshot comes
first, then changes by ``update_id``. The last version decides.

Every step is keyed by ``review_id``: the latest snapshot, the last change
and the merge all hash-partition on it, so Spark joins the two sides without
another shuffle, and no review has more than a few versions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.functions.text import fold_code
from vellum.operators.dedup import latest_snapshots
from vellum.plans.reviews import summarize_products
from vellum.sources.parquet import scan_parquet, sink_parquet
from vellum.sources.partitioned import BucketedTable
from vellum.sources.tables import read_table
from vellum.sources.workspace import fresh_path

REVIEW_COLUMNS = (
    "review_id",
    "marketplace",
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
    "ingested_at",
)
CHANGED_FIELDS = ("star_rating", "helpful_votes", "total_votes", "review_body")
CHANGE_OPS = ("U", "D")
#: Buckets of the table of current reviews.
TABLE_BUCKETS = 16


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Each change once, with its normalised op in ``op_code``.

    Rows that share an ``update_id`` are copies, so a plain ``distinct``
    keeps exactly one per change; unlike keeping the first row per key, it
    runs as a hash aggregate that drops copies on the map side."""
    return updates.distinct().withColumn("op_code", fold_code("op"))


def known_review_ids(reviews: DataFrame) -> DataFrame:
    """Distinct review ids of the reviews table."""
    return reviews.select("review_id").distinct()


def applicable_changes(updates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Changes the merge applies: a U or D op on a review the table has."""
    changes = distinct_changes(updates).where(F.col("op_code").isin(*CHANGE_OPS))
    return changes.join(known_review_ids(reviews), "review_id", "left_semi")


def ignored_changes(updates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every change the merge ignores, with ``bad_op`` or ``unknown_review``."""
    changes = distinct_changes(updates)
    known = known_review_ids(reviews).withColumn("_known", F.lit(True))
    flagged = changes.join(known, "review_id", "left")
    reason = F.when(~F.coalesce(F.col("op_code").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op")).when(
        F.col("_known").isNull(), F.lit("unknown_review")
    )
    return flagged.select("update_id", "review_id", "op", "updated_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def last_changes(updates: DataFrame) -> DataFrame:
    """``review_id`` and ``last``, its latest U or D change: time, id, op and new values."""
    changes = distinct_changes(updates).where(F.col("op_code").isin(*CHANGE_OPS))
    return changes.groupBy("review_id").agg(
        F.max(
            F.struct(
                F.col("updated_at").alias("t"),
                F.col("update_id").alias("id"),
                F.col("op_code").alias("op"),
                *[F.col(c).alias(c) for c in CHANGED_FIELDS],
            )
        ).alias("last")
    )


def merge_changes(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """The reviews after the change feed: one row per surviving review, with
    ``updated_at`` of the deciding change (null when the snapshot decides).

    Applying the same feed to the result again gives the same rows: the
    snapshot keeps its ``ingested_at``, so the same change still decides.
    """
    base = latest_snapshots(reviews.select(*REVIEW_COLUMNS))
    # Changes to reviews the table lacks find no snapshot in the left join
    # below, so they need no separate filter here.
    merged = base.join(last_changes(updates), "review_id", "left")
    change_decides = F.col("last").isNotNull() & (F.col("last.t") >= F.col("ingested_at"))
    kept = merged.where(~(change_decides & (F.col("last.op") == "D")))
    out = []
    for c in REVIEW_COLUMNS:
        if c in CHANGED_FIELDS:
            out.append(F.when(change_decides, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.when(change_decides, F.col("last.t")).alias("updated_at"))
    return kept.select(*out)


def change_history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each review with its validity interval."""
    base = latest_snapshots(reviews.select("review_id", "ingested_at", "star_rating", "helpful_votes", "total_votes"))
    base_versions = base.select(
        "review_id",
        F.col("ingested_at").alias("valid_from"),
        F.lit(0).alias("_order"),
        F.lit("base").alias("source"),
        F.lit(None).cast("bigint").alias("update_id"),
        "star_rating",
        "helpful_votes",
        "total_votes",
    )
    # Both sides are partitioned on review_id by now, so keeping changes to
    # known reviews costs no extra shuffle of the reviews.
    changes = (
        distinct_changes(updates)
        .where(F.col("op_code").isin(*CHANGE_OPS))
        .join(base.select("review_id"), "review_id", "left_semi")
    )
    is_upsert = F.col("op_code") == "U"
    change_versions = changes.select(
        "review_id",
        F.col("updated_at").alias("valid_from"),
        F.lit(1).alias("_order"),
        F.col("op_code").alias("source"),
        "update_id",
        F.when(is_upsert, F.col("star_rating")).alias("star_rating"),
        F.when(is_upsert, F.col("helpful_votes")).alias("helpful_votes"),
        F.when(is_upsert, F.col("total_votes")).alias("total_votes"),
    )
    versions = base_versions.unionByName(change_versions)
    w = Window.partitionBy("review_id").orderBy("valid_from", "_order", "update_id")
    numbered = versions.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "valid_to", F.lead("valid_from").over(w)
    )
    return numbered.select(
        "review_id",
        "version",
        "valid_from",
        "valid_to",
        "source",
        "update_id",
        "star_rating",
        "helpful_votes",
        "total_votes",
        F.col("valid_to").isNull().alias("is_current"),
    )


def review_table(spark: SparkSession, path: str, reviews: DataFrame, buckets: int) -> BucketedTable:
    """The table that keeps ``reviews`` current, each review once, at ``path``."""
    return BucketedTable(spark, path, reviews.select(*REVIEW_COLUMNS, F.lit(None).cast("timestamp").alias("updated_at")).schema, "review_id", buckets)


def update_in_place(table: BucketedTable, updates: DataFrame) -> list[int]:
    """Apply a change feed to a table of current reviews and return the buckets
    that had to be rewritten.

    A change counts when it is not older than the review's row. Only buckets in
    which a row really changes or goes are written, so a small feed costs little and
    the same feed again costs nothing but reading. A review once deleted stays
    deleted: later changes to it are ignored like those to unknown reviews.
    """
    last = table.with_bucket(last_changes(updates))
    # At most one row for each bucket.
    asked = [r["bucket"] for r in last.select("bucket").distinct().collect()]
    merged = table.with_bucket(table.read(asked)).join(last.drop("bucket"), "review_id", "left")
    decides = F.coalesce(F.col("last.t") >= F.greatest("ingested_at", "updated_at"), F.lit(False))
    new = {c: F.col(f"last.{c}") for c in CHANGED_FIELDS} | {"updated_at": F.col("last.t")}
    same = [F.col(c).eqNullSafe(value) for c, value in new.items()]
    changes = decides & ((F.col("last.op") == "D") | ~reduce(and_, same))
    touched = [r["bucket"] for r in merged.where(changes).select("bucket").distinct().collect()]
    kept = merged.where(F.col("bucket").isin(touched) & ~(decides & (F.col("last.op") == "D")))
    kept = kept.withColumns({c: F.when(decides, value).otherwise(F.col(c)) for c, value in new.items()})
    table.replace(kept, touched)
    return touched


def apply_review_updates_job(spark: SparkSession, reviews_path: str, updates_path: str, output_path: str, rejects_path: str | None = None, mode: str = "errorifexists") -> None:
    """Write the merged reviews table (and, if asked, the ignored changes)."""
    reviews = scan_parquet(spark, reviews_path)
    updates = scan_parquet(spark, updates_path)
    sink_parquet(merge_changes(reviews, updates), output_path, mode)
    if rejects_path:
        sink_parquet(ignored_changes(updates, reviews), rejects_path, mode)


# Queries over a data folder holding ``reviews`` and ``review_updates``.


def apply_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews into a table, apply the change feed to it in place, report
    the ignored changes, and return the table's rows."""
    reviews, updates = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_updates")
    table = review_table(spark, fresh_path(spark, "current_reviews"), reviews, TABLE_BUCKETS)
    table.replace(latest_snapshots(reviews.select(*REVIEW_COLUMNS)).withColumn("updated_at", F.lit(None).cast("timestamp")))
    update_in_place(table, updates)
    sink_parquet(ignored_changes(updates, reviews), fresh_path(spark, "ignored_changes"))
    return table.read()


def review_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review (latest delivery, then its changes) with validity intervals."""
    return change_history(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_updates"))


def summary_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product summary over the reviews after the change feed is merged."""
    merged = merge_changes(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_updates"))
    return summarize_products(merged)


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change the merge ignores (bad op or unknown review), for the feed producer to fix."""
    return ignored_changes(read_table(spark, data_dir, "review_updates"), read_table(spark, data_dir, "reviews"))


# Reference SQL over DuckDB views named after the tables.

_CHANGES_CTE = """base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews
  ) WHERE rn = 1
),
chg AS (
  SELECT * EXCLUDE (rn), upper(trim(op)) AS op_code FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM review_updates
  ) WHERE rn = 1 AND upper(trim(op)) IN ('U', 'D') AND review_id IN (SELECT review_id FROM reviews)
)"""

APPLY_REVIEW_UPDATES_SQL = f"""
WITH {_CHANGES_CTE},
last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM chg
  ) WHERE rn = 1
),
m AS (
  SELECT b.*, l.op_code, l.updated_at AS t, l.star_rating AS c_star, l.helpful_votes AS c_help,
         l.total_votes AS c_total, l.review_body AS c_body,
         l.update_id IS NOT NULL AND l.updated_at >= b.ingested_at AS decides
  FROM base b LEFT JOIN last l ON b.review_id = l.review_id
)
SELECT review_id, marketplace, customer_id, product_id, product_parent, product_title, product_category,
       CASE WHEN decides THEN c_star ELSE star_rating END AS star_rating,
       CASE WHEN decides THEN c_help ELSE helpful_votes END AS helpful_votes,
       CASE WHEN decides THEN c_total ELSE total_votes END AS total_votes,
       vine, verified_purchase, review_headline,
       CASE WHEN decides THEN c_body ELSE review_body END AS review_body,
       review_date, ingested_at,
       CASE WHEN decides THEN t END AS updated_at
FROM m WHERE NOT (decides AND op_code = 'D')
"""

SUMMARY_AFTER_UPDATES_SQL = f"""
WITH merged AS ({APPLY_REVIEW_UPDATES_SQL})
SELECT product_id,
       CAST(sum(total_votes) AS INTEGER) AS grand_total_votes,
       CAST(sum(helpful_votes) AS INTEGER) AS total_helpful_votes,
       avg(CAST(star_rating AS INTEGER)) AS mean_rating,
       avg(helpful_votes / CAST(total_votes AS DOUBLE)) AS mean_helpfulness
FROM merged WHERE star_rating IN ('1', '2', '3', '4', '5') AND total_votes > 0
GROUP BY product_id
"""

REVIEW_CHANGE_HISTORY_SQL = f"""
WITH {_CHANGES_CTE},
v AS (
  SELECT review_id, ingested_at AS valid_from, 0 AS ord, 'base' AS source, CAST(NULL AS BIGINT) AS update_id,
         star_rating, helpful_votes, total_votes FROM base
  UNION ALL
  SELECT review_id, updated_at, 1, op_code, update_id,
         CASE WHEN op_code = 'U' THEN star_rating END,
         CASE WHEN op_code = 'U' THEN helpful_votes END,
         CASE WHEN op_code = 'U' THEN total_votes END
  FROM chg
)
SELECT review_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       valid_from,
       lead(valid_from) OVER w AS valid_to,
       source, update_id, star_rating, helpful_votes, total_votes,
       lead(valid_from) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY review_id ORDER BY valid_from, ord, update_id)
"""

ORPHAN_UPDATES_SQL = """
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM review_updates
  ) WHERE rn = 1
)
SELECT update_id, review_id, op, updated_at,
       CASE WHEN op IS NULL OR upper(trim(op)) NOT IN ('U', 'D') THEN 'bad_op' ELSE 'unknown_review' END AS reason
FROM u
WHERE op IS NULL OR upper(trim(op)) NOT IN ('U', 'D') OR review_id NOT IN (SELECT review_id FROM reviews)
"""
