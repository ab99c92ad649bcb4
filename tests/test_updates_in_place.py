"""Change feeds applied to a table in place rewrite only what they touch."""

from __future__ import annotations

from pyspark.sql import functions as F

from vellum.operators.dedup import latest_snapshots
from vellum.plans.updates import REVIEW_COLUMNS, merge_changes, review_table, update_in_place
from vellum.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_small_feed_rewrites_only_its_buckets(spark, sf001, tmp_path):
    reviews, updates = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "review_updates")
    table = review_table(spark, str(tmp_path / "reviews"), reviews, 16)
    table.replace(latest_snapshots(reviews.select(*REVIEW_COLUMNS)).withColumn("updated_at", F.lit(None).cast("timestamp")))

    decided = merge_changes(reviews, updates).where("updated_at is not null").select("review_id").orderBy("review_id").limit(2)
    small = updates.join(decided, "review_id", "left_semi")
    touched = update_in_place(table, small)
    assert 1 <= len(touched) <= 2
    assert _rows(table.read()) == _rows(merge_changes(reviews, small))

    assert update_in_place(table, small) == []
    assert update_in_place(table, updates.where("review_id = 'unknown'")) == []
    update_in_place(table, updates)
    assert _rows(table.read()) == _rows(merge_changes(reviews, updates))
    assert update_in_place(table, updates) == []
    assert [len(buckets) for buckets in table.writes()] == [16, len(touched), 16]


def test_emptied_buckets_stay_empty_and_stopped_writes_are_unseen(spark, sf001, tmp_path):
    reviews = latest_snapshots(read_table(spark, sf001, "reviews").select(*REVIEW_COLUMNS)).limit(20)
    rows = reviews.withColumn("updated_at", F.lit(None).cast("timestamp"))
    table = review_table(spark, str(tmp_path / "reviews"), reviews, 4)
    table.replace(rows)
    # A write that stopped before it was listed.
    table.with_bucket(rows).write.partitionBy("bucket").parquet(str(tmp_path / "reviews" / "data" / "run=stopped"))
    assert _rows(table.read()) == _rows(rows)
    # Made-up deletions of all reviews.
    delete = rows.select(F.monotonically_increasing_id().alias("update_id"), "review_id", F.lit("D").alias("op"))
    values = {"star_rating": "string", "helpful_votes": "int", "total_votes": "int", "review_body": "string"}
    delete = delete.select("*", *(F.lit(None).cast(t).alias(c) for c, t in values.items()), F.lit("2030-01-01").cast("timestamp").alias("updated_at"))
    assert update_in_place(table, delete)
    assert table.read().count() == 0
