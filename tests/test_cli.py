"""The command-line jobs write what the library functions compute."""

from __future__ import annotations

from rowcompare import rows_equal
from vellum.__main__ import main
from vellum.plans.updates import ignored_changes, merge_changes


def test_merge_updates_job(spark, sf001, tmp_path):
    out, ignored = str(tmp_path / "merged"), str(tmp_path / "ignored")
    main(["merge-updates", "--reviews", f"{sf001}/reviews.parquet", "--updates", f"{sf001}/review_updates.parquet", "--output", out, "--ignored", ignored])
    reviews, updates = spark.read.parquet(f"{sf001}/reviews.parquet"), spark.read.parquet(f"{sf001}/review_updates.parquet")
    rows_equal([tuple(r) for r in spark.read.parquet(out).collect()], [tuple(r) for r in merge_changes(reviews, updates).collect()])
    assert spark.read.parquet(ignored).count() == ignored_changes(updates, reviews).count()


def test_landing_job_retry_replaces_its_run(spark, sf001, tmp_path):
    root = str(tmp_path / "landing")
    args = ["landing-ingest", "--files", f"{sf001}/review_files.parquet", "--output-root", root, "--run-id", "r1"]
    main(args)
    first = spark.read.parquet(f"{root}/clean").count()
    main(args)
    assert spark.read.parquet(f"{root}/clean").count() == first
