"""Command-line entry for the batch jobs.

    spark-submit --py-files vellum.zip -m vellum summary --input s3://.../reviews --output s3://.../summary
    python -m vellum merge-updates --reviews ... --updates ... --output ... --ignored ...
    python -m vellum landing-ingest --files ... --output-root ...
    python -m vellum incremental-summary --reviews ... --state ...
    python -m vellum stream product-summary --landing ... --schema-from ... --checkpoint ... --output ... [--once]

Each job reads and writes the paths it is given; ``--mode`` chooses what
happens when an output folder exists (default: fail).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vellum")
    jobs = parser.add_subparsers(dest="job", required=True)

    summary = jobs.add_parser("summary", help="per-product review summary, Parquet to Parquet")
    summary.add_argument("--input", required=True)
    summary.add_argument("--output", required=True)
    summary.add_argument("--mode", default="errorifexists")

    merge = jobs.add_parser("merge-updates", help="merge the change feed into the reviews table")
    merge.add_argument("--reviews", required=True)
    merge.add_argument("--updates", required=True)
    merge.add_argument("--output", required=True)
    merge.add_argument("--ignored", default=None)
    merge.add_argument("--mode", default="errorifexists")

    landing = jobs.add_parser("landing-ingest", help="audit, read and validate landed review files")
    landing.add_argument("--files", required=True, help="table of landed files (path, length, content)")
    landing.add_argument("--output-root", required=True)
    landing.add_argument("--run-id", default=None, help="reuse to retry a failed run in place")

    incremental = jobs.add_parser("incremental-summary", help="apply pending daily deliveries to the summary table")
    incremental.add_argument("--reviews", required=True)
    incremental.add_argument("--state", required=True)

    stream = jobs.add_parser("stream", help="run a streaming job over files landing in a folder")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder where Parquet deliveries land")
    stream.add_argument("--schema-from", required=True, help="a table with the landing files' schema")
    stream.add_argument("--checkpoint", required=True, help="folder for progress and state")
    stream.add_argument("--output", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed and stop")
    stream.add_argument("--every", default="1 minute", help="trigger interval of a long-running query")
    return parser


STREAMS = ("product-summary", "review-dedup", "daily-counts", "vote-tallies", "hourly-votes", "landing")


def _run_stream(spark: SparkSession, args) -> None:
    from vellum.streaming import landing as landing_stream
    from vellum.streaming import reviews as review_streams
    from vellum.streaming import votes as vote_streams
    from vellum.streaming.sinks import use_rocksdb_state

    schema = spark.read.parquet(args.schema_from).schema
    trigger = {"available_now": args.once, "processing_time": None if args.once else args.every}

    def source():
        return review_streams.read_landing(spark, args.landing, schema)

    ck, out = args.checkpoint.rstrip("/"), args.output.rstrip("/")
    if args.name == "product-summary":
        queries = [review_streams.start_product_summary(source(), ck, out, **trigger)]
    elif args.name == "review-dedup":
        queries = [review_streams.start_review_dedup(source(), ck, out, **trigger)]
    elif args.name == "daily-counts":
        use_rocksdb_state(spark)
        queries = [review_streams.start_marketplace_daily_counts(source(), ck, out, **trigger)]
    elif args.name == "vote-tallies":
        use_rocksdb_state(spark)
        queries = [vote_streams.start_vote_tallies(source(), ck, out, **trigger)]
    elif args.name == "hourly-votes":
        use_rocksdb_state(spark)
        queries = [vote_streams.start_hourly_votes(source(), ck, out, **trigger)]
    else:
        from vellum.sources.landed import reference_targets

        _, targets = reference_targets(spark.read.parquet(args.schema_from))
        tables = landing_stream.LandingTables(f"{out}/audit", f"{out}/left_out", f"{out}/clean", f"{out}/rejected")
        queries = [
            landing_stream.start_landing_stream(
                source(), targets, tables, ck, available_now=args.once, processing_time=trigger["processing_time"]
            )
        ]
    for query in queries:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    """Parse the job name and paths, then run that job on a new or existing session."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"vellum-{args.job}").getOrCreate()
    if args.job == "summary":
        from vellum.plans.reviews import run_product_review_summary

        run_product_review_summary(spark, args.input, args.output, args.mode)
    elif args.job == "merge-updates":
        from vellum.plans.updates import apply_review_updates_job

        apply_review_updates_job(spark, args.reviews, args.updates, args.output, args.ignored, args.mode)
    elif args.job == "landing-ingest":
        from vellum.plans.landing import IngestOutputs, run_landed_ingest

        root = args.output_root.rstrip("/")
        outputs = IngestOutputs(f"{root}/audit", f"{root}/left_out", f"{root}/clean", f"{root}/rejected")
        run_landed_ingest(spark.read.parquet(args.files), outputs, args.run_id)
    elif args.job == "incremental-summary":
        from vellum.plans.incremental import IncrementalProductSummary

        reviews = spark.read.parquet(args.reviews)
        table = IncrementalProductSummary(spark, args.state)
        table.apply(reviews, table.pending(reviews))
    elif args.job == "stream":
        _run_stream(spark, args)


if __name__ == "__main__":
    main()
