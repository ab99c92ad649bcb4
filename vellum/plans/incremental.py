"""Keep the per-product summary current as daily deliveries arrive.

A delivery is the set of review rows whose ``ingested_at`` falls on one UTC
calendar date. The state table keeps, per product, the sums and counts the
summary is built from (vote sums, rating sum and count, ratio sum and count),
so a later delivery merges exactly: means are over all valid rows so far,
never means of daily means.

State lives under a folder of the caller's choice:

* ``changes/run=<seq>-<id>/``: the products a run touched, with their merged
  sums and counts. Only touched products are written;
* ``applied/run=<seq>-<id>/``: which deliveries a run applied. Writing this
  is a run's commit: a run stopped before it leaves an uncommitted changes
  folder that readers ignore, and its deliveries count as unapplied;
* ``snapshots/<seq>-<id>/``: optional compactions of all products as of a
  committed run, so reads need not go back to the first run;
* ``finished_snapshots/``: which of them were written to the end. Readers pass
  over the others.

The table as of now is, per product, its row from the latest committed run
that touched it (or from the newest snapshot). Applying a delivery again
changes nothing (it is skipped), and after a stop the next run starts from
the first unapplied delivery. Several pending deliveries can be applied in
one run (catch-up after an outage); sums and counts merge associatively, so
that equals applying them one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.time import MICROS_PER_DAY, utc_date
from vellum.functions.validation import checked_int, guarded_ratio, rating_value, valid_review
from vellum.sources.snapshots import latest_snapshot, read_if_written, write_snapshot
from vellum.sources.tables import read_table
from vellum.sources.workspace import fresh_path

PARTIAL_COLUMNS = ("votes_sum", "helpful_sum", "rating_sum", "rating_n", "ratio_sum", "ratio_n")


def delivery_date(ts="ingested_at"):
    """The delivery a row belongs to: the UTC date of its ingestion."""
    return utc_date(ts)


def product_partials(reviews: DataFrame) -> DataFrame:
    """Per product, the mergeable sums and counts of its valid rows."""
    valid = reviews.where(valid_review())
    ratio = guarded_ratio(F.col("helpful_votes"), F.col("total_votes"))
    return valid.groupBy("product_id").agg(
        F.sum("total_votes").alias("votes_sum"),
        F.sum("helpful_votes").alias("helpful_sum"),
        F.sum(rating_value()).alias("rating_sum"),
        F.count(rating_value()).alias("rating_n"),
        F.sum(ratio).alias("ratio_sum"),
        F.count(ratio).alias("ratio_n"),
    )


def _add(a, b):
    """Sum of two partials where null means 'nothing yet'."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_partials(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Products in ``delta`` get merged values; the rest pass unchanged.
    Keys compare null-safely, so the null product is one row."""
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.product_id").eqNullSafe(F.col("d.product_id")), "full")
    touched = F.col("d.votes_sum").isNotNull() | F.col("d.rating_n").isNotNull()
    key = F.when(touched, F.col("d.product_id")).otherwise(F.col("s.product_id"))
    return joined.select(
        key.alias("product_id"), *[_add(F.col(f"s.{c}"), F.col(f"d.{c}")).alias(c) for c in PARTIAL_COLUMNS]
    )


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The five summary columns from per-product partials."""
    return partials.select(
        "product_id",
        checked_int(F.col("votes_sum"), "32-bit sum overflow").alias("grand_total_votes"),
        checked_int(F.col("helpful_sum"), "32-bit sum overflow").alias("total_helpful_votes"),
        (F.col("rating_sum") / F.col("rating_n")).alias("mean_rating"),
        F.when(F.col("ratio_n") > 0, F.col("ratio_sum") / F.col("ratio_n")).alias("mean_helpfulness"),
    )


def delivered_on(reviews: DataFrame, days: list[date]) -> DataFrame:
    """Rows delivered on ``days``. The range from the first to the last day is
    pushed into the scan, so files without those days are skipped."""
    first, end = ((day - date(1970, 1, 1)).days * MICROS_PER_DAY for day in (min(days), max(days) + timedelta(days=1)))
    delivered = F.col("ingested_at")
    between = (delivered >= F.timestamp_micros(F.lit(first))) & (delivered < F.timestamp_micros(F.lit(end)))
    return reviews.where(between & delivery_date().isin(*days))


class IncrementalProductSummary:
    """The per-product summary table maintained delivery by delivery."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, self._dir("applied"))

    def applied(self) -> set[date]:
        """Deliveries already applied (one row per delivery day: small)."""
        log = self._log()
        if log is None:
            return set()
        return {r[0] for r in log.select("delivery").distinct().collect()}

    def _committed_runs(self) -> list[tuple[int, str]]:
        """``(seq, run)`` of every committed run (one per run: small)."""
        log = self._log()
        if log is None:
            return []
        return sorted({(r["seq"], r["run_id"]) for r in log.select("seq", "run_id").distinct().collect()})

    def partials(self) -> DataFrame | None:
        """Per product, the sums and counts as of the last committed run, or
        None before the first: the newest snapshot, then each product's row
        from the latest committed run after it."""
        runs = self._committed_runs()
        if not runs:
            return None
        snapshot = latest_snapshot(self.spark, self.state_dir)
        base = snapshot[0] if snapshot else 0
        later = [run for seq, run in runs if seq > base]
        parts = []
        if snapshot:
            parts.append(snapshot[1].withColumn("_seq", F.lit(base)))
        if later:
            changes = self.spark.read.parquet(self._dir("changes")).where(F.col("run").isin(*later))
            seq = F.split(F.col("run"), "-").getItem(0).cast("int")
            parts.append(changes.withColumn("_seq", seq).drop("run"))
        log = parts[0]
        for part in parts[1:]:
            log = log.unionByName(part)
        latest = log.groupBy("product_id").agg(F.max_by(F.struct(*PARTIAL_COLUMNS), "_seq").alias("_row"))
        return latest.select("product_id", *[F.col(f"_row.{c}").alias(c) for c in PARTIAL_COLUMNS])

    def pending(self, reviews: DataFrame) -> list[date]:
        """Delivery days present in ``reviews`` and not yet applied, in order."""
        days = [r[0] for r in reviews.select(delivery_date().alias("d")).distinct().collect()]
        done = self.applied()
        return sorted(d for d in days if d is not None and d not in done)

    def apply(self, reviews: DataFrame, deliveries: Iterable[date]) -> list[date]:
        """Merge the given deliveries (rows of ``reviews`` on those days) into
        the table, writing only the products they touch; deliveries already
        applied are skipped. Returns the days applied."""
        done = self.applied()
        todo = sorted(set(deliveries) - done)
        if not todo:
            return []
        delta = product_partials(delivered_on(reviews, todo))
        current = self.partials()
        if current is None:
            merged = delta
        else:
            touched = current.join(
                delta.select(F.col("product_id").alias("_p")), F.col("product_id").eqNullSafe(F.col("_p")), "left_semi"
            )
            merged = merge_partials(touched, delta)
        runs = self._committed_runs()
        seq = (runs[-1][0] if runs else 0) + 1
        run_id = f"{seq:09d}-{uuid.uuid4().hex}"
        merged.write.parquet(f"{self._dir('changes')}/run={run_id}")
        log = self.spark.createDataFrame(
            [(d, run_id, seq) for d in todo], "delivery date, run_id string, seq int"
        ).withColumn("committed_at", F.current_timestamp())
        log.coalesce(1).write.parquet(f"{self._dir('applied')}/run={run_id}")
        return todo

    def compact(self) -> int | None:
        """Write every product's current row as a snapshot at the latest
        committed run, so later reads start there. Nothing is deleted."""
        runs = self._committed_runs()
        if not runs:
            return None
        upto = runs[-1][0]
        snapshot = latest_snapshot(self.spark, self.state_dir)
        if snapshot and snapshot[0] >= upto:
            return snapshot[0]
        write_snapshot(self.partials(), self.state_dir, upto)
        return upto

    def summary(self) -> DataFrame:
        """The five summary columns computed from the current per-product state."""
        partials = self.partials()
        if partials is None:
            raise RuntimeError("no delivery has been applied yet")
        return summary_from_partials(partials)


def incremental_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table from an empty state by applying the reviews'
    daily deliveries in date order, one run per calendar year of deliveries
    (each run applies and records every pending day of its year)."""
    reviews = read_table(spark, data_dir, "reviews")
    table = IncrementalProductSummary(spark, fresh_path(spark, "incremental_summary"))
    pending = table.pending(reviews)
    for year in sorted({d.year for d in pending}):
        table.apply(reviews, [d for d in pending if d.year == year])
    return table.summary()
