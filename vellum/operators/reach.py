"""Distinct people over any span of days, from small stored summaries.

A table keeps one mergeable sketch for each item and day, in folders by month. The
people of a span are estimated by merging the sketches of its days, so the rows
behind them are never read again, and a new day only adds its own sketches. The
standard error is about 1.6%; small numbers are all but exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE_LOG2 = 12


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def store_daily_people(rows: DataFrame, item: str, day: str, person: str, path: str) -> None:
    """Write a sketch of the distinct non-null ``person`` for each ``item`` and ``day``
    to the new folder ``path``. Rows without an item or day are passed over."""
    known = rows.where(F.col(item).isNotNull() & F.col(day).isNotNull())
    daily = known.groupBy(F.col(item).alias("item"), F.col(day).alias("day")).agg(F.hll_sketch_agg(person, SKETCH_SIZE_LOG2).alias("people"))
    # Rows of one month side by side, so that each task writes few files.
    daily.withColumn("month", _month(F.col("day"))).sortWithinPartitions("month").write.partitionBy("month").parquet(path)


def read_daily_people(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("item string, day date, people binary, month date").parquet(path)


def people_in_spans(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """``item, first, last, people``: the estimate for each distinct row of ``spans``
    (``item`` and the span's ``first`` and ``last`` day, both included); 0 where
    nobody was there. Spans meet only the sketches of the months they touch."""
    spans = spans.select("item", "first", "last").distinct()
    months = F.sequence(_month(F.col("first")), _month(F.col("last")), F.expr("interval 1 month"))
    asked = spans.where("first <= last").withColumn("month", F.explode(months))
    met = asked.join(daily, ["item", "month"]).where(F.col("day").between(F.col("first"), F.col("last")))
    merged = met.groupBy("item", "first", "last").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"))
    return spans.join(merged, ["item", "first", "last"], "left").na.fill(0, ["people"])


def people_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """``item, people`` over one span for every item with a day in it. Only the
    folders of the span's months are read."""
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    within = daily.where(F.col("month").between(_month(start), end) & F.col("day").between(start, end))
    return within.groupBy("item").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"))
