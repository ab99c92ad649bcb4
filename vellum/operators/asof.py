"""Joining each row with what was valid at its time.

Rows and versions are put into one table in order of time, and every row takes the
last version before it. A plain window by key would put all rows of a busy key in
one task, so time is cut into spans. The last version of the spans before is carried
into each span that has rows, by a window over spans alone, and every (key, span) is
then settled by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 24 * 3600


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str, ties: Sequence[str] = (), span_seconds: int = SPAN_SECONDS
) -> DataFrame:
    """``rows`` with ``version``, a struct of the last of ``versions`` with the same
    ``key`` whose time is not after the row's, or null. Of versions with equal times,
    the last by ``ties`` counts. Versions without a key or time are passed over."""

    def placed(df: DataFrame, time: str, name: str) -> DataFrame:
        span = F.floor(F.unix_micros(time) / (span_seconds * 1_000_000))
        return df.select(F.col(key).alias("k"), span.alias("span"), F.col(time).alias("t"), F.struct(*df.columns).alias(name))

    known = placed(versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()), version_time, "version")
    asked = placed(rows, row_time, "row")
    order = F.struct("t", *(f"version.{c}" for c in ties))
    ends = known.groupBy("k", "span").agg(F.max_by("version", order).alias("version"), F.lit(False).alias("asked"))
    spans = ends.unionByName(asked.groupBy("k", "span").agg(F.lit(True).alias("asked")), allowMissingColumns=True)
    earlier = Window.partitionBy("k").orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    carried = spans.withColumn("version", F.last("version", ignorenulls=True).over(earlier)).where("asked and version is not null")

    # What was carried in has no time and comes first; at equal times versions come before rows.
    events = known.unionByName(carried.drop("asked"), allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("k", "span").orderBy("t", F.col("row").isNotNull(), *(f"version.{c}" for c in ties))
    valid = F.last("version", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("version", valid).where("row is not null").select("row.*", "version")
