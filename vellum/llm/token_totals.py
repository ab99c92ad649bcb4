"""Token totals by source, language and tokenizer version, kept by deltas.

A batch of changes holds documents that came, went or were counted anew. Every
change adds its new count and takes off its old one, so a batch boils down to
one signed row for each group, and totals are the sums of all batches.

A batch is committed by adding its rows in one file, which appears whole or not
at all. A batch id that is there already is not added again, and if two runs
add the same batch at once, readers count it once.

A change without an old count is an insert, one without a new count a delete,
and one with neither changes nothing. Null sources and languages are groups of
their own. Repeated rows in a batch are changes of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "batch string, attempt string, source string, lang string, tokenizer string, docs long, tokens long"


def signed_totals(changes: DataFrame) -> DataFrame:
    """The sums by group of ``changes``: ``source, lang, tokenizer, old_tokens,
    new_tokens``."""
    old, new = F.col("old_tokens"), F.col("new_tokens")
    return changes.groupBy(*GROUP).agg(
        F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("docs"),
        F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"),
    )


class TokenTotals:
    """The totals kept in the folder ``path``, which the first batch creates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _deltas(self) -> DataFrame:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        there = folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(folder)
        return self._spark.read.schema(SCHEMA).parquet(self._path) if there else self._spark.createDataFrame([], SCHEMA)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was there already."""
        if not self._deltas().where(F.col("batch") == batch).isEmpty():
            return False
        marked = signed_totals(changes).select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), "*")
        # One row for each group, so one file holds them.
        marked.coalesce(1).write.mode("append").parquet(self._path)
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` over all committed batches,
        without groups that have no documents left."""
        deltas = self._deltas()
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = deltas.join(counted, ["batch", "attempt"]).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where("docs != 0 or tokens != 0")
