"""A table cut into buckets by a hash of its key, of which a change rewrites only some.

Each write puts whole buckets into a folder of its own and then lists them in the
table's manifest, in one file. Readers take every bucket from the last write listed
for it. So a write that stopped half-way leaves the table as it was, readers see
either all of a write or nothing, and no file that anyone may be reading is removed.
One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_MANIFEST = "write int, run string, bucket int, rows long"


class BucketedTable:
    """The table at ``path``, whose rows have ``schema`` and lie by ``key`` in ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int):
        self._spark, self._path, self._schema, self._key, self._buckets = spark, path.rstrip("/"), schema, key, buckets

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``bucket`` that each belongs to."""
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int"))

    def _listed(self) -> DataFrame:
        return self._spark.read.schema(_MANIFEST).parquet(f"{self._path}/manifest")

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The rows of the table, or of some of its buckets."""
        newest = self._listed().groupBy("bucket").agg(F.max_by(F.struct("run", "rows"), "write").alias("at"))
        # One row for each bucket.
        found = newest.where("at.rows > 0").select("bucket", "at.run").collect()
        data = f"{self._path}/data"
        paths = [f"{data}/run={run}/bucket={bucket}" for bucket, run in found if only is None or bucket in only]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, rows: DataFrame, only: Collection[int] | None = None) -> None:
        """Make ``rows`` the content of the table, or of the buckets ``only``, to which they all belong."""
        run = uuid.uuid4().hex
        if only is None:
            only = range(self._buckets)
            # A new table has no manifest to read yet.
            self._spark.createDataFrame([], _MANIFEST).write.mode("append").parquet(f"{self._path}/manifest")
        if not only:
            return
        data = f"{self._path}/data/run={run}"
        self.with_bucket(rows.select(*self._schema.names)).repartition("bucket").write.partitionBy("bucket").parquet(data)
        stored = self._spark.read.schema(StructType([*self._schema.fields, StructField("bucket", IntegerType())])).parquet(data)
        counts = {r["bucket"]: r["count"] for r in stored.groupBy("bucket").count().collect()}
        self._list_write(run, {bucket: counts.get(bucket, 0) for bucket in only})

    def _list_write(self, run: str, rows: dict[int, int]) -> None:
        write = (self._listed().agg(F.max("write")).first()[0] or 0) + 1
        listed = self._spark.createDataFrame([(write, run, bucket, n) for bucket, n in rows.items()], _MANIFEST)
        listed.coalesce(1).write.mode("append").parquet(f"{self._path}/manifest")

    def writes(self) -> list[list[int]]:
        """The buckets that each write so far replaced."""
        listed = self._listed().groupBy("write").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))
        return [r["buckets"] for r in listed.orderBy("write").collect()]
