"""Where jobs put intermediate and output folders.

Jobs that write tables, checkpoints or streaming state put them under the
shared folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. When it is unset and Spark runs in local mode (tests,
a laptop), a private folder is created once per process and registered as
the checkpoint folder. On a cluster an unset value is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The root of the shared work folder for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    with _LOCK:
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="vellum-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd-checkpoints")
        return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
        else:
            shared_dir(spark)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame) -> DataFrame:
    """``df`` read back from a table in the shared work folder.

    For jobs that join the last round's result with itself: a checkpoint keeps the size
    that the optimizer expected, a product over all joins so far. After some ten rounds
    it has so many digits that planning takes minutes. A written table has its true size."""
    path = fresh_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BucketedTables:
    """Intermediate tables in buckets by a column, for as long as the ``with`` block runs.

    For jobs that join the same large table by the same column in every round: Spark
    shuffles only the other side. The catalog forgets the tables at the end of the block."""

    def __init__(self, spark: SparkSession):
        self._spark, self._names = spark, []
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def __enter__(self) -> BucketedTables:
        return self

    def __exit__(self, *error: object) -> None:
        for name in self._names:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def write(self, df: DataFrame, by: str) -> DataFrame:
        """``df`` read back from a new table in buckets by the column ``by``."""
        name = f"vellum_{uuid.uuid4().hex}"
        self._names.append(name)
        placed = df.repartition(self._buckets, by)
        placed.write.format("parquet").bucketBy(self._buckets, by).option("path", fresh_path(self._spark, "buckets")).saveAsTable(name)
        return self._spark.table(name)
