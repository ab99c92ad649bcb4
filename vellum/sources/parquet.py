"""Parquet scans and sinks.

The scans take their schema from the files, never from a declaration. A
pattern scan pins the schema of the first matching file (in sorted path
order) so that the result does not depend on listing order, and fails when
nothing matches. Column pruning and filter pushdown come from Catalyst: only
the columns and row groups a later step needs are read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at ``path`` (a file or folder) under the schema its files store."""
    return spark.read.parquet(path)


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Every file a path or glob matches, zero-byte files included, sorted.

    Listing goes through Spark's file index (the same one a scan uses), so
    only file metadata is read; ``inputFiles`` never opens file contents.
    """
    try:
        files = spark.read.format("binaryFile").load(pattern).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no file matches {pattern!r}") from exc
        raise
    if not files:
        raise FileNotFoundError(f"no file matches {pattern!r}")
    return sorted(files)


def first_file_schema(spark: SparkSession, pattern: str):
    """Schema stored in the first file (sorted order) that ``pattern`` matches."""
    first = list_matching_files(spark, pattern)[0]
    return spark.read.parquet(first).schema


def scan_parquet_pattern(spark: SparkSession, pattern: str, merge_schema: bool = False) -> DataFrame:
    """Read every Parquet file matching ``pattern``.

    By default the schema is that of the first match in sorted path order:
    columns that only other files have are dropped, and columns they lack
    read as null. ``merge_schema=True`` opts into the union of all files'
    columns instead. Fails when nothing matches.
    """
    if merge_schema:
        list_matching_files(spark, pattern)
        return spark.read.option("mergeSchema", "true").parquet(pattern)
    schema = first_file_schema(spark, pattern)
    return spark.read.schema(schema).parquet(pattern)


def sink_parquet(df: DataFrame, destination: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet folder under its own schema.

    The default mode fails if ``destination`` exists; pass ``overwrite``,
    ``append`` or ``ignore`` to choose otherwise. Partitioning, file count
    and codec are left to Spark's settings.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    df.write.mode(mode).parquet(destination)


def parquet_round_trip(df: DataFrame, destination: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``destination`` and read it back under the stored schema."""
    sink_parquet(df, destination, mode)
    return scan_parquet(df.sparkSession, destination)
