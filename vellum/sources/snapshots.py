"""Snapshots of a growing table that readers see only once they are complete.

Under its folder, ``snapshots/<position>-<id>/`` holds the rows of one snapshot
and ``finished_snapshots/`` names those written to the end. A write stopped
half-way leaves a folder that nothing names, so readers pass over it and the
next try starts a new one. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_snapshot(rows: DataFrame, folder: str, upto: int) -> None:
    """Keep ``rows`` as the table's state at position ``upto``."""
    name = f"{upto:09d}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/snapshots/{name}")
    finished = rows.sparkSession.createDataFrame([(upto, name)], "upto bigint, name string")
    finished.coalesce(1).write.mode("append").parquet(f"{folder}/finished_snapshots")


def latest_snapshot(spark: SparkSession, folder: str) -> tuple[int, DataFrame] | None:
    """The position and rows of the newest complete snapshot."""
    finished = read_if_written(spark, f"{folder}/finished_snapshots")
    newest = finished and finished.orderBy(F.desc("upto"), "name").first()
    return (newest["upto"], spark.read.parquet(f"{folder}/snapshots/{newest['name']}")) if newest else None
