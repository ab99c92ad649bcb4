"""Named tables in a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(for example ``reviews.parquet`` and ``vote_events.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))
