"""Parquet write-and-read-back jobs for the review, vector and event tables.

Each job writes a table to a new folder (failing if it exists unless
overwrite is asked) and reads it back under the schema stored in the files:
dates, UTC instants, zone-less timestamps, list columns, nulls, empty and
non-ASCII text all come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.sources.parquet import parquet_round_trip
from vellum.sources.tables import read_table
from vellum.sources.workspace import fresh_path


def round_trip_table(spark: SparkSession, data_dir: str, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write table ``name`` to a new folder and read it back under the stored schema."""
    return parquet_round_trip(read_table(spark, data_dir, name), fresh_path(spark, f"{name}_copy"), mode)


def reviews_parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table after a Parquet write and read: dates, UTC instants, nulls and long texts intact."""
    return round_trip_table(spark, data_dir, "reviews")


def embeddings_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table after a Parquet write and read: list lengths, order and null elements intact."""
    return round_trip_table(spark, data_dir, "embeddings")


def events_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table after a Parquet write and read: zone-less timestamps keep their wall-clock values."""
    return round_trip_table(spark, data_dir, "events")


REVIEWS_PARQUET_ROUND_TRIP_SQL = "SELECT * FROM reviews"
EMBEDDINGS_ROUND_TRIP_SQL = "SELECT * FROM embeddings"
EVENTS_ROUND_TRIP_SQL = "SELECT * FROM events"
