"""The landing job as a stream: new landed files are audited, read,
validated and appended as they arrive.

The stream reads rows of the landed-files table (one row per file, bytes in
``content``) from a folder where deliveries of such rows appear. Output
columns are fixed before the stream starts (from the reference file), so
every micro-batch produces the same schema. Each micro-batch writes its file
statuses, left-out files, clean rows and rejects to ``<table>/batch=<id>``
with overwrite: a batch replayed after a restart replaces its own earlier
attempt, so no file is lost or read twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vellum.plans.landing import INGEST_COLUMNS, IngestOutputs, ingest_landed_files


@dataclass
class LandingTables:
    """Folders of the landing tables: file statuses, left-out files, clean rows, rejects."""
    audit: str
    left_out: str
    clean: str
    rejected: str


class LandingBatchWriter:
    """``foreachBatch`` target: one landing run over the files of a micro-batch."""

    def __init__(self, targets: list[tuple[str, str]], tables: LandingTables):
        self.targets = list(targets)
        self.tables = tables

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        outputs = IngestOutputs(
            f"{self.tables.audit}/{part}",
            f"{self.tables.left_out}/{part}",
            f"{self.tables.clean}/{part}",
            f"{self.tables.rejected}/{part}",
        )
        ingest_landed_files(files, self.targets, outputs, mode="overwrite")


def start_landing_stream(files: DataFrame, targets: list[tuple[str, str]], tables: LandingTables, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the landing job over a stream of landed-file rows."""
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(LandingBatchWriter(targets, tables))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed_rows(spark: SparkSession, tables: LandingTables) -> DataFrame:
    """Every row the stream has read so far: clean rows and rejects."""
    clean = spark.read.parquet(tables.clean).select(*INGEST_COLUMNS)
    rejected = spark.read.parquet(tables.rejected).select(*INGEST_COLUMNS)
    return clean.unionByName(rejected)
