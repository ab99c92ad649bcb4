"""Exactly-once sinks for Structured Streaming jobs.

``ChangelogSink`` is a ``foreachBatch`` writer: micro-batch ``n`` is written
to ``<path>/batch=<n>`` with overwrite, so a batch replayed after a failure
(same id, same rows, since file sources replay deterministically) replaces
its own earlier attempt and never doubles. Aggregations in update mode write
each changed key's new row; ``current_rows`` reads the latest row per key.

Append-only results use Spark's own file sink, whose commit log already makes
output exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.sources.snapshots import latest_snapshot, write_snapshot

BATCH_COLUMN = "batch"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) instead of executor memory: needed when state grows with the
    data, as the vote-id dedup state does. Applies to queries started
    afterwards; a query keeps the provider its checkpoint was created with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of all columns but ``keys``, by ``keys``."""
    return rows.groupBy(*keys).agg(*(F.sum(F.col(c).cast("long")).alias(c) for c in rows.columns if c not in keys))


def read_totals(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The sums over all micro-batches of a changelog written with ``total_by``."""
    return totals(spark.read.parquet(changelog).drop(BATCH_COLUMN), keys)


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch to its own folder. With
    ``total_by``, a micro-batch is written as sums of its other columns by these."""

    def __init__(self, path: str, total_by: Sequence[str] = ()):
        self.path, self.total_by = path.rstrip("/"), list(total_by)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.total_by:
            batch = totals(batch, self.total_by)
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")


def start_stream(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    changelog: str | None = None,
    path: str | None = None,
    total_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` writing to a changelog (``foreachBatch``) or to Spark's
    Parquet file sink (``path``), with progress and state in ``checkpoint``.

    ``available_now`` processes what has arrived and stops, the way a
    scheduled run does; otherwise ``processing_time`` sets the trigger of a
    long-running query.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if changelog:
        writer = writer.foreachBatch(ChangelogSink(changelog, total_by))
    elif path:
        writer = writer.format("parquet").option("path", path)
    else:
        raise ValueError("give a changelog folder or an output path")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


#: Where a changelog keeps its snapshots. Spark's readers of the changelog skip the folder.
COMPACTED = "_compacted"


def _effective_log(spark: SparkSession, changelog: str, schema=None, upto: int | None = None) -> DataFrame:
    """The batches a reader needs: the newest snapshot (as one batch) and the
    batches after it, optionally only up to batch ``upto``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(changelog)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    snapshot = latest_snapshot(spark, f"{changelog}/{COMPACTED}")
    if snapshot is not None:
        base, snap = snapshot
        batch_type = log.schema[BATCH_COLUMN].dataType
        log = snap.withColumn(BATCH_COLUMN, F.lit(base).cast(batch_type)).unionByName(log.where(F.col(BATCH_COLUMN) > base))
    return log


def _latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in set(keys) | {BATCH_COLUMN}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, changelog: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The latest row per key across all batches written so far.

    One partial aggregate over the changelog: each key keeps the row of its
    highest batch number. When the changelog has been compacted, only the
    newest snapshot and the batches after it are read.
    """
    return _latest_per_key(_effective_log(spark, changelog, schema), keys)


def compact_changelog(spark: SparkSession, changelog: str, keys: Sequence[str]) -> int:
    """Write the current rows as of the newest batch as a snapshot beside the
    changelog's batches and return that batch number.

    Readers then skip every batch up to it. Nothing is deleted: older batch
    folders stay where the stream wrote them. Safe to run while the stream
    writes newer batches.
    """
    upto = spark.read.parquet(changelog).agg(F.max(BATCH_COLUMN)).first()[0]
    snapshot = latest_snapshot(spark, f"{changelog}/{COMPACTED}")
    if snapshot is not None and snapshot[0] >= upto:
        return snapshot[0]
    rows = _latest_per_key(_effective_log(spark, changelog, upto=upto), keys)
    write_snapshot(rows, f"{changelog}/{COMPACTED}", upto)
    return upto
