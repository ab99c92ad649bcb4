"""Token ids in ORC files, sorted by document id.

Ids are written as integer lists, which ORC stores run-length encoded, in
files whose stripes tasks read in parallel. Row indexes and Bloom filters on
the document id let a lookup skip the stripes and row groups without it.

Every document ends with an end id, so a null or empty text has that id alone.
Documents that share an id lie side by side, ordered by text.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vellum.llm.byte_bpe import id_lists, rows_of
from vellum.llm.word_runs import RunEncoder, slices

#: Rows in a row group, the smallest part that an index lets a reader skip.
ROW_GROUP_ROWS = 1_000

SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> RunEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
        raise ValueError("the tokenizer must be byte-level, without a normaliser")
    # The tokenizer's own two steps; without its wrapper they take half the time on single words.
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    return RunEncoder(lambda runs: [[token.id for piece, _ in split(run) for token in merge(piece)] for run in runs])


def _with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> pa.ListArray:
    return id_lists(np.insert(ids, first[1:], end_id), first + np.arange(len(first)))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the ids to a new ORC folder, each file
    holding a range of document ids in ascending order. ``part_start`` counts
    the ids before a document in its own part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = _encoder(tokenizer_json), 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            lists = _with_end(*encoder.encode(batch["text"]), end_id)
            count = np.diff(lists.offsets.to_numpy())
            start = position + np.cumsum(count) - count
            position += int(count.sum())
            columns = [batch["doc_id"], batch["part"], pa.array(start, pa.int64()), pa.array(count, pa.int32()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", ROW_GROUP_ROWS)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files; ``start`` counts the ids
    of all documents before this one."""
    files = spark.read.schema(SCHEMA).orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One row for each written file, so the broadcast side is as small as the file listing.
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("offset")).alias("start"), F.col("n_tokens").cast("long"), "ids"
    )


@F.arrow_udf(T.LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return pa.array((zlib.crc32(ids) for ids in rows_of(lists)), pa.int64())
