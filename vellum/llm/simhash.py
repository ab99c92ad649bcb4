"""Near-duplicate documents by SimHash and meeting in the middle.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. Two fingerprints within an even distance d share at least one
variant that differs from each in at most d / 2 bits. So every distinct
fingerprint sends out all its variants within half the distance, equal variants
meet by a shuffle, and those that meet are checked and linked. Members of one
variant are all within d of each other, so linking each to the next keeps every
connection without forming all pairs. Copies share one fingerprint and are
never paired.

Null, empty and blank texts have no shingle and fingerprint zero; they are
linked like any other. A text of fewer words than a shingle is one shingle.
Rows that repeat an id fall into the component of each of their texts. Rows with
a null id link others like any row, but don't name a component.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.components import connected_components

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column, words: int) -> Column:
    """XXH64 (seed 42) of each run of ``words`` words, lower-cased in A to Z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    split = F.filter(F.split(lower, _WHITE_SPACE), lambda w: w != "")

    def shingles(all_words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(all_words) - words, F.lit(0)))
        joined = lambda i: F.concat_ws(" ", *(F.get(all_words, i + k) for k in range(words)))
        return F.transform(starts, lambda i: F.xxhash64(joined(i)))

    # One-element arrays name the word list once, so that it is not split anew for every shingle.
    hashed = F.transform(F.array(split), shingles)[0]
    return F.when(F.size(split) > 0, hashed).otherwise(F.array().cast("array<long>"))


def majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows with ``hashes``, in its place the 64 bits that more than half of a row's hashes have."""
    for batch in batches:
        offsets, values = batch["hashes"].offsets.to_numpy(), batch["hashes"].values.to_numpy()
        out = np.zeros(batch.num_rows, np.int64)
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            bits = np.unpackbits(values[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            out[row] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > b - a, bitorder="little").view(np.int64)[0]
        yield batch.drop_columns(["hashes"]).append_column("fingerprint", pa.array(out))


def flip_masks(most: int) -> list[int]:
    """All 64-bit integers, as signed ones, with at most ``most`` bits set."""
    chosen = itertools.chain.from_iterable(itertools.combinations(range(64), n) for n in range(most + 1))
    return [n - (1 << 64) if n >> 63 else n for n in (sum(1 << k for k in bits) for bits in chosen)]


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links between the rows of ``prints`` (``fingerprint``, each once)
    that connect all within ``distance`` bits."""
    if distance < 0 or distance % 2:
        raise ValueError("distance must be even, so that half of it is a number of bits")
    masks = F.array(*(F.lit(m).cast("long") for m in flip_masks(distance // 2)))
    variants = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    met = Window.partitionBy("variant").orderBy("fingerprint")
    pairs = variants.select(F.lag("fingerprint").over(met).alias("a"), F.col("fingerprint").alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def linked_documents(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with, in place of ``text``, its
    ``fingerprint``, ``linked``, one fingerprint that stands for all connected
    ones, and ``component_id``, the smallest id among their rows."""
    kept = docs.drop("text")
    hashes = docs.select(*kept.columns, shingle_hashes(F.col("text"), words).alias("hashes"))
    hashed = hashes.mapInArrow(majority_bits, T.StructType([*kept.schema.fields, T.StructField("fingerprint", T.LongType())])).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    components = connected_components(near_fingerprints(prints, distance), "a", "b").toDF("fingerprint", "linked")
    linked = prints.join(components, "fingerprint", "left").withColumn("linked", F.coalesce("linked", "fingerprint"))
    names = linked.groupBy("linked").agg(F.min("least_id").alias("component_id"))
    return hashed.join(linked.drop("least_id").join(names, "linked"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``
    (``doc_id``, ``text``). A component is named by its smallest id."""
    linked = linked_documents(docs.select(F.col("doc_id").cast("long"), "text"), words, distance)
    return linked.select("doc_id", "fingerprint", "component_id")
