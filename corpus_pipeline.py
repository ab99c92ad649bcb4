"""A training corpus from raw documents, in five stages.

Each stage takes a session, the documents that the stage before kept, and the
folder that holds the tables. All but the last return documents with the columns
they came with; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm import byte_bpe, exact_dedup, language_id, simhash, source_mix
from vellum.llm.queries import BITS_APART, MIX_MOST, MIX_SHARE, MIX_WEIGHTS, RANKS_FILE, SHINGLE_WORDS
from vellum.sources.tables import read_table
from vellum.sources.workspace import ensure_checkpoint_dir, fresh_path

#: A document is of no learnt language when its language contains less of it than this.
LEAST_LANGUAGE_SCORE = 0.2


def _aside(docs: DataFrame, *read: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``read`` renamed, so that an operator's own
    columns don't replace them, and the columns that name them as before."""
    names = {c: c if c in read else f"_own_{k}" for k, c in enumerate(docs.columns)}
    return docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), [F.col(n).alias(c) for c, n in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without letters or in no learnt language go. With no labels to
    learn a language from, all with letters stay."""
    ensure_checkpoint_dir(spark)
    languages = language_id.learn_languages(docs)
    if not languages.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, own = _aside(docs, "text")
    judged = language_id.identify_languages(docs, languages)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*own)


def _one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` and ``text_sha256`` of ``chosen``.
    The text tells rows apart that repeat an id or have none."""
    # A null id is left out of the key.
    key = F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias("_key")
    digest = F.lower(F.hex(exact_dedup.text_digest(F.col("text")))).alias("text_sha256")
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", digest).select("_doc", key)
    # Spark hashes no maps.
    values = [F.to_json(F.struct(F.col(f"_doc.`{c}`").alias("c"))) if "map<" in kind else F.col(f"_doc.`{c}`") for c, kind in docs.dtypes]
    turn = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64(*values)))
    found = keyed.join(chosen.select(key), "_key", "left_semi").withColumn("_turn", turn)
    return found.where("_turn = 1").select("_doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays."""
    ensure_checkpoint_dir(spark)
    return _one_row_each(docs, exact_dedup.duplicate_groups(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id stays."""
    ensure_checkpoint_dir(spark)
    digest = F.lower(F.hex(exact_dedup.text_digest(F.col("text")))).alias("text_sha256")
    linked = simhash.linked_documents(docs.select("doc_id", digest, "text"), SHINGLE_WORDS, BITS_APART)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")).alias("first")
    return _one_row_each(docs, linked.groupBy("linked").agg(first).select("first.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources meet their target weights; a document taken twice is there twice.
    Documents without words have size 0, so the mix needs none of them."""
    ensure_checkpoint_dir(spark)
    sizes = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")).checkpoint()
    plan = source_mix.sampling_plan(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    docs, own = _aside(docs, "doc_id", "source", "text")
    taken = source_mix.with_copies(docs, plan, source_mix.word_count(F.col("text"))).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*own)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; none for a null or empty text. Repeated rows come out alike."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return byte_bpe.with_ids(docs.select("doc_id", "source", "lang", "text"), ranks)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
