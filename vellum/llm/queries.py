"""The corpus operators applied to whole tables, with the settings used in production.

Each function takes a session and the folder that holds the tables, and returns
a row for each row of the table it judges. Digests stand in for texts and ids,
so that results can be compared without carrying them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import byte_bpe, exact_dedup, language_id, main_text, quality, simhash, source_audit, source_mix, token_files, top_matches, turn_repair, url_filter
from vellum.sources.tables import read_table
from vellum.sources.workspace import ensure_checkpoint_dir, fresh_path

#: Files in the tokenizer folder.
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"
END_ID = 2
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = (3, 1, 2), 1.5, 2.0
SHINGLE_WORDS, BITS_APART = 3, 2
MATCHES, VECTOR_SCALE = 10, 1024
#: Documents from this score on count as good.
GOOD_SCORE = 0.7
#: Documents of a language that a term must occur in, and terms reported for a source.
TERM_DOCUMENTS, TYPICAL_TERMS = 30, 50
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and text."""
    ranks = byte_bpe.read_ranks(_tokenizer_file(RANKS_FILE, tokenizer_dir))
    return byte_bpe.round_trips(read_table(spark, data_dir, "documents"), ranks)


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the token files, read back from them."""
    with open(_tokenizer_file(TOKENIZER_FILE, tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    ensure_checkpoint_dir(spark)
    vectors = read_table(spark, data_dir, "embeddings").where(top_matches.usable(F.col("embedding")))
    vectors = vectors.select("vec_id", top_matches.scaled(F.col("embedding"), VECTOR_SCALE).alias("v"))
    return top_matches.top_matches(vectors, vectors.where("vec_id % 100 = 0"), MATCHES)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")).checkpoint()
    plan = source_mix.sampling_plan(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return source_mix.with_copies(sizes, plan, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.declared_links(pages), URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicates it belongs with."""
    ensure_checkpoint_dir(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, BITS_APART)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.learn_blocks(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays for every document's text."""
    ensure_checkpoint_dir(spark)
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of them."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    languages = language_id.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify_languages(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's faults, its cheapest repair and a digest of the repaired turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    edits = turn_repair.find_edits(turns).checkpoint()
    digests = turn_repair.conversation_digests(turn_repair.repaired_turns(turns, edits)).withColumnRenamed("conv_id", "of")
    return edits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each language's sources differ in their words, and each source's typical terms."""
    ensure_checkpoint_dir(spark)
    return source_audit.source_divergence(read_table(spark, data_dir, "documents"), TERM_DOCUMENTS, TYPICAL_TERMS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
