"""Every stage keeps what it should, on odd and on empty documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == COLUMNS
        docs = kept.checkpoint()
    assert before * 0.5 < docs.count() < before
    assert docs.select("text").distinct().count() == docs.count()


def test_run_returns_token_ids(spark, sf0001):
    ids = pipeline.run(spark, sf0001)
    assert ids.columns == ["doc_id", "source", "lang", "ids"]
    assert ids.where("size(ids) = 0").count() == 0 < ids.count()


def test_odd_and_empty_documents(spark, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        for _, stage in pipeline.STAGES:
            docs = stage(spark, docs, "")
            docs.collect()


def test_scripts_of_many_characters_stay(spark):
    # Made-up texts: words of two Han characters, some more common than others.
    draw = np.random.default_rng(3)
    weight, chance = 1 / (np.arange(3_000) + 50), 1 / (np.arange(30_000) + 1_000)
    characters = draw.choice(0x4E00 + np.arange(3_000), (30_000, 2), p=weight / weight.sum())
    words = ["".join(map(chr, row)) for row in characters]
    rows = [(i, "".join(draw.choice(words, 100, p=chance / chance.sum())) + "。", "zh") for i in range(1_000)]
    rows += [(1_000 + i, f"The cat sat on the mat and saw {i} moons.", "en") for i in range(100)]
    rows += [(2_000, "Съешь же ещё этих мягких французских булок", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(1_100))


def test_documents_without_labels_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.keep_known_languages(spark, unlabelled, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 5, 7, 8, 9, 9]


def test_repeated_and_missing_ids(spark):
    # Made-up texts.
    one, other, third = ("".join(f"{word}{k} " for k in range(50)) for word in ("rain", "town", "tree"))
    rows = [(1, one), (5, one), (5, other), (5, other), (None, third), (None, third), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (pipeline.drop_exact_duplicates, pipeline.drop_near_duplicates):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert len(kept) == 3 and set(kept) == {(1, one), (5, other), (None, third)}


def test_documents_keep_their_own_columns(spark, sf0001):
    names = ["score", "lang_pred", "target", "copies", "source_size", "_key"]
    own = [F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *own, F.create_map(F.lit("id"), "doc_id").alias("more"))
    for _, stage in pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        for row in docs.collect():
            assert [row[name] for name in names] == [f"{name} {row['doc_id']}" for name in names]
            assert row["more"] == {"id": row["doc_id"]}
