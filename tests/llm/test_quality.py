"""Quality scores on held-out documents, word vectors against a plain count, and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import quality
from vellum.llm.queries import document_quality


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good = scored["quality"] == 1
    assert 200 < len(scored) and scored["score"].between(0, 1).all()
    assert ((scored["predicted"] == 1) == good).mean() > 0.97
    assert np.square(scored["score"] - good).mean() < 0.03


def test_word_vectors_sum_the_neighbours(spark):
    texts = ["the cat sat, the CAT sat 12 times", "x", None, "", "cat"]
    got = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    fixed, expected = quality._fixed_vectors(), np.zeros((quality.ROWS, quality.SIZE))
    import xxhash

    for text in filter(None, texts):
        rows = [xxhash.xxh64_intdigest(w) % quality.ROWS for w in re.findall(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9\s]+", text)]
        for k, word in enumerate(rows):
            for other in rows[max(k - quality.REACH, 0) : k] + rows[k + 1 : k + 1 + quality.REACH]:
                expected[word] += fixed[other]
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9)
    assert np.allclose(got, expected, atol=1e-6)


def test_odd_rows_and_missing_labels(spark, odd_docs):
    labelled = odd_docs.select("doc_id", (F.col("doc_id") % 3).cast("int").alias("label"))
    for examples in (labelled, labelled.where("label = 1"), labelled.where("false")):
        model = quality.learn_quality(odd_docs, examples)
        scored = quality.score_quality(odd_docs, model)
        assert scored.columns == [c for c in odd_docs.columns if c != "score"] + ["score"]
        scores = {r["doc_id"]: r["score"] for r in scored.collect()}
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores.values())
        assert scores[2] == scores[3] == scores[4]
    assert scores[0] == pytest.approx(0.5)
    assert quality.score_quality(odd_docs.where("false"), model).count() == 0
