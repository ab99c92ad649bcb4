"""Held-out accuracy, the filter's answers, and odd texts."""

from __future__ import annotations

import numpy as np

from vellum.llm import language_id
from vellum.llm.queries import document_languages


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_filter_answers_for_many_languages():
    draw = np.random.default_rng(1)
    grams = {f"l{k:02d}": draw.integers(0, 2**63, 3_000).astype(np.uint64) for k in range(70)}
    built = language_id.LanguageFilter.build(grams)
    assert built.slots.shape[0] == 2
    for k, name in enumerate(built.languages):
        one, other = language_id._slots(grams[name])
        both = built.slots[k // 64][one] & built.slots[k // 64][other]
        assert (both >> np.uint64(k % 64) & np.uint64(1)).all()


def test_odd_documents(spark, odd_docs):
    languages = language_id.learn_languages(odd_docs)
    assert languages.languages == ["de", "en"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd_docs, languages).collect()}
    assert got[0][0] == got[1][0] == got[5][0] == "en" and got[7][0] == "de"
    assert [got[i] for i in (2, 3, 4, 6)] == [("und", 0.0)] * 4
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = language_id.learn_languages(odd_docs.where("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(odd_docs.where("false"), languages).count() == 0
