"""Totals after inserts, deletes and revisions equal a recount."""

from __future__ import annotations

from vellum.llm.token_totals import TokenTotals

CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def test_batches_add_up_once(spark, tmp_out):
    kept = TokenTotals(spark, f"{tmp_out}/totals")
    assert kept.totals().count() == 0
    first = [("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 0), ("b", "en", "v1", None, 7)]
    second = [("a", "en", "v1", 10, 12), ("b", "en", "v1", 7, None), ("a", "en", "v2", None, 3), ("b", "de", "v1", None, None)]
    assert kept.commit("1", spark.createDataFrame(first, CHANGES))
    assert kept.commit("2", spark.createDataFrame(second, CHANGES))
    assert not kept.commit("2", spark.createDataFrame(second, CHANGES))
    assert kept.commit("3", spark.createDataFrame([], CHANGES))
    assert {tuple(r) for r in kept.totals().collect()} == {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0), ("a", "en", "v2", 1, 3)}


def test_a_batch_added_twice_at_once_counts_once(spark, tmp_out, monkeypatch):
    kept = TokenTotals(spark, f"{tmp_out}/totals")
    changes = spark.createDataFrame([("a", "en", "v1", None, 10)], CHANGES)
    other = TokenTotals(spark, f"{tmp_out}/none")
    kept.commit("1", changes)
    monkeypatch.setattr(kept, "_deltas", other._deltas)
    assert kept.commit("1", changes)
    assert [tuple(r) for r in TokenTotals(spark, f"{tmp_out}/totals").totals().collect()] == [("a", "en", "v1", 1, 10)]
