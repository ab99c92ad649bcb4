"""The divergence of sources against a plain recount, and its search for common terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vellum.llm import source_audit
from vellum.llm.byte_words import LETTERS, words_of

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = {k: k + 32 for k in range(65, 91)}


def recount(rows, least_docs, top_terms):
    rows = [(lang or "", source or "", (text or "").translate(SMALL)) for lang, source, text in rows]
    for lang in {r[0] for r in rows}:
        counts, docs = defaultdict(Counter), Counter()
        for own, source, text in rows:
            if own == lang:
                terms = Counter(TERM.findall(text))
                counts[source] += terms
                docs.update(terms.keys())
        kept = {t for t, n in docs.items() if n >= least_docs}

        def prices(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: prices(count) for source, count in counts.items()}
        of_lang = prices(sum(counts.values(), Counter()))
        for source, p in own.items():
            apart = [(other, sum(abs(p[t] - q[t]) for t in kept)) for other, q in own.items() if other != source]
            terms = [(t, p[t] - of_lang[t]) for t in kept if counts[source][t] and p[t] > of_lang[t]]
            for part, items, most in (("pair", apart, len(apart)), ("term", terms, top_terms)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                yield from ((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked))


def check(docs, least_docs, top_terms):
    got = sorted(tuple(r) for r in source_audit.source_divergence(docs, least_docs, top_terms).collect())
    assert got == sorted(recount([(r["lang"], r["source"], r["text"]) for r in docs.collect()], least_docs, top_terms))


@pytest.mark.parametrize("slice_terms", [1 << 18, 7])
def test_divergence_equals_a_recount(spark, odd_docs, sf0001, monkeypatch, slice_terms):
    monkeypatch.setattr(source_audit, "SLICE_TERMS", slice_terms)
    check(odd_docs, 2, 3)
    check(spark.read.parquet(f"{sf0001}/documents.parquet"), 30, 50)


def test_edges(spark, odd_docs):
    check(odd_docs, 30, 50)
    assert source_audit.source_divergence(odd_docs.where("false"), 30, 50).count() == 0


def test_common_places_equal_a_set_intersection():
    draw = np.random.default_rng(1)
    for few, many in ((0, 9), (5, 0), (3, 9000), (3000, 9000), (4000, 4000)):
        short, long = (np.sort(draw.choice(20_000, n, replace=False)) for n in (few, many))
        ours, theirs = source_audit.common_places(short, long, stride=16)
        assert short[ours].tolist() == long[theirs].tolist() == sorted(set(short) & set(long))


def test_words_equal_a_pattern():
    texts = ["", None, "Don't STOP é日本a!b", " x", "", "ÀB[c]`d`{e}"]
    words, word, row = words_of(pa.array(texts), LETTERS, lower=True)
    got = [(int(r), words[int(w)].as_py().decode()) for r, w in zip(row, word)]
    assert got == [(k, t) for k, text in enumerate(texts) for t in TERM.findall((text or "").translate(SMALL))]
