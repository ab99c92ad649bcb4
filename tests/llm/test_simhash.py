"""Fingerprints and components equal a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from vellum.llm import simhash


def fingerprint(text, words=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    shingles = [" ".join(split[i : i + words]) for i in range(max(1, len(split) - words + 1))] if split else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    found = {}
    for start in sorted(prints):
        if start not in found:
            found[start], todo = start, [start]
            while todo:
                at = todo.pop()
                new = [i for i in prints if i not in found and (prints[i] ^ prints[at]).bit_count() <= distance]
                found.update(dict.fromkeys(new, start))
                todo += new
    return found


def groups(docs, distance=2):
    rows = simhash.near_duplicate_groups(docs, 3, distance).collect()
    return {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows}


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_edited_copies(spark, distance):
    # Made-up texts: each with copies that change a few words.
    draw, texts = random.Random(4), {}
    for base in range(40):
        words = [f"w{draw.randint(0, 400)}" for _ in range(300)]
        for copy in range(4):
            edited = list(words)
            for _ in range(copy):
                edited[draw.randrange(300)] = "New"
            texts[4 * base + copy] = " ".join(edited)
    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = components(prints, distance)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert groups(docs, distance) == {i: (prints[i], expected[i]) for i in texts}
    assert distance == 0 or len(set(expected.values())) < len(set(prints.values()))


def test_odd_documents(spark, odd_docs):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert groups(odd_docs) == {i: (prints[i], c) for i, c in components(prints, 2).items()}
    assert groups(odd_docs.where("false")) == {}


def test_chain_through_a_document_without_id(spark, monkeypatch):
    # Made-up fingerprints: the first and the last are linked only by the one between them.
    prints = {"a": 0b0, "b": 0b11, "c": 0b1111}
    hashes = F.array(F.element_at(F.create_map(*(F.lit(x) for item in prints.items() for x in item)), F.col("text")).cast("long"))
    monkeypatch.setattr(simhash, "shingle_hashes", lambda text, words: hashes)
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "doc_id long, text string")
    assert groups(docs) == {1: (0b0, 1), None: (0b11, 1), 3: (0b1111, 1)}


def test_odd_distance_is_refused(spark, odd_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(odd_docs, 3, 3)
