"""Groups equal a plain computation, also when some texts are very frequent."""

from __future__ import annotations

import hashlib
import re

from vellum.llm import exact_dedup


def expected(rows):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, text in texts:
        groups.setdefault(text, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)


def test_frequent_and_rare_texts(spark):
    rows = [(i, "hot  text" if i % 3 == 1 else " warm\n" if i % 50 == 2 else f"text {i // 2}") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected(rows)


def test_odd_documents(spark, odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, exact_dedup.duplicate_groups(odd_docs).collect())) == expected(rows)
    assert exact_dedup.duplicate_groups(odd_docs.where("false")).count() == 0


def test_very_frequent_texts_are_settled_by_broadcast(spark):
    from pyspark.sql import functions as F

    from vellum.llm.exact_dedup import duplicate_groups, frequent_digests, text_digest

    # Made-up texts: one makes up a third of the rows, one a tenth, and the others are there once.
    text = F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 10 == 1, "b").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 30_000, 1, 7).select(F.col("id").alias("doc_id"), text.alias("text"))
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    found = {(r["keep_id"], r["group_size"]) for r in frequent_digests(digests).collect()}
    assert {(0, 10_000), (1, 2_000)} <= found and len(found) <= 200
    groups = duplicate_groups(docs)
    assert {(r["keep_id"], r["group_size"]) for r in groups.where("group_size > 1").distinct().collect()} == {(0, 10_000), (1, 2_000)}
