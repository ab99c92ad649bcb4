"""Targets follow the weights up to their limits, and sources come near them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vellum.llm import source_mix


def expected_targets(sizes, weights, share, most):
    """Fill by weight, stop full sources, and share their excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = [s for s in order if s not in full]
        target = {s: most * sizes[s] for s in full} | {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s for s in rest if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.randint(0, 60) ** 2) for i in range(3_000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    totals = {s: sum(n for _, own, n in rows if own == s) for s in ("a", "b", "c", None)}
    targets = expected_targets(totals, (3, 1, 2), 1.5, 2.0)

    got = source_mix.with_copies(sizes, source_mix.sampling_plan(sizes, (3, 1, 2), 1.5, 2.0), F.col("size")).collect()
    assert len(got) == len(rows)
    assert {r["copies"] for r in got} <= {0, 1, 2}
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert abs(own[0]["target"] - target) < 1e-6 * target and own[0]["source_size"] == totals[source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 0.001 * target
    again = source_mix.with_copies(sizes, source_mix.sampling_plan(sizes.repartition(2), (3, 1, 2), 1.5, 2.0), F.col("size")).collect()
    assert {(r["doc_id"], r["copies"]) for r in got} == {(r["doc_id"], r["copies"]) for r in again}


def test_odd_documents(spark, odd_docs):
    sized = odd_docs.withColumn("size", source_mix.word_count(F.col("text")))
    mixed = source_mix.with_copies(sized, source_mix.sampling_plan(sized, (3, 1, 2), 1.5, 2.0), F.col("size")).collect()
    assert len(mixed) == odd_docs.count()
    assert {r["doc_id"]: r["size"] for r in mixed} == {0: 11, 1: 11, 2: 0, 3: 0, 4: 0, 5: 40_000, 6: 3, 7: 6, 8: 11, 9: 4}
    assert all(r["copies"] is not None and 0 <= r["copies"] <= 2 for r in mixed)
    none = sized.where("false")
    assert source_mix.with_copies(none, source_mix.sampling_plan(none, (3, 1, 2), 1.5, 2.0), F.col("size")).count() == 0
    blank = sized.where("doc_id in (2, 3)")
    assert {r["copies"] for r in source_mix.with_copies(blank, source_mix.sampling_plan(blank, (1,), 1.5, 2.0), F.col("size")).collect()} == {0}


def test_documents_that_do_not_fit_are_passed_over(spark):
    rows = [(1_000 * s + i, f"s{s}", 100 if i else 90_000) for s in range(8) for i in range(900)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(3)
    plan = source_mix.sampling_plan(sizes, (1,), 0.45, 2.0)
    mixed = source_mix.with_copies(sizes, plan, F.col("size")).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    assert all(abs(r["taken"] - r["target"]) <= 0.001 * r["target"] for r in mixed.collect())
