"""Results equal scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import top_matches


def brute_force(vectors, queries, k):
    found = set()
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("block, scale", [(8_192, 100), (37, 100), (37, 10**8)])
def test_matches_equal_brute_force(spark, monkeypatch, block, scale):
    monkeypatch.setattr(top_matches, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_matches, "QUERY_BLOCK_ROWS", block)
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-scale, scale, 12) for i in range(300)}
    vectors |= {i: vectors[1] for i in range(300, 400)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, v array<long>")
    got = top_matches.top_matches(table, table.where("vec_id % 10 = 0"), 10)
    assert {tuple(r) for r in got.collect()} == brute_force(vectors, [i for i in vectors if i % 10 == 0], 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 0.0]), (5, []), (6, [2.0]), (7, [-1.0, 0.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, x array<float>").where(top_matches.usable(F.col("x")))
    table = table.select("vec_id", top_matches.scaled(F.col("x"), 2).alias("v"))
    got = top_matches.top_matches(table, table.where("vec_id in (0, 5) or vec_id is null"), 10).collect()
    assert {tuple(r) for r in got} == {(0, 1, 6, 8), (0, 2, 5, 0), (0, 3, 7, -4), (5, 1, 0, 0), (5, 2, 6, 0), (5, 3, 7, 0)}
    assert top_matches.top_matches(table.where("false"), table.where("false"), 10).count() == 0
    assert top_matches.top_matches(table.where("vec_id = 0"), table.where("vec_id = 0"), 10).count() == 0


def test_repeated_ids_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "BLOCK_ROWS", 37)
    rows = [(i, [i] * 4) for i in range(1, 201)] * 2 + [(0, [1] * 4)]
    # Ids with two vectors, each best on other slices.
    rows += [(i, v) for i in range(300, 320) for v in ([i, i, 0, 0], [0, 0, i, i + 1])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>").repartition(5)
    best = {}
    for i, v in rows[:-41] + rows[-40:]:
        best[i] = max(best.get(i, 0), sum(v))
    expected = sorted((-score, i) for i, score in best.items())[:30]
    got = top_matches.top_matches(table, table.where("vec_id = 0"), 30).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["rank"])] == [(0, n + 1, i, -s) for n, (s, i) in enumerate(expected)]


def test_cutoff_spares_most_totals():
    draw = np.random.default_rng(3)
    scores = np.stack([draw.integers(-100, 100, (50, 16)) @ draw.integers(-100, 100, (16, 8_000)) for _ in range(top_matches.SLICES)])
    others = np.ones(scores.shape[1:], bool)
    row, column = top_matches.listed(scores, others, 10)
    bound = np.array([np.sort(scores[:, q, column[row == q]].sum(axis=0))[-10] for q in range(50)])
    resolved, _ = top_matches.clearing(scores, others, bound)
    assert 500 <= len(resolved) < 0.1 * others.size
