"""Trust scores against an exact linear solution."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from rowcompare import duck_views
from vellum.plans.trust import reviewer_trust_rank, trust_scores


def exact_trust(endorsements):
    people = sorted({p for pair in endorsements for p in pair})
    at = {p: i for i, p in enumerate(people)}
    n = len(people)
    w = np.zeros((n, n))
    for voter, author in endorsements:
        w[at[voter], at[author]] += 1
    given = w.sum(axis=1, keepdims=True)
    step = np.where(given > 0, w / np.maximum(given, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))))


def test_trust_matches_exact_solution(spark):
    # Made-up endorsements: a circle, a chain out of it, a hot voter and repeated pairs.
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (1, 2)] + [(7, k) for k in range(8, 60)] + [(k, 1) for k in range(8, 30)]
    got = {r["customer_id"]: r["trust"] for r in trust_scores(spark.createDataFrame(pairs, "voter bigint, author bigint")).collect()}
    expected = exact_trust(pairs)
    assert got.keys() == expected.keys()
    assert all(got[p] == pytest.approx(expected[p], rel=1e-3) for p in expected)
    assert trust_scores(spark.createDataFrame([], "voter bigint, author bigint")).count() == 0


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_people_and_endorsements(spark, data_root, copy):
    con = duckdb.connect()
    duck_views(con, f"{data_root}/{copy}")
    pairs = con.sql("""
        WITH v AS (SELECT * FROM vote_events QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY received_at) = 1),
        a AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
        SELECT voter_id, customer_id FROM (SELECT DISTINCT voter_id, review_id FROM v WHERE helpful) JOIN a USING (review_id)
        WHERE voter_id <> customer_id""").fetchall()
    expected = exact_trust(pairs)
    rows = reviewer_trust_rank(spark, f"{data_root}/{copy}").collect()
    assert {r["customer_id"] for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        voters = [v for v, author in pairs if author == r["customer_id"]]
        assert (r["endorsements"], r["endorsers"]) == (len(voters), len(set(voters)))
        assert r["trust"] == pytest.approx(expected[r["customer_id"]], rel=1e-3)


def test_rounds_send_nobodys_trust_through_the_driver(spark, monkeypatch):
    # Made-up endorsements: a circle of three.
    endorsements = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "voter bigint, author bigint")
    plans, checkpoint = [], type(endorsements).checkpoint

    def noted(rows):
        kept = checkpoint(rows)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(type(endorsements), "checkpoint", noted)
    trust_scores(endorsements, tolerance=1.0)
    rounds = [plan for plan in plans if "share" in plan]
    assert rounds and not any("BroadcastExchange" in plan for plan in rounds)
