"""Core numbers against plain peeling."""

from __future__ import annotations

import random

import duckdb
import pytest

from rowcompare import duck_views
from vellum.operators.cores import core_numbers
from vellum.plans.trust import vote_ring_cores
from vellum.sources.workspace import BucketedTables


def peeled(pairs):
    near = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    links, cores, k = {p: len(n) for p, n in near.items()}, {}, 0
    while near:
        person = min(near, key=lambda p: len(near[p]))
        k = max(k, len(near[person]))
        cores[person] = k
        for other in near.pop(person):
            near[other].discard(person)
    return {(p, links[p], cores[p]) for p in cores}


def test_cores_equal_peeling(spark):
    draw = random.Random(3)
    # A hub of many links, a ring in which all vote for all, a chain, and chance links.
    pairs = [(0, k) for k in range(1, 3_000)] + [(a, b) for a in range(10, 22) for b in range(10, 22)]
    pairs += [(k, k + 1) for k in range(5_000, 5_012)] + [(draw.randrange(300), draw.randrange(300)) for _ in range(900)]
    pairs += [(None, 1), (1, None), (7_000, 7_000)]
    rows = core_numbers(spark.createDataFrame(pairs, "x bigint, y bigint"), "x", "y").collect()
    assert {tuple(r) for r in rows} == peeled(pairs) and len(rows) == len(peeled(pairs))
    assert core_numbers(spark.createDataFrame([], "x bigint, y bigint"), "x", "y").count() == 0


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_voters_and_authors(spark, data_root, copy):
    con = duckdb.connect()
    duck_views(con, f"{data_root}/{copy}")
    pairs = con.sql("""
        WITH r AS (SELECT review_id, ingested_at, customer_id FROM reviews UNION ALL SELECT review_id, ingested_at, customer_id FROM recent_reviews),
        a AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1),
        v AS (SELECT * FROM (FROM vote_events UNION ALL FROM recent_votes) QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY received_at) = 1)
        SELECT voter_id, customer_id FROM v JOIN a USING (review_id) WHERE helpful""").fetchall()
    rows = vote_ring_cores(spark, f"{data_root}/{copy}").collect()
    assert {tuple(r) for r in rows} == peeled(pairs) and len(rows) == len(peeled(pairs))


def test_only_the_other_side_of_a_bucketed_table_is_shuffled(spark):
    rows = spark.range(1_000).selectExpr("id % 50 AS a", "id")
    with BucketedTables(spark) as tables:
        joined = tables.write(rows, "a").join(spark.range(10).withColumnRenamed("id", "a").hint("merge"), "a")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert joined.count() == 200
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("vellum_")]
