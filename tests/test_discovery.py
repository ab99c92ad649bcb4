"""Approximate, graph, model and similarity queries against exact brute force."""

from __future__ import annotations

import collections

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcompare import duck_views
from vellum.operators import biases, minhash
from vellum.operators.biases import fit_biases
from vellum.operators.components import linked_components
from vellum.operators.minhash import near_duplicate_pairs
from vellum.plans import discovery as D
from vellum.plans import estimates as E
from vellum.plans import sentiment as S


def _latest_rated(con):
    return con.sql(
        """
        SELECT product_id, customer_id, CAST(star_rating AS INTEGER) AS r FROM (
          SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews
        ) WHERE rn = 1 AND star_rating IN ('1','2','3','4','5') AND customer_id IS NOT NULL AND product_id IS NOT NULL
        """
    ).fetchall()


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    duck_views(c, sf001)
    return c


def test_bias_model_matches_exact_solution(spark, sf001, con):
    rows = _latest_rated(con)
    products = sorted({p for p, _, _ in rows})
    customers = sorted({c for _, c, _ in rows})
    pi = {p: i for i, p in enumerate(products)}
    ci = {c: len(products) + i for i, c in enumerate(customers)}
    n = len(products) + len(customers) + 1
    a = np.zeros((n, n))
    y = np.zeros(n)
    mu_i = n - 1
    for p, c, r in rows:
        idx = [pi[p], ci[c], mu_i]
        for i in idx:
            y[i] += r
            for j in idx:
                a[i, j] += 1
    for i in range(n - 1):
        a[i, i] += 10.0
    sol = np.linalg.solve(a, y)
    got = {r["product_id"]: r for r in D.rating_bias_model(spark, sf001).collect()}
    counts = collections.Counter(p for p, _, _ in rows)
    assert set(got) == set(products)
    for p in products:
        assert got[p]["ratings"] == counts[p]
        assert abs(got[p]["bias"] - sol[pi[p]]) < 1e-3
        assert abs(got[p]["adjusted"] - (sol[mu_i] + sol[pi[p]])) < 1e-3


def test_components_match_union_find(spark, sf001, con):
    pairs = con.sql("SELECT DISTINCT customer_id, product_id FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_customer = collections.defaultdict(list)
    for c, p in pairs:
        by_customer[c].append(p)
        find(p)
    for ps in by_customer.values():
        for p in ps[1:]:
            ra, rb = find(ps[0]), find(p)
            if ra != rb:
                parent[ra] = rb
    groups = collections.defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            expected[m] = (smallest, len(members))
    got = {r["product_id"]: (r["component"], r["size"]) for r in D.product_co_reviewer_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # Made-up graph: a chain a-b-c-d through members, plus an isolated item.
    edges = spark.createDataFrame(
        [("m1", "d"), ("m1", "c"), ("m2", "c"), ("m2", "b"), ("m3", "b"), ("m3", "a"), ("m4", "z")], "m string, i string"
    )
    got = {r["i"]: (r["component"], r["size"]) for r in linked_components(edges, "i", "m").collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "z": ("z", 1)}


def test_components_of_a_long_chain_and_a_wide_star(spark):
    # Made-up graph: member k touches items k and k + 1; one more member touches 500 other items.
    chain = [(f"m{k}", k + d) for k in range(1_000) for d in (0, 1)]
    edges = spark.createDataFrame([*chain, *(("hub", 5_000 + k) for k in range(500))], "m string, i long")
    got = {r["i"]: (r["component"], r["size"]) for r in linked_components(edges, "i", "m").collect()}
    assert got == {k: (0, 1_001) for k in range(1_001)} | {5_000 + k: (5_000, 500) for k in range(500)}


def _exact_biases(rows, n_items, n_users):
    """The minimiser by a plain linear solve: item biases, user biases and mu."""
    size = n_items + n_users
    a, y = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    for i, u, r in rows:
        at = np.array([i, n_items + u, size])
        a[np.ix_(at, at)] += 1
        y[at] += r
    a[np.arange(size), np.arange(size)] += 10.0
    return np.linalg.solve(a, y)


def test_biases_with_a_hot_and_dense_item(spark):
    # Made-up ratings: 300 users rate 6 items, and one item a third of the time.
    draw = np.random.default_rng(3)
    rows = [(int(i), u, float(draw.integers(1, 6))) for u in range(300) for i in [*range(1, 6), 0, 0]]
    mu, items, _ = fit_biases(spark.createDataFrame(rows, "i long, u long, r double"), "i", "u", "r")
    exact = _exact_biases(rows, 6, 300)
    assert abs(mu - exact[306]) < 1e-3
    assert all(abs(row["bias"] - exact[row["i"]]) < 1e-3 for row in items.collect())


def test_biases_of_busy_reviewers_on_busy_products_take_few_rounds(spark, monkeypatch):
    # Made-up ratings: 150 users who rated each of 150 items, generous ones the first half, and 400 who rated two.
    draw = np.random.default_rng(5)
    rows = [(i, u, float(np.clip(draw.normal(2.5 + (i < 75) + (u % 3), 1), 1, 5))) for i in range(150) for u in range(150)]
    rows += [(int(i), u, float(draw.integers(1, 6))) for u in range(150, 550) for i in draw.integers(0, 200, 2)]
    rows += [(i, 0, 3.0) for i in range(150, 200)]
    rounds, left = [], biases._Ratings.left
    monkeypatch.setattr(biases._Ratings, "left", lambda *args: rounds.append(1) or left(*args))
    mu, items, users = fit_biases(spark.createDataFrame(rows, "i long, u long, r double").repartition(4), "i", "u", "r")
    exact = _exact_biases(rows, 200, 550)
    assert abs(mu - exact[750]) < 1e-4
    assert max(abs(row["bias"] - exact[row["i"]]) for row in items.collect()) < 1e-4
    assert max(abs(row["bias"] - exact[200 + row["u"]]) for row in users.collect()) < 1e-4
    assert len(rounds) <= 15


def _jaccard_words(a, b):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}

    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_a_text_copied_thousands_of_times_keeps_all_pairs(spark):
    # Made-up texts: one text 2,500 times and one near copy of it.
    words = [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(words)) for i in range(2_500)] + [(9_999, " ".join(words[:-1] + ["edit"]))]
    pairs = near_duplicate_pairs(spark.createDataFrame(texts, "id int, t string"), "id", "t")
    found = pairs.groupBy("similarity").agg(F.count("*"), F.count_distinct("id_a", "id_b")).orderBy("similarity").collect()
    near, same = 2_500, 2_500 * 2_499 // 2
    assert [tuple(r) for r in found] == [(57 / 59, near, near), (1.0, same, same)]


def test_only_texts_that_share_a_bucket_are_paired(spark, monkeypatch):
    # Made-up texts: 200 that have nothing in common, and an edited copy of the first.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(200)]
    texts.append((200, texts[0][1] + " edit"))
    paired, pair = [], minhash.pairs_within
    monkeypatch.setattr(minhash, "pairs_within", lambda rows, key, member: paired.append((key, rows)) or pair(rows, key, member))
    found = near_duplicate_pairs(spark.createDataFrame(texts, "id int, t string"), "id", "t").collect()
    assert [tuple(r) for r in found] == [(0, 200, 58 / 59)]
    buckets = next(rows for key, rows in paired if key == "bucket")
    assert buckets.select("set_key").distinct().count() == 2


def test_near_duplicates_recall_and_precision(spark):
    # Made-up texts: random word sequences and edited copies of them.
    rng = np.random.default_rng(7)
    vocab = [f"w{i}" for i in range(500)]
    texts = {}
    for base in range(30):
        words = list(rng.choice(vocab, size=60))
        texts[f"b{base:02d}"] = " ".join(words)
        for copy in range(3):
            edited = list(words)
            for _ in range(copy):
                edited[int(rng.integers(0, 60))] = "edit"
            texts[f"b{base:02d}c{copy}"] = " ".join(edited)
    texts["short"] = "too short to count"
    texts["upper"] = texts["b00"].upper()
    df = spark.createDataFrame(sorted(texts.items()), "review_id string, review_body string")
    got = {(r["review_id_a"], r["review_id_b"]): r["similarity"] for r in near_duplicate_pairs(df, "review_id", "review_body").collect()}
    ids = sorted(t for t in texts if t != "short")
    expected = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            j = _jaccard_words(texts[a], texts[b])
            if j >= 0.8:
                expected[(a, b)] = j
    assert set(got) == set(expected)
    for k, v in got.items():
        assert abs(v - expected[k]) < 1e-9


def test_near_duplicates_on_reviews_match_brute_force(spark, sf001, con):
    rows = con.sql(
        "SELECT review_id, review_body FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) rn FROM reviews) WHERE rn = 1"
    ).fetchall()
    docs = {}
    for rid, body in rows:
        if body is not None and len(body.lower().split()) >= 10:
            w = body.lower().split()
            docs[rid] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    index = collections.defaultdict(list)
    for rid, sh in docs.items():
        for s in sh:
            index[s].append(rid)
    candidates = set()
    for ids in index.values():
        ids = sorted(ids)
        for i in range(len(ids)):
            for j in range(i + 1, len(ids)):
                candidates.add((ids[i], ids[j]))
    expected = {(a, b) for a, b in candidates if len(docs[a] & docs[b]) / len(docs[a] | docs[b]) >= 0.8}
    got = {(r[0], r[1]) for r in D.near_duplicate_reviews(spark, sf001).collect()}
    assert got == expected


def test_distinct_reviewer_estimates_within_bounds(spark, sf001, con):
    exact = {r[0]: (r[1], r[2]) for r in con.sql(E.EXACT_DISTINCT_REVIEWERS_SQL).fetchall()}
    got = {r["product_id"]: (r["rows"], r["reviewers_estimate"]) for r in E.approx_distinct_reviewers(spark, sf001).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for p, (rows, n) in exact.items():
        assert got[p][0] == rows
        err = abs(got[p][1] - n) / max(n, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_heavy_products(spark, sf001, con):
    exact = {r[0]: r[1] for r in con.sql(E.EXACT_HEAVY_PRODUCTS_SQL).fetchall()}
    got = {r["product_id"]: r["rows_estimate"] for r in E.approx_heavy_products(spark, sf001).collect()}
    assert got == exact


def test_helpfulness_quantiles_rank_error(spark, sf001, con):
    values = collections.defaultdict(list)
    for cat, h in con.sql(E.HELPFULNESS_VALUES_SQL).fetchall():
        values[cat].append(h)
    got = {r["product_category"]: r for r in E.approx_helpfulness_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for cat, hs in values.items():
        hs.sort()
        n = len(hs)
        assert got[cat]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            assert v in hs
            lo = sum(1 for x in hs if x < v)
            hi = sum(1 for x in hs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sentiment_held_out_accuracy(spark, sf001):
    scored = S.sentiment_classifier(spark, sf001)
    labels = S.labelled_reviews(spark.read.parquet(f"{sf001}/reviews.parquet")).select("review_id", "label")
    joined = scored.join(labels, "review_id")
    assert scored.count() == joined.count()
    m = joined.agg(
        F.avg((F.col("positive").cast("double") == F.col("label")).cast("double")).alias("acc"),
        F.avg(F.when(F.col("label") == 1, F.col("positive").cast("double"))).alias("pos"),
        F.avg(F.when(F.col("label") == 0, 1 - F.col("positive").cast("double"))).alias("neg"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    ).first()
    assert m["acc"] >= 0.90
    assert (m["pos"] + m["neg"]) / 2 >= 0.85
    assert 0.0 <= m["lo"] and m["hi"] <= 1.0
    held = scored.select(F.substring("review_id", -1, 1).alias("end")).distinct().collect()
    assert {r["end"] for r in held} <= {"0", "1", "2"}
