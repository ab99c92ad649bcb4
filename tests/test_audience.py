"""Rating periods against all possible cuts, and span estimates against exact counts."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from rowcompare import duck_views
from vellum.operators.periods import period_numbers
from vellum.operators.reach import people_between, people_in_spans, read_daily_people, store_daily_people
from vellum.plans import audience


def best_of_all_cuts(counts, totals, price):
    """The starts of the best cut; of equally good ones, those earliest from the last back."""
    n, found = len(counts), []
    for size in range(n):
        for inner in combinations(range(1, n), size):
            starts = (0, *inner)
            kept = sum(Fraction(sum(totals[a:b]) ** 2, sum(counts[a:b])) for a, b in zip(starts, (*inner, n)))
            found.append((price * len(starts) - kept, starts[::-1]))
    return list(min(found)[1][::-1])


@pytest.mark.parametrize("price", [1, 2, 6, 20])
def test_periods_equal_the_best_of_all_cuts(price):
    draw = np.random.default_rng(price)
    for _ in range(60):
        counts = draw.integers(1, 6, draw.integers(1, 9))
        totals = np.array([draw.choice([1, 3, 5]) * n for n in counts])
        numbers = period_numbers(counts, totals, price)
        starts = [k for k in range(len(counts)) if k == 0 or numbers[k] > numbers[k - 1]]
        assert starts == best_of_all_cuts(counts.tolist(), totals.tolist(), price)


def test_planted_shift_is_found_in_a_long_series():
    counts = np.full(4_000, 1_000_000)
    totals = np.concatenate([np.full(2_500, 4_500_000), np.full(1_500, 4_499_000)])
    assert np.flatnonzero(np.diff(period_numbers(counts, totals, 20))).tolist() == [2_499]
    assert period_numbers(counts, np.full(4_000, 4_500_000), 20).max() == 1


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
def test_periods_of_the_reviews_table(spark, data_root, copy):
    con = duckdb.connect()
    duck_views(con, f"{data_root}/{copy}")
    days = con.sql("""
        WITH latest AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
        SELECT product_id, review_date, count(*), sum(CAST(star_rating AS INTEGER)) FROM latest
        WHERE star_rating IN ('1', '2', '3', '4', '5') AND product_id IS NOT NULL AND review_date IS NOT NULL
        GROUP BY ALL ORDER BY ALL""").fetchall()
    expected = {}
    for product in {row[0] for row in days}:
        _, dates, counts, totals = zip(*(row for row in days if row[0] == product))
        before = None
        numbers = period_numbers(np.array(counts), np.array(totals, int), 20)
        for k in range(1, numbers[-1] + 1):
            at = np.flatnonzero(numbers == k)
            n, mean = sum(counts[i] for i in at), sum(totals[i] for i in at) / sum(counts[i] for i in at)
            expected[product, k] = (dates[at[0]], dates[at[-1]], n, mean, None if before is None else mean - before)
            before = mean
    rows = audience.product_rating_periods(spark, f"{data_root}/{copy}").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_reviewers_in_spans_are_within_the_error(spark, data_root, copy):
    con = duckdb.connect()
    duck_views(con, f"{data_root}/{copy}")
    exact = {row[:3]: row[3] for row in con.sql(audience.EXACT_REVIEWERS_IN_SPAN_SQL).fetchall()}
    rows = audience.reviewers_in_span(spark, f"{data_root}/{copy}").collect()
    assert {tuple(r[:3]) for r in rows} == exact.keys() and len(rows) == len(exact)
    errors = [abs(r[3] - exact[tuple(r[:3])]) / max(exact[tuple(r[:3])], 1) for r in rows]
    assert max(errors) < 0.15 and np.quantile(errors, 0.95) < 0.05


def test_any_span_of_a_busy_item(spark, tmp_out):
    people = spark.range(200_000).selectExpr(
        "'a' item", "date_add(date'2020-01-30', cast(id % 100 as int)) day", "case when id % 7 > 0 then id div 2 end person"
    )
    odd = spark.sql("select 'b' item, date'2020-02-01' day, cast(null as bigint) person union all select null, date'2020-02-01', 1 union all select 'a', null, 1")
    store_daily_people(people.union(odd), "item", "day", "person", f"{tmp_out}/daily")
    daily = read_daily_people(spark, f"{tmp_out}/daily")
    within = people.where("day between '2020-02-10' and '2020-04-02'").selectExpr("count(distinct person)").first()[0]
    assert dict(people_between(daily, "2020-02-10", "2020-04-02").collect())["a"] == pytest.approx(within, rel=0.05)
    asked = spark.sql("select * from values ('a', date'2020-02-10', date'2020-04-02'), ('a', date'2019-01-01', date'2019-02-01'), ('b', date'2020-01-01', date'2020-03-01') t(item, first, last)")
    spans = {(r["item"], r["first"].year): r["people"] for r in people_in_spans(daily, asked).collect()}
    assert spans == {("a", 2020): pytest.approx(within, rel=0.05), ("a", 2019): 0, ("b", 2020): 0}
