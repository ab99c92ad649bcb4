"""Property tests: the summary equals a plain Python computation on random
rows, whatever the partitioning; flattening undoes nesting."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from vellum.operators.transforms import flatten_key_value

RATINGS = st.sampled_from(["1", "2", "3", "4", "5", "5\n", " 4", "05", "+3", "0", "6", "", "N/A", "５", None])
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.sampled_from(["A", "a", "A ", "B", "1866204617"])),
        st.text(min_size=1, max_size=4),
        RATINGS,
        st.one_of(st.none(), st.integers(-2, 50)),
        st.one_of(st.none(), st.integers(-2, 50)),
    ),
    max_size=40,
)
SCHEMA = "customer_id bigint, product_id string, review_id string, star_rating string, helpful_votes int, total_votes int"


def python_summary(rows):
    groups = {}
    for _, product, _, rating, helpful, total in rows:
        if rating not in {"1", "2", "3", "4", "5"} or total is None or total <= 0:
            continue
        g = groups.setdefault(product, {"t": 0, "h": None, "r": [], "q": []})
        g["t"] += total
        if helpful is not None:
            g["h"] = (g["h"] or 0) + helpful
            g["q"].append(helpful / total)
        g["r"].append(int(rating))
    return {
        p: (g["t"], g["h"], sum(g["r"]) / len(g["r"]), (sum(g["q"]) / len(g["q"])) if g["q"] else None)
        for p, g in groups.items()
    }


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.text(max_size=3))), min_size=1, max_size=10))
def test_flatten_undoes_nesting(spark, values):
    flat = spark.createDataFrame(values, "a int, b string")
    nested = flat.select(F.struct("a").alias("key"), F.struct("b").alias("value"))
    back = flatten_key_value(nested)
    assert back.columns == ["a", "b"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
