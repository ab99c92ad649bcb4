"""The as-of join against a plain search, with a busy key and spans of any length."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vellum.operators.asof import as_of_join


@pytest.mark.parametrize("span_seconds", [7, 60, 10**9])
def test_each_row_gets_the_last_version_before_it(spark, span_seconds):
    draw, start = random.Random(1), dt.datetime(2020, 1, 1)
    moment = lambda: start + dt.timedelta(seconds=draw.randrange(300))
    keys = ["busy"] * 6 + ["b", "c", None]
    versions = [(draw.choice(keys), moment(), k, f"v{k}") for k in range(60)]
    rows = [(k, draw.choice([*keys, "unknown"]), moment()) for k in range(500)] + [(500, "busy", None)]
    joined = as_of_join(
        spark.createDataFrame(rows, "id int, key string, at timestamp").repartition(3),
        spark.createDataFrame(versions, "key string, since timestamp, tie int, value string"),
        "key", "at", "since", ["tie"], span_seconds,
    )
    got = {r["id"]: r["version"] and r["version"]["value"] for r in joined.collect()}

    def last(key, at):
        fits = [v for v in versions if key is not None and at is not None and v[0] == key and v[1] <= at]
        return max(fits, key=lambda v: v[1:3])[3] if fits else None

    assert got == {k: last(key, at) for k, key, at in rows}
