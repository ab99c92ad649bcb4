"""Streaming jobs and the incremental summary: restarts neither lose nor
double-count rows, and final results equal the batch jobs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from vellum.streaming.first_seen import _FirstSeen
from vellum.streaming import reviews as RS
from vellum.streaming import votes as VS
from vellum.streaming.sinks import run_to_completion, use_rocksdb_state

UTC = dt.timezone.utc
REVIEW_SCHEMA = (
    "review_id string, marketplace string, customer_id bigint, product_id string, star_rating string, helpful_votes int, "
    "total_votes int, review_date date, ingested_at timestamp"
)


def _reviews(spark):
    # Made-up review deliveries for this test, with a repeat, a later
    # snapshot, an invalid rating and a late delivery.
    d = dt.date(2020, 1, 1)
    t = dt.datetime(2020, 1, 2, 12, tzinfo=UTC)
    rows = []
    for i in range(60):
        day = dt.timedelta(days=i // 10)
        rows.append((f"R{i:03d}", "US", i % 9, f"P{i % 7}", str(1 + i % 5), i % 4, 1 + i % 6, d + day, t + day))
    rows.append(("R000", "US", 0, "P0", "1", 0, 1, d, t))  # an exact repeat
    rows.append(("R001", "US", 1, "P1", "2", 5, 9, d, t + dt.timedelta(days=9)))  # a later snapshot
    rows.append(("RBAD", "US", 2, "P1", "5\n", 1, 2, d, t))
    rows.append(("RLATE", "UK", 3, "P2", "4", 1, 2, d, t + dt.timedelta(days=40)))  # delivered late
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def _deliver(df, time_col, landing, run, cuts):
    micros = F.unix_micros(time_col)
    bounds = [None] + cuts + [None]
    for k in range(len(bounds) - 1):
        part = df
        if bounds[k] is not None:
            part = part.where(micros >= bounds[k])
        if bounds[k + 1] is not None:
            part = part.where(micros < bounds[k + 1])
        part.write.parquet(f"{landing}/d={k}")
        run()
    run()  # a restart with nothing new must change nothing


def _cut(*days):
    base = dt.datetime(2020, 1, 2, 12, tzinfo=UTC)
    return [int((base + dt.timedelta(days=d)).timestamp() * 1_000_000) for d in days]


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


def test_streaming_dedup_across_restarts(spark, tmp_path):
    reviews = _reviews(spark)
    landing, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")

    def run():
        run_to_completion(RS.start_review_dedup(RS.read_landing(spark, landing, reviews.schema), ck, out))

    _deliver(reviews.unionByName(reviews.where("review_id = 'R005'")), "ingested_at", landing, run, _cut(3))
    got = spark.read.schema(reviews.schema).parquet(out)
    assert _rows(got) == _rows(reviews.dropDuplicates(["review_id", "ingested_at"]))


def test_streaming_daily_counts(spark, tmp_path):
    reviews = _reviews(spark)
    landing, ck, log = (str(tmp_path / n) for n in ("in", "ck", "log"))
    use_rocksdb_state(spark)

    def run():
        run_to_completion(RS.start_marketplace_daily_counts(RS.read_landing(spark, landing, reviews.schema), ck, log))

    _deliver(reviews, "ingested_at", landing, run, _cut(4))
    kept = reviews.where(F.datediff(F.to_date("ingested_at"), "review_date") <= 30)
    expected = kept.groupBy("marketplace", "review_date").agg(
        F.count_distinct("review_id", "ingested_at").alias("rows"), F.count_distinct("review_id").alias("reviews")
    )
    assert _rows(RS.read_marketplace_daily_counts(spark, log)) == _rows(expected)


def _votes(spark):
    # Made-up votes for this test, with a retry, a redelivery and a late vote.
    t = dt.datetime(2021, 3, 1, 10, 0, tzinfo=UTC)
    rows = []
    for i in range(40):
        voted = t + dt.timedelta(minutes=17 * i)
        rows.append((i, f"R{i % 5}", 900 + i % 3, [True, False, None][i % 3], voted, voted + dt.timedelta(minutes=5)))
    rows.append((3, "R3", 900, True, t + dt.timedelta(minutes=51), t + dt.timedelta(days=2)))  # a retry
    rows.append((7, "R2", 901, False, t + dt.timedelta(minutes=119), t + dt.timedelta(minutes=124)))  # redelivered
    # A later copy that disagrees with the first arrival, in the same delivery:
    # the first arrival (helpful false) must count.
    rows.append((10, "R0", 901, True, t + dt.timedelta(minutes=170), t + dt.timedelta(minutes=185)))
    late = t + dt.timedelta(minutes=30)
    rows.append((99, "R0", 902, True, late, late + dt.timedelta(days=4)))  # received over 3 days late
    return spark.createDataFrame(rows, "vote_id bigint, review_id string, voter_id bigint, helpful boolean, voted_at timestamp, received_at timestamp")


def test_hourly_window_state_is_discarded(spark, tmp_path):
    # Made-up votes: one vote per hour for ten days, delivered two days at a time.
    t0 = dt.datetime(2021, 5, 1, tzinfo=UTC)
    rows = [(i, f"R{i % 3}", 7, True, t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i, minutes=1)) for i in range(240)]
    votes = spark.createDataFrame(rows, "vote_id bigint, review_id string, voter_id bigint, helpful boolean, voted_at timestamp, received_at timestamp")
    landing, ck, log = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "log")
    use_rocksdb_state(spark)
    last = {}

    def run():
        q = VS.start_hourly_votes(RS.read_landing(spark, landing, votes.schema), ck, log)
        run_to_completion(q)
        if q.lastProgress and q.lastProgress.get("stateOperators"):
            last["state"] = q.lastProgress["stateOperators"]

    cuts = [int((t0 + dt.timedelta(days=d)).timestamp() * 1_000_000) for d in (2, 4, 6, 8)]
    _deliver(votes, "received_at", landing, run, cuts)
    assert VS.read_hourly_votes(spark, log).count() == 240
    # Of ten days, only votes of the last days can come again.
    assert max(op["numRowsTotal"] for op in last["state"]) < 240
    seen = spark.read.format("statestore").option("path", ck).option("stateVarName", "seen").load()
    assert 0 < seen.selectExpr("sum(size(list_element.ids))").first()[0] < 240


class _CountedState:
    """A group's state in memory that notes how often it is asked."""

    def __init__(self):
        self.calls, self.stored = [], []

    def getListState(self, name, schema):
        return self

    def registerTimer(self, at):
        pass

    def get(self):
        self.calls.append("get")
        return iter(list(self.stored))

    def appendValue(self, value):
        self.calls.append("append")
        self.stored.append(value)


def _first_arrivals(state, ids, batches):
    seen = _FirstSeen(ids, "at", ["id"])
    seen.init(state)
    return [pd.concat(seen.handleInputRows((0, 0), iter([b]), None)) for b in batches]


def test_a_group_reads_its_state_once_however_many_rows_come():
    # Made-up rows: 5,000 ids, then the same again with one more.
    state = _CountedState()
    batches = [pd.DataFrame({"id": range(n), "at": range(n), "votes": [str(k) for k in range(n)]}) for n in (5_000, 5_001)]
    assert [list(new["id"]) for new in _first_arrivals(state, ["votes"], batches)] == [list(range(5_000)), [5_000]]
    assert state.calls == ["get", "append"] * 2


def test_rows_and_reviews_are_remembered_apart():
    # Made-up rows: a review, then a copy of it, a later snapshot and a review named like the first row.
    state = _CountedState()
    batches = [pd.DataFrame([(0, 0, "1|a", "a")], columns=["id", "at", "rows", "reviews"])]
    batches.append(pd.DataFrame([(1, 1, "1|a", "a"), (2, 2, "2|a", "a"), (3, 3, "3|b", "1|a")], columns=["id", "at", "rows", "reviews"]))
    found = [new.values.tolist() for new in _first_arrivals(state, ["rows", "reviews"], batches)]
    assert found == [[[0, True, True]], [[2, True, False], [3, True, True]]]
    assert state.calls == ["get", "append", "append"] * 2


def test_rows_dated_ahead_lose_nothing(spark, tmp_path):
    # Made-up rows: the first is dated a year ahead and comes again later; others follow daily.
    t0 = dt.datetime(2021, 5, 1, 12, tzinfo=UTC)
    day = dt.timedelta(days=1)
    reviews = [("R0", "US", (t0 + 365 * day).date(), t0), ("R0", "US", (t0 + 365 * day).date(), t0 + 20 * day)]
    reviews += [(f"R{k}", "US", (t0 + k * day).date(), t0 + k * day) for k in range(1, 30)]
    table = spark.createDataFrame(reviews, "review_id string, marketplace string, review_date date, ingested_at timestamp")
    landing, ck, log = (str(tmp_path / n) for n in ("reviews", "review-state", "days"))
    use_rocksdb_state(spark)
    cuts = [int((t0 + k * day).timestamp() * 1_000_000) + 1 for k in (0, 8, 16)]

    def count_days():
        run_to_completion(RS.start_marketplace_daily_counts(RS.read_landing(spark, landing, table.schema), ck, log))

    _deliver(table, "ingested_at", landing, count_days, cuts)
    days = {r["review_date"]: (r["rows"], r["reviews"]) for r in RS.read_marketplace_daily_counts(spark, log).collect()}
    assert days == {reviews[0][2]: (2, 1)} | {r[2]: (1, 1) for r in reviews[2:]}

    votes = [(0, "R0", 1, True, t0 + 365 * day, t0), (0, "R0", 1, True, t0 + 365 * day, t0 + 20 * day), *((k, "R0", 1, False, t0 + k * day, t0 + k * day) for k in range(1, 30))]
    voted = spark.createDataFrame(votes, "vote_id bigint, review_id string, voter_id bigint, helpful boolean, voted_at timestamp, received_at timestamp")
    landing, ck, log = (str(tmp_path / n) for n in ("votes", "ck", "log"))
    _deliver(voted, "received_at", landing, lambda: run_to_completion(VS.start_hourly_votes(RS.read_landing(spark, landing, voted.schema), ck, log)), cuts)
    hours = VS.read_hourly_votes(spark, log).collect()
    assert len(hours) == 30 and all(r["votes"] == 1 for r in hours)


def test_dedup_passes_a_first_copy_however_late(spark, tmp_path):
    reviews = _reviews(spark)
    landing, ck, out = (str(tmp_path / n) for n in ("in", "ck", "out"))
    for part in (reviews.where("ingested_at >= timestamp'2020-01-05 00:00:00+00:00'"), reviews):
        part.write.mode("append").parquet(landing)
        run_to_completion(RS.start_review_dedup(RS.read_landing(spark, landing, reviews.schema), ck, out))
    assert _rows(spark.read.schema(reviews.schema).parquet(out)) == _rows(reviews.dropDuplicates(["review_id", "ingested_at"]))
