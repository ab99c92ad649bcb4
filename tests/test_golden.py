"""Hand-checked cases for the summary job and its operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vellum.functions.validation import (
    cast_to_string,
    checked_int,
    filter_full_match,
    guarded_ratio,
    parse_int_default,
)
from vellum.operators.aggregate import group_aggregate, group_mean, group_sum
from vellum.operators.ranking import rank_within_groups, top_k_per_group
from vellum.operators.transforms import conform_schema, flatten_key_value, sql_transform
from vellum.sources.parquet import parquet_round_trip, scan_parquet_pattern, sink_parquet

# Made-up reviews covering each validity rule; expected sums and means are worked out by hand.
EDGE_SCHEMA = "customer_id bigint, product_id string, review_id string, star_rating string, helpful_votes int, total_votes int"
EDGE_ROWS = [
    (1, "A", "r01", "5", 3, 4),
    (2, "A", "r02", "2", 1, 1),
    (3, "A", "r03", "4", 0, 0),
    (4, "A", "r04", "6", 1, 2),
    (5, "B", "r05", "1", 0, 2),
    (6, "B", "r06", None, 1, 2),
    (7, "B", "r07", "5\n", 1, 2),
    (8, "B", "r08", " 5", 1, 2),
    (9, "B", "r09", "4.0", 1, 2),
    (10, "C", "r10", "3", 1, None),
    (11, "C", "r11", "3", 1, -1),
    (12, "D", "r12", "4", 3, 2),
    (13, None, "r13", "3", 1, 4),
]


def test_parse_int_default(spark):
    ok = spark.createDataFrame([("5",), ("+5",), ("05",), ("-3",), (None,)], "s string")
    assert [r[0] for r in ok.select(parse_int_default(F.col("s"))).collect()] == [5, 5, 5, -3, 0]
    for bad in [" 5", "5\n", "5.0", "", "2147483648", "５"]:
        df = spark.createDataFrame([(bad,)], "s string")
        with pytest.raises(Exception):
            df.select(parse_int_default(F.col("s"))).collect()


def test_cast_to_string_and_ratio(spark):
    df = spark.createDataFrame([(12, 1, 4), (None, 1, 0), (3, None, 4), (4, 1, None)], "a bigint, n int, d int")
    rows = df.select(cast_to_string(F.col("a")), guarded_ratio(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("12", 0.25), (None, None), ("3", None), ("4", None)]


def test_full_match_rejects_trailing_newline(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("55",), (None,)], "s string")
    assert [r[0] for r in df.where(filter_full_match(F.col("s"), "[12345]")).collect()] == ["5"]


def test_sum_overflow_fails_and_widens(spark):
    df = spark.createDataFrame([("g", 2147483647), ("g", 1)], "k string, v int")
    with pytest.raises(Exception):
        group_aggregate(df, ["k"], [("v", group_sum, "s")], nested=False).collect()
    wide = group_aggregate(df, ["k"], [("v", lambda c: group_sum(c, 64), "s")], nested=False).first()["s"]
    assert wide == 2147483648
    with pytest.raises(Exception):
        df.select(checked_int(F.lit(2**31))).collect()


def test_sums_and_means_skip_nulls(spark):
    df = spark.createDataFrame([("g", 1, 2), ("g", None, 2)], "k string, h int, t int")
    df = df.withColumn("ratio", guarded_ratio(F.col("h"), F.col("t")))
    row = group_aggregate(
        df, ["k"], [("h", group_sum, "sh"), ("t", group_sum, "st"), ("ratio", group_mean, "m")], nested=False
    ).first()
    assert (row["sh"], row["st"], row["m"]) == (1, 4, 0.5)


def test_flatten_keeps_nested_and_null_fields(spark):
    schema = "key struct<shop:string, day:date>, value struct<votes:int, first:struct<id:string, at:int>>"
    df = spark.createDataFrame([(("US", None), (None, ("R1", 7))), (("UK", None), (5, None))], schema)
    flat = flatten_key_value(df)
    assert flat.columns == ["shop", "day", "votes", "first"]
    assert {tuple(r) for r in flat.collect()} == {("US", None, None, ("R1", 7)), ("UK", None, 5, None)}
    assert all(f.nullable for f in flat.schema.fields)
    retyped = flatten_key_value(df, {"votes": "bigint"})
    assert isinstance(retyped.schema["votes"].dataType, LongType)
    assert {r["votes"] for r in retyped.collect()} == {None, 5}
    null_key = spark.createDataFrame([(None, (3, 4))], "key struct<A:int,B:int>, value struct<C:int,D:int>")
    with pytest.raises(Exception):
        flatten_key_value(null_key).collect()
    clash = spark.createDataFrame([((1,), (2,))], "key struct<A:int>, value struct<a:int>")
    with pytest.raises(ValueError):
        flatten_key_value(clash)


def test_sql_transform_and_conform(spark):
    df = spark.createDataFrame([(1, 4), (1, 0)], "helpful_votes int, total_votes int")
    out = sql_transform(df, "SELECT *, helpful_votes / CAST(total_votes AS DOUBLE) AS h FROM PCOLLECTION WHERE total_votes > 0")
    assert [r["h"] for r in out.collect()] == [0.25]
    assert not spark.catalog.tableExists("PCOLLECTION")
    schema = StructType([StructField("x", StringType()), StructField("y", StringType())])
    assert conform_schema(spark.createDataFrame([("a", "b")], "p string, q string"), schema).columns == ["x", "y"]


def test_pattern_scan_pins_first_schema(spark, tmp_path):
    spark.createDataFrame([(1,)], "a bigint").write.parquet(str(tmp_path / "a.parquet"))
    spark.createDataFrame([(2, "x")], "a bigint, b string").write.parquet(str(tmp_path / "b.parquet"))
    df = scan_parquet_pattern(spark, str(tmp_path / "*.parquet"))
    assert df.columns == ["a"] and sorted(r["a"] for r in df.collect()) == [1, 2]
    merged = scan_parquet_pattern(spark, str(tmp_path / "*.parquet"), merge_schema=True)
    assert sorted(merged.columns) == ["a", "b"]
    with pytest.raises(FileNotFoundError):
        scan_parquet_pattern(spark, str(tmp_path / "nothing*.parquet"))


def test_sink_fails_if_folder_exists(spark, tmp_path):
    df = spark.createDataFrame([("é", "x\n")], "a string, b string")
    out = str(tmp_path / "out")
    back = parquet_round_trip(df, out)
    assert [tuple(r) for r in back.collect()] == [("é", "x\n")]
    with pytest.raises(Exception):
        sink_parquet(df, out)
    sink_parquet(df, out, mode="overwrite")


def test_ranking_with_a_hot_group(spark):
    # Made-up skew: group "hot" holds a third of the rows.
    rows = [("hot", i, f"r{i:05d}") for i in range(3000)] + [(f"g{i % 500}", i, f"s{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, score int, id string").repartition(11)
    ranked = rank_within_groups(df, "g", [F.col("score").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {}
    by_group = {}
    for g, score, i in rows:
        by_group.setdefault(g, []).append((-score, i))
    for g, items in by_group.items():
        for rank, (_, i) in enumerate(sorted(items), start=1):
            expected[i] = rank
    assert got == expected
    top = top_k_per_group(df, "g", [F.col("score").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in top if r["g"] == "hot") == [("hot", 1, "r02999"), ("hot", 2, "r02998")]


def test_applying_changes_twice_changes_nothing(spark, sf001):
    from vellum.plans.updates import merge_changes
    from vellum.sources.tables import read_table

    reviews, updates = read_table(spark, sf001, "reviews"), read_table(spark, sf001, "review_updates")
    once = merge_changes(reviews, updates)
    twice = merge_changes(once, updates)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
