"""Results and failures do not depend on the session's ANSI setting."""

from __future__ import annotations

import duckdb
import pytest

from rowcompare import duck_views, rows_equal
from vellum.operators.aggregate import group_aggregate, group_sum
from vellum.plans import summaries as M


@pytest.fixture()
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize(
    "query,sql",
    [
        (M.validation_reject_counts, M.VALIDATION_REJECT_COUNTS_SQL),
    ],
)
def test_reports_with_ansi_off(ansi_off, sf001, query, sql):
    con = duckdb.connect()
    duck_views(con, sf001)
    rows_equal([tuple(r) for r in query(ansi_off, sf001).collect()], con.sql(sql).fetchall())


def test_overflow_and_bad_text_still_fail_with_ansi_off(ansi_off):
    from pyspark.sql import functions as F

    from vellum.functions.validation import parse_int_default

    df = ansi_off.createDataFrame([("g", 2147483647), ("g", 1)], "k string, v int")
    with pytest.raises(Exception):
        group_aggregate(df, ["k"], [("v", group_sum, "s")], nested=False).collect()
    with pytest.raises(Exception):
        ansi_off.createDataFrame([("4.0",)], "s string").select(parse_int_default(F.col("s"))).collect()
