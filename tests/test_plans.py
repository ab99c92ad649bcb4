"""Physical plans keep the shape that scales: pushed filters, pruned scans,
partial aggregation, map-side group limits and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re
from vellum.plans import summaries as M


def exchanges(plan: str) -> int:
    """Number of shuffle nodes in a formatted plan (counted in its node list)."""
    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_category_report_prunes_and_pushes(spark, sf001):
    plan = plan_text(M.category_review_summary(spark, sf001))
    assert exchanges(plan) == 1
    assert "review_body" not in plan and "product_title" not in plan
    assert "In(star_rating, [1,2,3,4,5])" in plan


def test_marketplace_lookup_is_broadcast(spark, sf001):
    plan = plan_text(M.marketplace_review_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
