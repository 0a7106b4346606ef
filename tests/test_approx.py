"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import activity
from ledgerloom.sources.tables import read_source


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_vendor_count_within_five_percent(spark, folder):
    est = {(r["year"], r["bucket1"]): r for r in jobs.approx_vendor_count(spark, folder).collect()}
    unified = jobs._unified(jobs.SourceSet(spark, folder), jobs.STANDARD).filter(
        (F.col("scenario") == "Actuals") & F.col("vendor").isNotNull()
        & F.col("accounting_period_end_date").isNotNull())
    exact = unified.groupBy(F.year("accounting_period_end_date").alias("year"), "bucket1").agg(
        F.count_distinct("vendor").alias("v"), F.count(F.lit(1)).alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        got = est[(r["year"], r["bucket1"])]
        assert got["lines"] == r["n"]
        assert abs(got["vendors_estimate"] - r["v"]) <= 0.05 * r["v"]


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return at_most >= target - tol * n and below + 1 <= target + tol * n


def test_amount_quantiles_within_rank_error(spark, folder):
    src = jobs.SourceSet(spark, folder)
    amounts = defaultdict(list)
    for r in jobs._actuals(src).filter(F.col("amount").isNotNull()).select(
            "bucket1", "amount").collect():
        amounts[r[0]].append(r[1])
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        values = amounts[r["bucket1"]]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[col] in values
            assert _rank_ok(values, r[col], q), (r["bucket1"], col)


def test_trailing_median_estimate_within_rank_error(spark, folder):
    events = read_source(spark, folder, "events")
    totals = defaultdict(list)
    for r in activity.trailing_totals(activity.posts_from_events(events)).collect():
        totals[r["date"]].append(r["total"])
    for r in jobs.approx_trailing_median(spark, folder).collect():
        values = totals[r["date"]]
        m = len(values)
        assert r["users"] == m
        v = r["median_estimate"]
        assert sum(1 for x in values if x < v) <= m / 2 + 0.01 * m
        assert sum(1 for x in values if x > v) <= m / 2 + 0.01 * m
