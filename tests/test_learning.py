"""Learned jobs against brute-force re-computations and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np

from ledgerloom import jobs
from ledgerloom.plans import learning
from ledgerloom.plans.actuals import build_actuals
from ledgerloom.sources.inputs import SourceSet


def _monthly(actuals):
    """Amount per bucket and month end, summed in Python."""
    totals = defaultdict(float)
    for r in actuals.select("bucket1", "accounting_period_end_date", "amount").collect():
        totals[r[0], r[1]] += r[2] or 0.0
    return totals


def test_backtest_is_a_median_of_recent_months_and_beats_the_mean(spark, sf_dir):
    src = SourceSet(spark, sf_dir)
    acts = build_actuals(src.ledger_lines, src.seeds, src.po_headers, dt.date(9999, 12, 31))
    monthly = _monthly(acts)
    rows = learning.forecast_backtest(acts).collect()
    assert len(rows) == len({(r.cutoff, r.bucket1, r.month_end) for r in rows})
    for r in rows:
        past = sorted({m for _, m in monthly if m < r.cutoff})
        recent = np.median([monthly.get((r.bucket1, m), 0.0) for m in past[-12:]])
        mean = sum(monthly.get((r.bucket1, m), 0.0) for m in past) / len(past)
        wanted = (recent, mean, monthly.get((r.bucket1, r.month_end), 0.0))
        assert np.allclose((r.forecast, r.mean_forecast, r.actual), wanted, rtol=1e-9, atol=1e-4)
    assert {(r.cutoff, r.bucket1) for r in rows} == {
        (c, b) for c in learning.BACKTEST_CUTOFFS for b, m in monthly if m < c
    }
    missed, by_mean = (sum(abs(f - r.actual) for f, r in zip(side, rows, strict=True)) for side in (
        [r.forecast for r in rows], [r.mean_forecast for r in rows]))
    assert missed < by_mean


def _ledger_rows(spark, rows):
    """Made-up ledger lines: (line id, account, department, vendor, memo)."""
    from ledgerloom.schemas import LEDGER_LINES
    ts = dt.datetime(2024, 1, 5)
    data = [
        (lid, dt.date(2024, 1, 2), "Jan 2024", dt.date(2024, 1, 31), 1, "Sub", dept, None, None,
         None, acct, "Bill", None, None, None, vendor, None, f"T{lid}", None, None, memo, None,
         "USD", Decimal("1"), None, None, None, None, ts)
        for lid, acct, dept, vendor, memo in rows
    ]
    return spark.createDataFrame(data, LEDGER_LINES)


def test_classifier_matches_plain_python_naive_bayes(spark):
    from .test_rules import _seeds
    seeds = _seeds(spark)
    rows = [
        (1, 6100, 5, "Air Co", "flight to site"), (2, 6100, 5, "Air Co", "flight home"),
        (3, 6100, 5, "Hotel", "hotel night"), (4, 6400, 5, "Advisors", "consulting fee"),
        (5, 6400, 5, "Advisors", "advisory fee retainer"), (6, 4001, 5, "Rider", "ride fare"),
        (7, 9999, 5, "Air Co", "flight"), (8, 9999, 5, "Advisors", "fee"),
        (9, 9999, 5, "Unknown", "zzz"), (10, None, None, None, None),
    ]
    mapped, unmapped = learning.lines_by_mapping(_ledger_rows(spark, rows), seeds)
    out = {r["line_id"]: r for r in
           learning.classify_unmapped_lines(learning.bucket_evidence(mapped).checkpoint(), unmapped).collect()}
    assert sorted(out) == [7, 8, 9, 10]

    bucket_of = {6100: "T&E", 6400: "Services", 4001: "Revenue/Commercial Receipts"}

    def feats(dept, vendor, memo):
        f = set()
        if vendor:
            f.add("v:" + vendor.strip().lower())
        if dept is not None:
            f.add(f"d:{dept}")
        for w in (memo or "").lower().split():
            f.add("m:" + w)
        return f

    counts, docs = Counter(), Counter()
    for _lid, acct, dept, vendor, memo in rows[:6]:
        docs[bucket_of[acct]] += 1
        for f in feats(dept, vendor, memo):
            counts[(f, bucket_of[acct])] += 1
    vocab = {f for f, _ in counts}
    totals = Counter()
    for (f, b), c in counts.items():
        totals[b] += c
    for lid, _acct, dept, vendor, memo in rows[6:]:
        fs = feats(dept, vendor, memo)
        scores = {}
        for b in docs:
            if not any((f, b) in counts for f in fs):
                continue
            scores[b] = math.log(docs[b] / sum(docs.values())) + sum(
                math.log((counts.get((f, b), 0) + 1.0) / (totals[b] + len(vocab))) for f in fs)
        if scores:
            best = max(sorted(scores), key=lambda b: scores[b])
            z = sum(math.exp(s - scores[best]) for s in scores.values())
            assert out[lid]["proposed_bucket1"] == best
            assert math.isclose(out[lid]["probability"], 1 / z, rel_tol=1e-9)
            assert out[lid]["candidates"] == len(scores)
        else:
            fallback = sorted(docs, key=lambda b: (-docs[b], b))[0]
            assert out[lid]["proposed_bucket1"] == fallback
            assert out[lid]["candidates"] == 0


def test_classifier_beats_the_majority_bucket_on_held_out_lines(spark, sf_dir):
    rows = {r.bucket1: r for r in jobs.classify_unmapped_accuracy(spark, sf_dir).collect()}
    total = rows.pop(None)
    assert total.lines == sum(r.lines for r in rows.values()) > 0
    assert total.correct == sum(r.correct for r in rows.values())
    assert total.accuracy >= total.majority_accuracy == rows[total.majority_bucket].lines / total.lines


def test_forecast_accuracy_pairs_forecasts_with_later_actuals(spark, sf_dir):
    src = SourceSet(spark, sf_dir)
    acts = build_actuals(src.ledger_lines, src.seeds, src.po_headers, dt.date(9999, 12, 31))
    forecast = {(r["bucket1"], r["accounting_period_end_date"]): r["amount"]
                for r in learning.forecast_bucket_amounts(acts).collect()}
    monthly = {k: v for k, v in _monthly(acts).items() if k[1] and dt.date(2024, 8, 1) <= k[1] < dt.date(2025, 1, 1)}
    rows = learning.forecast_accuracy(acts).collect()
    assert len(rows) == len(set(forecast) & set(monthly)) > 0
    for r in rows:
        key = (r["bucket1"], r["accounting_period_end_date"])
        assert math.isclose(r["forecast"], forecast[key], rel_tol=1e-12)
        assert math.isclose(r["error"], forecast[key] - monthly[key], rel_tol=1e-9, abs_tol=1e-4)
        if monthly[key] != 0:
            assert math.isclose(r["abs_pct_error"],
                                abs(forecast[key] - monthly[key]) / abs(monthly[key]),
                                rel_tol=1e-9)
