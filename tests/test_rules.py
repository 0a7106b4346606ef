"""Hand-built cases for the close's business rules (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.functions.codes import account_code_fields, is_malformed_account_code
from ledgerloom.functions.numeric import rounded_ratio
from ledgerloom.plans import activity, forecasts, purchasing, workforce
from ledgerloom.plans.consolidate import consolidate_financials
from ledgerloom.schemas import (
    BUILDINGS, COST_CENTERS, GL_ACCOUNTS, LEDGER_LAYOUT, LOCATIONS, OPS_ARCHIVE, PO_HEADERS,
    PO_LINES, PROJECTS, WORKERS, names,
)
from ledgerloom.sources.seeds import Seeds


def _seeds(spark, cost_centers=None, gl=None, buildings=None, locations=None):
    gl = gl or [
        (1500, "1500 - Prepaids - Automated", 1500, "1500 - Prepaid", "Balance Sheet", "Omit",
         None, None, None, None),
        (1670, "1670 - placeholder", 1600, "1600 - Fixed", "Capex", "Other Capex", None, "Capex",
         None, None),
        (1695, "1695 - Construction", 1600, "1600 - Fixed", "Capex", "Placeholder", None, "Capex",
         None, None),
        (4001, "4001 - Sales", 4000, "4000 - Revenue", "P&L", "Revenue/Commercial Receipts",
         "Rides", None, None, None),
        (4007, "4007 - Discounts", 4000, "4000 - Revenue", "P&L", "Revenue/Commercial Receipts",
         "Discounts", None, None, None),
        (6100, "6100 - Travel", 6100, "6100 - T&E", "P&L", "T&E", "Travel", None, None, None),
        (6400, "6400 - Consulting", 6400, "6400 - Services", "P&L", "Services", "Consulting",
         None, None, None),
        (6410, "6410 - Unclassified", 6400, "6400 - Services", None, "Services", None, None,
         None, None),
        (9000, "9000 - Headcount", 9000, "9000 - Stat", "Statistical", "Headcount", None, None,
         None, None),
    ]
    cost_centers = cost_centers or [
        (1, "Workplace Dept", None, None, None, "Workplace", "G&A"),
        (2, "IT Dept", None, None, None, "Corporate IT", "G&A"),
        (3, "Hardware Dept", None, None, None, "Hardware", "R&D"),
        (4, "Fleet Dept", None, None, None, "Vehicle Operations", "COGS"),
        (5, "Software Dept", None, None, None, "Software", "R&D"),
    ]
    return Seeds.from_frames(
        gl_accounts=spark.createDataFrame(gl, GL_ACCOUNTS),
        cost_centers=spark.createDataFrame(cost_centers, COST_CENTERS),
        locations=spark.createDataFrame(locations or [(10, "Site A", "Alpha", "CA")], LOCATIONS),
        projects=spark.createDataFrame([("PRJ One", "PC1", "Sensors", "Capex")], PROJECTS),
        buildings=spark.createDataFrame(buildings or [("B1", 10)], BUILDINGS),
    )


def test_bucket_and_consolidation_cases(spark):
    """Each line books 1000; expected bucket, category and unified amount per case."""
    seeds = _seeds(spark)
    cases = [
        # account, department, memo, bucket1, category, unified amount
        (1695, 2, None, "Office & Terminals", "Capex", 1.0),
        (1695, 3, None, "Other Capex", "Capex", 1.0),
        (1695, 99, None, "Placeholder", "Other Opex", 1.0),
        (6400, 1, None, "Workplace", "Other Opex", 1.0),
        (6400, 4, None, "Operations", "Other Opex", 1.0),
        (6410, 1, None, "Services", "Other Opex", 1.0),
        (6100, 1, None, "T&E", "Other Opex", 1.0),
        (4001, 5, None, "Revenue/Commercial Receipts", "Revenue", -1.0),
        (4007, 5, None, "Revenue/Commercial Receipts", "Revenue", 1.0),
        (9000, 5, None, "Headcount", "Headcount", 1.0),
        (1670, 5, "asset write-off", "Other Capex", "Non-Cash Financials", 1.0),
        (1670, 5, "Asset Write-off", "Disposals (Non-Cash)", "Capex", 1.0),
        (1500, 5, None, None, None, None),      # Omit: dropped
        (9999, 1, None, None, None, None),      # unmapped account: dropped
    ]
    from ledgerloom.schemas import LEDGER_LINES
    ts = dt.datetime(2024, 3, 1)
    rows = [
        (i, dt.date(2024, 2, 10), "Feb 2024", dt.date(2024, 2, 29), 1, "Sub", dept, 10, 1, "C",
         acct, "Bill", "Expense", None, None, "Vendor", None, f"T{i}", None, None, memo, None,
         "USD", Decimal("1000"), None, None, None, None, ts)
        for i, (acct, dept, memo, *_rest) in enumerate(cases)
    ]
    ledger = spark.createDataFrame(rows, LEDGER_LINES)
    headers = spark.createDataFrame([], PO_HEADERS)
    from ledgerloom.plans.actuals import build_actuals
    acts = build_actuals(ledger, seeds, headers)
    empty_master = spark.createDataFrame([], LEDGER_LAYOUT)
    empty_archive = spark.createDataFrame([], OPS_ARCHIVE)
    unified = consolidate_financials(acts, empty_master, empty_archive)
    got = {r["document_number"]: r for r in unified.collect()}
    for i, (_a, _d, _m, bucket, category, amount) in enumerate(cases):
        if bucket is None and category is None:
            assert f"T{i}" not in got
            continue
        row = got[f"T{i}"]
        assert (row["bucket1"], row["category"], row["amount"]) == (bucket, category, amount), i


def test_vendor_fallbacks(spark):
    df = spark.createDataFrame(
        [("A", "B", "Bill", "7"), ("", "B", "Bill", "7"), ("", "", "Bill", "7"),
         (None, None, "Bill", "7"), (None, None, "Bill", None)],
        "entity string, entity_name string, type string, tranid string",
    )
    got = [r[0] for r in df.select(rules.vendor(*[F.col(c) for c in df.columns])).collect()]
    assert got == ["A", "B", "", "Bill - 7", None]


def test_restate_uses_seed_fs_for_bucket_and_keeps_import_fs(spark):
    seeds = _seeds(spark, cost_centers=[
        (1, "Shared Name", None, None, None, "Workplace", "G&A"),
        (2, "Shared Name", None, None, None, "Workplace", "G&A"),
    ])
    from ledgerloom.schemas import SCENARIO_IMPORT
    row = ("2024-01", dt.date(2024, 1, 31), "Sub", "Shared Name", "Site A", "CA", "C",
           "6400 - Consulting", "6400 - Services", "Plan", "Capex", "G&A", None, None, None,
           "V", "D1", None, None, None, Decimal("5"), None, None, "Budget 24v1_rev2", None, None,
           None)
    out = forecasts.restate_scenarios(spark.createDataFrame([row], SCENARIO_IMPORT), seeds)
    rows = out.collect()
    assert len(rows) == 2                       # the repeated department name doubles the row
    assert {r["fs"] for r in rows} == {"Capex"}
    assert {r["bucket1"] for r in rows} == {"Workplace"}
    assert {r["scenario"] for r in rows} == {"Budget 24v1"}
    assert {r["contact_email"] for r in rows} == {"format"}


def test_actualize_appends_once_and_relabels_live(spark):
    def ledger_row(period, amount, scenario):
        values = dict.fromkeys(names(LEDGER_LAYOUT))
        values.update(accounting_period_end_date=period, amount=amount, scenario=scenario)
        return tuple(values.values())

    actuals = spark.createDataFrame(
        [ledger_row(dt.date(2024, 1, 31), 10.0, "Actuals"),
         ledger_row(dt.date(2024, 2, 29), 20.0, "Actuals"),
         ledger_row(None, 30.0, "Actuals")], LEDGER_LAYOUT)
    master = spark.createDataFrame(
        [ledger_row(dt.date(2024, 1, 31), 11.0, "Live"),
         ledger_row(dt.date(2024, 2, 29), 21.0, "Live"),
         ledger_row(dt.date(2024, 1, 31), 5.0, "Budget 24v1")], LEDGER_LAYOUT)
    out = forecasts.actualize_forecast(master, actuals, 2024, 1, "2024 1+11")
    got = sorted((r["scenario"], r["amount"]) for r in out.collect())
    assert got == [("2024 1+11", 10.0), ("2024 1+11", 11.0), ("2024 1+11", 21.0),
                   ("Budget 24v1", 5.0)]


def test_po_billing_description_and_prepaid_tag(spark):
    seeds = _seeds(spark, locations=[(10, "Site A", "Alpha", "CA"), (12, "Site C", "Gamma", "TX")])
    headers = spark.createDataFrame(
        [("1", "PO-1", "open", dt.datetime(2024, 1, 1), "Ann", "Bob", "Sup", "Cy", "c@x")],
        PO_HEADERS)
    d = Decimal
    lines = spark.createDataFrame([
        # id, po, line, status, description, ccy, code, usd, price, qty, total, recv, invoiced
        (1, "PO-1", 2, "open", "b", "USD", "1-1-10-6400", d("23.45"), d("2.345"), d("10"),
         d("23.45"), None, d("4")),
        (2, "PO-1", 1, "open", "a", "USD", "1-1-10-1500", d("100"), d("100"), None, d("100"),
         None, d("40.125")),
        (3, "PO-1", 3, "open", None, "USD", "x", d("10"), d("10"), None, d("10"), None, d("12")),
        (4, "PO-1", 4, "open", None, "USD", "1-1-12-6400", d("5"), d("5"), d("1"), d("5"), None,
         None),
        (5, "PO-9", 1, "open", "orphan", "USD", "1-1-10-6400", d("1"), d("1"), None, d("1"),
         None, None),
    ], PO_LINES)
    report = purchasing.po_line_report(lines, headers, seeds)
    got = {r["line_num"]: r for r in report.collect()}
    assert sorted(got) == [1, 2, 3, 4]          # the orphan line has no header
    assert {r["po_description"] for r in got.values()} == {"a; b"}
    assert {r["prepaid_tag"] for r in got.values()} == {"Prepaids"}
    assert (got[2]["total_billed"], got[2]["remaining"]) == (d("9.40"), d("14.05"))
    assert (got[1]["total_billed"], got[1]["remaining"]) == (d("40.125"), d("59.875"))
    assert (got[3]["total_billed"], got[3]["remaining"]) == (d("12"), d("-2"))
    assert (got[4]["total_billed"], got[4]["remaining"]) == (None, None)
    assert got[3]["account_id"] is None          # malformed code matches no account


def test_po_description_is_cut_to_width_from_many_lines(spark):
    seeds = _seeds(spark)
    headers = spark.createDataFrame(
        [("1", "PO-1", "open", dt.datetime(2024, 1, 1), None, None, None, None, None)],
        PO_HEADERS)
    d = Decimal
    lines = spark.createDataFrame(
        [(i, "PO-1", i, "open", f"d{i:03d}", "USD", "1-1-10-6400", d(1), d(1), None, d(1),
          None, None) for i in range(500)], PO_LINES)
    report = purchasing.po_line_report(lines, headers, seeds)
    expected = "; ".join(f"d{i:03d}" for i in range(500))[:128]
    assert {r["po_description"] for r in report.collect()} == {expected}


def test_account_code_parsing(spark):
    df = spark.createDataFrame([("1-101-12-6400",), ("1-101-12",), ("1--12-6400",), ("x",),
                                (None,), ("1-101-12-6400-7",), ("1-abc-12-6400",)], "code string")
    f = account_code_fields(F.col("code"))
    rows = df.select(f["department_id"], f["location_id"], f["account_id"],
                     is_malformed_account_code(F.col("code"))).collect()
    assert [tuple(r) for r in rows] == [
        (101, 12, 6400, False), (101, 12, None, True), (None, 12, 6400, True),
        (None, None, None, True), (None, None, None, True), (101, 12, 6400, True),
        (None, 12, 6400, True),
    ]


def test_headcount_counts_repeats_and_skips_contractors(spark):
    seeds = _seeds(spark, buildings=[("B1", 10)])
    workers = spark.createDataFrame(
        [("E1", "B1", 1), ("E1", "B1", 1), ("c2", "B1", 1), ("C3", "B1", 1), (None, "B1", 1),
         ("E4", "B9", 1)], WORKERS)
    rows = workforce.headcount_by_location(workers, seeds).collect()
    assert [tuple(r) for r in rows] == [("Workplace", "Alpha", 3)]
    reasons = {r["reason"]: r["workers"] for r in
               workforce.headcount_exceptions(workers, seeds).collect()}
    assert reasons == {"contractor": 1, "null_id": 1, "unknown_building": 1}


def test_trailing_median_cases(spark):
    ts = dt.datetime
    posts = spark.createDataFrame([
        (ts(2024, 1, 1, 9), 1, "post"), (ts(2024, 1, 1, 10), 1, "post"),
        (ts(2024, 1, 1, 11), 2, "post"),
        (ts(2024, 1, 31, 9), 1, "post"),
        (ts(2024, 1, 31, 9), 2, "post"), (ts(2024, 1, 31, 9), 2, "post"),
        (ts(2024, 1, 31, 9), 2, "post"), (ts(2024, 1, 31, 9), 2, "post"),
        (ts(2024, 1, 31, 9), 3, None),
        (ts(2024, 2, 1, 9), 1, "post"),
        (None, 1, "post"), (ts(2024, 2, 1, 9), None, "post"),
    ], "ts timestamp_ntz, user_id bigint, activity string").select(
        F.to_date("ts").alias("date"), "user_id", "activity")
    got = {r["date"]: r["median_posts"] for r in activity.trailing_activity_median(posts).collect()}
    # 1 Jan: totals 2 and 1; 31 Jan: 3, 5 and 0; 1 Feb: user 1's window drops 1 Jan.
    assert got == {dt.date(2024, 1, 1): 1.5, dt.date(2024, 1, 31): 3.0, dt.date(2024, 2, 1): 2.0}


@pytest.mark.parametrize(
    "amount, miles, expected",
    [("600.00", "120.00", "5.00"), ("1.00", "3.00", "0.33"), ("2.00", "3.00", "0.67"),
     ("-2.00", "3.00", "-0.67"), ("0.05", "10.00", "0.01"), ("1.00", "0.00", None),
     ("1.00", None, None), ("12345678.90", "0.07", "176366841.43")],
)
def test_rounded_ratio_is_exact(spark, amount, miles, expected):
    df = spark.createDataFrame([(Decimal(amount) if amount else None,
                                 Decimal(miles) if miles else None)],
                               "a decimal(38,2), m decimal(38,2)")
    got = df.select(rounded_ratio(F.col("a"), F.col("m"))).collect()[0][0]
    assert got == (Decimal(expected) if expected else None)


def test_open_po_aging_matches_a_python_count(spark):
    import os
    from ledgerloom import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = jobs.po_line_report(spark, folder).collect()
    as_of = max(r["created_at"].date() for r in report)
    expected = {}
    for r in report:
        if r["remaining"] is None or r["remaining"] == 0:
            continue
        age = (as_of - r["created_at"].date()).days
        band = next((label for limit, label in purchasing.AGE_BANDS if age <= limit),
                    purchasing.OLDEST_BAND)
        key = (r["supplier_display_name"], r["currency_code"], band)
        pos, lines, total = expected.get(key, (set(), 0, Decimal(0)))
        pos.add(r["po_number"])
        expected[key] = (pos, lines + 1, total + r["remaining"])
    got = {(r[0], r[1], r[2]): (r["pos"], r["lines"], r["remaining"])
           for r in jobs.open_po_aging(spark, folder).collect()}
    assert got == {k: (len(p), n, t) for k, (p, n, t) in expected.items()}
