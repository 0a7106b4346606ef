"""Updates of a finished close, and reports on how amounts move, on hand-made rows and
against plainer ways to the same result."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.plans import close, purchasing, quality, reporting
from ledgerloom.plans.actuals import build_actuals
from ledgerloom.schemas import LEDGER_LINES, UNIFIED_LAYOUT, names
from ledgerloom.sources.inputs import SourceSet

from .compare import assert_same_rows

TABLES = (close.ACTUALS, close.FORECAST_MASTER, close.UNIFIED, close.SUMMARY)


def test_month_end_report_places_each_amount(spark):
    def row(period, scenario, amount):
        values = {"accounting_period_end_date": period, "scenario": scenario, "amount": amount, "bucket1": "T&E"}
        return tuple(values.get(c) for c in names(UNIFIED_LAYOUT))

    august = dt.date(2024, 8, 31)
    unified = spark.createDataFrame([
        row(august, "Actuals", 1.0), row(august, "Budget 24v1", 2.0), row(dt.date(2023, 8, 31), "Actuals", 4.0),
        row(dt.date(2024, 1, 31), "Actuals", 8.0), row(dt.date(2024, 9, 30), "2024 8+4", 16.0),
        row(august, "2024 8+4", 32.0), row(dt.date(2025, 1, 31), "2024 8+4", 64.0), row(None, "Actuals", 128.0),
    ], UNIFIED_LAYOUT)
    params = close.CloseParams.for_month(august)
    assert (params.label, params.cutoff, params.through_month) == ("2024 8+4", dt.date(2024, 9, 1), 8)
    assert [tuple(r) for r in reporting.month_end_report(unified, august, params.label).collect()] == [
        (None, None, "T&E", 1.0, 2.0, 4.0, 9.0, 2.0, 25.0)
    ]


def test_every_plan_answers_for_all_actuals(spark):
    columns = "scenario string, bucket1 string, accounting_period_end_date date, amount double"
    sep = dt.date(2024, 9, 30)
    plans = spark.createDataFrame([("A", "x", sep, 5.0), (None, "y", sep, 1.0), ("B", "x", dt.date(2024, 7, 31), 1.0)], columns)
    actuals = spark.createDataFrame([("Actuals", "x", sep, 4.0), ("Actuals", None, sep, None)], columns)
    assert_same_rows(reporting.plan_forecast_accuracy(plans, actuals, dt.date(2024, 8, 1)).collect(), [
        ("A", "x", sep, 5.0, 4.0, 1.0, 0.25), ("A", None, sep, 0.0, 0.0, 0.0, None),
        (None, "x", sep, 0.0, 4.0, -4.0, 1.0), (None, "y", sep, 1.0, 0.0, 1.0, None), (None, None, sep, 0.0, 0.0, 0.0, None),
    ])


def test_a_line_billed_ahead_does_not_lower_another_accrual(spark):
    money = "decimal(19,4)"
    report = spark.createDataFrame(
        [(1, "d", "USD", Decimal(2), Decimal(3), Decimal("1.005"), Decimal("1.01")),
         (1, "d", "USD", None, Decimal(5), None, Decimal(9)), (1, "d", "USD", None, None, None, None)],
        f"account_id int, department_child_1 string, currency_code string, quantity {money}, received {money}, price {money}, total_billed {money}",
    )
    # 3 received at 1.01 each against 1.01 billed; 5 received against 9 billed.
    assert [tuple(map(str, r)) for r in purchasing.po_receipt_accruals(report).collect()] == [
        ("1", "d", "USD", "3", "8.0300", "10.0100", "2.0200", "4.0000")
    ]


def test_documents_booked_twice_are_found_by_vendor_amount_and_date(spark):
    def line(number, document, vendor, day, amount):
        values = {"line_id": number, "tranid": document, "entity_name": vendor, "tran_date": dt.date(2024, 1, day),
                  "amount": Decimal(amount), "currency": "USD", "last_modified": dt.datetime(2024, 2, 1)}
        return tuple(values.get(c) for c in names(LEDGER_LINES))

    # Made-up documents: A is booked in two lines and again as B; D lies too late.
    ledger = spark.createDataFrame([
        line(1, "A", "Acme", 1, 60), line(2, "A", " ACME ", 3, 40), line(3, "B", "acme", 9, 100),
        line(4, "D", "acme", 20, 100), line(5, "E", "other", 1, 100), line(6, "F", "", 1, 100), line(7, "G", None, 1, 100),
    ], LEDGER_LINES)
    found = quality.duplicate_vendor_documents(ledger, days=10).collect()
    assert sorted((r.document_number, r.document_date.day, r.amount, r.partners) for r in found) == [
        ("A", 1, 100, 1), ("B", 9, 100, 1)
    ]
