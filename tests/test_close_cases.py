"""The close on hand-made tables; expected rows are worked out from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom import jobs
from ledgerloom.plans import close, fleet
from ledgerloom.plans.forecasts import restate_scenarios
from ledgerloom.schemas import UNIFIED_LAYOUT, names
from ledgerloom.sources.inputs import SourceSet
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.fleet import stream_mileage_by_month

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 29)


def test_dollars_per_mile_pairs_each_bucket_with_each_mileage(spark):
    columns = names(UNIFIED_LAYOUT)
    rows = [
        # period, scenario, bucket, thousands of dollars (or miles)
        (JAN, "Actuals", "T&E", 1.5), (dt.date(2024, 1, 2), "Actuals", "T&E", 0.5), (JAN, "Actuals", "Miles", 3.0),
        (JAN, "Budget", "T&E", 9.0), (FEB, "Actuals", "T&E", 7.0), (JAN, "Actuals", None, 5.0), (JAN, None, "T&E", 5.0),
    ]
    keys = ("accounting_period_end_date", "scenario", "bucket1", "amount")
    unified = spark.createDataFrame([tuple(dict(zip(keys, r, strict=True)).get(c) for c in columns) for r in rows], UNIFIED_LAYOUT)
    mileage = spark.createDataFrame(
        [("a", dt.date(2024, 1, 5), Decimal(700), Decimal(100)), ("b", dt.date(2024, 1, 6), Decimal(50), None), ("c", dt.date(2024, 2, 6), Decimal(0), Decimal(0))],
        "vehicle_id string, start_date date, logged_miles decimal(19,4), est_unlogged_miles decimal(19,4)",
    )
    got = {tuple(r) for r in fleet.dollars_per_mile(unified, mileage).collect()}
    assert got == {
        (JAN, "Actuals", "T&E", 2000.0, 800.0, 2.5),
        (JAN, "Actuals", "T&E", 2000.0, 3.0, 666.67),
        (FEB, "Actuals", "T&E", 7000.0, 0.0, None),
    }


def test_refresh_rebuilds_a_month_that_changed(spark, sf_dir, tmp_path):
    """After late corrections only the refreshed month follows the ledger."""
    sources, store = SourceSet(spark, sf_dir), TableStore(spark, str(tmp_path))
    before = {r[0]: r[1] for r in close.refresh_actuals_month(sources, store, JAN).groupBy("accounting_period_end_date").count().collect()}
    ledger = sources.ledger_lines
    sources._frames["ledger_lines"] = ledger.where(~ledger.accounting_period_end_date.isin(JAN, FEB))
    after = {r[0]: r[1] for r in close.refresh_actuals_month(sources, store, JAN).groupBy("accounting_period_end_date").count().collect()}
    assert before.pop(JAN) > 0 and after == before


def test_restated_scenarios_keep_an_empty_name(spark, sf_dir, tmp_path):
    sources, store = SourceSet(spark, sf_dir), TableStore(spark, str(tmp_path))
    plan = sources.scenario_import.limit(40).replace(sources.scenario_import.first().scenario, "", "scenario")
    sources._frames["scenario_import"] = plan
    close.restate_history(sources, store)
    stored, built = store.read(close.FORECAST_MASTER), restate_scenarios(plan, sources.seeds)
    assert stored.where("scenario = ''").count() == built.where("scenario = ''").count() > 0
    assert stored.where("scenario is null").count() == built.where("scenario is null").count()


def test_another_months_close_and_its_reports_agree(spark, sf_dir):
    august = close.CloseParams(cutoff=dt.date(2024, 9, 1), through_month=8, label="2024 8+4")
    summary = jobs.period_close(spark, sf_dir, august).where("scenario = '2024 8+4'")
    report = jobs.monthly_pl_by_line(spark, sf_dir, august).where("scenario = '2024 8+4'")
    totals = [df.selectExpr("round(sum(amount), 2)", "count(distinct accounting_period_end_date)").first() for df in (summary, report)]
    assert totals[0] == totals[1] and totals[0][0] is not None
    periods = jobs.build_actuals(spark, sf_dir, august).selectExpr("max(accounting_period_end_date)")
    assert periods.first()[0] == dt.date(2024, 8, 31)
