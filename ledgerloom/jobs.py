"""Job entry points: each reads the source tables of one folder and runs a job.

Every function takes a SparkSession and the folder holding the source tables
(``<source_dir>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that maintain tables write them to the ``TableStore`` the
session names (``ledgerloom.warehouse``, else a folder in Spark's warehouse
folder) and return what they wrote.  The close and the
reports on it take a month's parameters as ``CloseParams``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.versions import current_lines
from ledgerloom.plans import (
    activity, budgets, changes, close, fleet, learning, loads, proposals, publishing, purchasing,
    quality, reporting, workforce,
)
from ledgerloom.plans import actuals as actuals_plan
from ledgerloom.plans import consolidate as consolidate_plan
from ledgerloom.plans import forecasts as forecasts_plan
from ledgerloom.plans.close import CloseParams
from ledgerloom.sources.inputs import SourceSet
from ledgerloom.sources.store import TableStore, default_root
from ledgerloom.sources.tables import read_source
from ledgerloom.streaming import activity as activity_stream
from ledgerloom.streaming import fleet as fleet_stream
from ledgerloom.streaming import ledger as ledger_stream
from ledgerloom.streaming import purchasing as purchasing_stream
from ledgerloom.streaming import summary as summary_stream
from ledgerloom.streaming.common import table_stream

# Period rebuilt by ``refresh_actuals_month``: the last month before the cutoff.
DEFAULT_REFRESH_PERIOD = dt.date(2024, 7, 31)
DEFAULT_REPORT_MONTH = dt.date(2024, 8, 31)
STANDARD = CloseParams()


# -- building blocks shared by the entries ------------------------------
def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store of one source folder: tables built from different source
    folders never mix, and rerunning a job on the same folder replaces its tables."""
    folder = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return TableStore(spark, f"{default_root(spark)}/sources-{tag}")


def _actuals(src: SourceSet, cutoff: dt.date = actuals_plan.DEFAULT_CUTOFF) -> DataFrame:
    return actuals_plan.build_actuals(
        src.ledger_lines, src.seeds, src.po_headers, cutoff,
        po_headers_small=src.is_small("po_headers"),
    )


def _restated(src: SourceSet, params: CloseParams) -> DataFrame:
    return forecasts_plan.restate_scenarios(src.scenario_import, src.seeds, params.renames)


def _unified(src: SourceSet, params: CloseParams) -> DataFrame:
    return consolidate_plan.consolidate_close(
        _actuals(src, params.cutoff), _restated(src, params), src.ops_archive,
        params.year, params.through_month, params.label,
    )


def _all_actuals(src: SourceSet) -> DataFrame:
    """Actuals of every month, for jobs that compare with what closed later."""
    return _actuals(src, dt.date(9999, 12, 31))


def _report(src: SourceSet) -> DataFrame:
    return purchasing.po_line_report(
        src.po_lines, src.po_headers, src.seeds, src.is_small("po_headers")
    )


# -- the close -----------------------------------------------------------
def build_actuals(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Write the actuals table (partitioned by scenario) and return it."""
    store = store_for(spark, source_dir)
    actuals = _actuals(SourceSet(spark, source_dir), params.cutoff)
    pointer = store.write(close.ACTUALS, actuals, close.ACTUALS_PARTITIONS, gathered=True)
    return store.read(close.ACTUALS, pointer)


def restate_scenarios(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Replace the forecast master with the restated planning import and return it."""
    store = store_for(spark, source_dir)
    pointer = store.write(close.FORECAST_MASTER, _restated(SourceSet(spark, source_dir), params),
                          properties={"stage": "restated"})
    return store.read(close.FORECAST_MASTER, pointer)


def actualize_forecast(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Write the actualized forecast master (derived from the restated master,
    so repeating the job never appends the actuals twice) and return it."""
    src = SourceSet(spark, source_dir)
    store = store_for(spark, source_dir)
    actualized = forecasts_plan.actualize_forecast(
        _restated(src, params), _actuals(src, params.cutoff),
        params.year, params.through_month, params.label,
    )
    pointer = store.write(close.FORECAST_MASTER, actualized, properties={"stage": "actualized"})
    return store.read(close.FORECAST_MASTER, pointer)


def consolidate_financials(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Write the unified reporting table and return it."""
    store = store_for(spark, source_dir)
    pointer = store.write(close.UNIFIED, _unified(SourceSet(spark, source_dir), params))
    return store.read(close.UNIFIED, pointer)


def summarize_financials(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Write the dashboard summary of the unified table and return it."""
    store = store_for(spark, source_dir)
    summary = consolidate_plan.summarize_financials(_unified(SourceSet(spark, source_dir), params))
    return store.read(close.SUMMARY, store.write(close.SUMMARY, summary))


def period_close(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Run the whole close, writing every table; return the summary."""
    return close.period_close(SourceSet(spark, source_dir), store_for(spark, source_dir), params)


def resume_period_close(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Finish an interrupted close with the standard parameters; return the summary."""
    return close.resume_period_close(SourceSet(spark, source_dir), store_for(spark, source_dir), params)


def restate_history(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Rebuild the close's tables without actualizing; return the summary."""
    return close.restate_history(SourceSet(spark, source_dir), store_for(spark, source_dir), params)


def refresh_actuals_month(
    spark: SparkSession, source_dir: str, period: dt.date = DEFAULT_REFRESH_PERIOD
) -> DataFrame:
    """Rebuild one month, by default the last closed one, of the actuals table; return the table."""
    return close.refresh_actuals_month(
        SourceSet(spark, source_dir), store_for(spark, source_dir), period
    )


def month_end_report(
    spark: SparkSession, source_dir: str, month: dt.date = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Close ``month``, writing every table, and report it against plan, prior year and outlook."""
    params, store = CloseParams.for_month(month), store_for(spark, source_dir)
    close.period_close(SourceSet(spark, source_dir), store, params)
    return reporting.month_end_report(store.read(close.UNIFIED), month, params.label)


def publish_close_tables(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Run the close and publish its tables by name; report text that was too long."""
    period_close(spark, source_dir, params)
    return publishing.publish_close_tables(store_for(spark, source_dir))


def roll_forecast_year(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Archive each monthly forecast cycle of the year and show how the outlook moved."""
    src = SourceSet(spark, source_dir)
    return budgets.roll_forecast_year(
        _all_actuals(src), _restated(src, params), store_for(spark, source_dir), params.year
    )


# -- rule inspection -----------------------------------------------------
def bucket_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bucket each (account, department) pair of the current ledger gets, with the lookup
    values that decide it and its line count."""
    src = SourceSet(spark, source_dir)
    return actuals_plan.bucket_mapping(src.ledger_lines, src.seeds)


def sub_category_rule(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """The sub-category each (bucket, project group, location, account sub-category)
    combination of actuals gets, with its line count."""
    src = SourceSet(spark, source_dir)
    lines = current_lines(src.ledger_lines).filter(
        F.col("accounting_period_end_date") < F.lit(params.cutoff)
    )
    enriched = actuals_plan.enrich_ledger(lines, src.seeds, src.po_headers,
                                          src.is_small("po_headers"))
    return actuals_plan.sub_category_rule(
        actuals_plan.conform_actuals(enriched, final_sub_category=False)
    )


def bucket_change_impact(
    spark: SparkSession, source_dir: str, new_buckets: Mapping[int, str] = changes.DEFAULT_BUCKET_CHANGES
) -> DataFrame:
    """Amounts that would move between buckets if accounts were re-bucketed."""
    src = SourceSet(spark, source_dir)
    carry = changes.BUCKET_INPUTS
    actuals = actuals_plan.build_actuals(
        src.ledger_lines, src.seeds, src.po_headers,
        po_headers_small=src.is_small("po_headers"), carry=carry,
    )
    restated = forecasts_plan.restate_scenarios(src.scenario_import, src.seeds, carry=carry)
    return changes.bucket_change_impact(actuals, restated, new_buckets)


def post_close_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals as the ledger stood shortly after the close against the ledger now."""
    src = SourceSet(spark, source_dir)
    return changes.post_close_changes(
        src.ledger_lines, src.seeds, src.po_headers, po_headers_small=src.is_small("po_headers")
    )


def ledger_to_report_bridge(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Every step between the delivered ledger and the reported actuals, per period."""
    src = SourceSet(spark, source_dir)
    return changes.ledger_to_report_bridge(
        src.ledger_lines, src.seeds, src.po_headers, params.cutoff, src.is_small("po_headers")
    )


# -- reports on the unified table and actuals ------------------------------
def disposal_lines(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Asset write-offs reclassified as non-cash disposals, per scenario, month and account."""
    return reporting.disposal_lines(_unified(SourceSet(spark, source_dir), params))


def capex_by_project(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Capital spend per scenario, month, project group and sub-category."""
    return reporting.capex_by_project(_unified(SourceSet(spark, source_dir), params))


def department_spend_by_month(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Operating spend per scenario, month, division and department."""
    return reporting.department_spend_by_month(_unified(SourceSet(spark, source_dir), params))


def monthly_pl_by_line(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Amounts and line counts per scenario, month, P&L line and category."""
    return reporting.monthly_pl_by_line(_unified(SourceSet(spark, source_dir), params))


def scenario_variance(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Actuals against the Budget 24v1 plan per month and bucket, with the variance."""
    return reporting.scenario_variance(_unified(SourceSet(spark, source_dir), params))


def ytd_by_bucket(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Monthly and year-to-date amounts per scenario and bucket."""
    return reporting.ytd_by_bucket(_unified(SourceSet(spark, source_dir), params))


def top_vendors_by_spend(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Per calendar year, the ten vendors with the largest actual opex plus capex."""
    return reporting.top_vendors_by_spend(_unified(SourceSet(spark, source_dir), params))


def allocate_workplace_costs(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Actual workplace costs split over the divisions at each site by headcount."""
    src = SourceSet(spark, source_dir)
    return budgets.allocate_workplace_costs(
        _unified(src, params), workforce.headcount_by_location(src.workers, src.seeds)
    )


def budget_availability(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Yearly budget per department and account, less actuals and open purchase orders."""
    src = SourceSet(spark, source_dir)
    return budgets.budget_availability(
        _restated(src, params), _actuals(src, params.cutoff), _report(src), params.year
    )


def vendor_overview(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Actual spend, planned spend and purchase orders of each vendor under one name."""
    src = SourceSet(spark, source_dir)
    return budgets.vendor_overview(_unified(src, params), _report(src), params.year)


def reconcile_summary_totals(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Write the unified table and its summary, and compare the totals of both as stored."""
    store, unified = store_for(spark, source_dir), consolidate_financials(spark, source_dir, params)
    pointer = store.write(close.SUMMARY, consolidate_plan.summarize_financials(unified))
    return reporting.reconcile_summary_totals(unified, store.read(close.SUMMARY, pointer))


def approx_vendor_count(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Estimated distinct vendors (HyperLogLog++, within 5%) per year and bucket of actual
    spend."""
    return reporting.approx_vendor_count(_unified(SourceSet(spark, source_dir), params))


def amount_median_by_bucket(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Exact median, least and greatest actual line amount per bucket."""
    return reporting.amount_median_by_bucket(_actuals(SourceSet(spark, source_dir), params.cutoff))


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of actual amounts per bucket."""
    return reporting.approx_amount_quantiles(_actuals(SourceSet(spark, source_dir), params.cutoff))


def dollars_per_mile(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Monthly dollars per mile of each non-mileage bucket for the Actuals scenario."""
    src = SourceSet(spark, source_dir)
    return fleet.dollars_per_mile(_unified(src, params), src.fleet_mileage)


def miles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly fleet records, vehicles and exact mile totals."""
    return fleet.miles_by_month(read_source(spark, source_dir, "fleet_mileage"))


# -- purchasing and people ---------------------------------------------------
def po_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every PO line with header fields, decoded account, PO description, billing and prepaid
    tag."""
    return _report(SourceSet(spark, source_dir))


def stored_po_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the PO tables dealt by PO number and report every PO line from them."""
    src = SourceSet(spark, source_dir)
    lines, headers = purchasing.store_po_tables(src.po_lines, src.po_headers)
    return purchasing.po_line_report(lines, headers, src.seeds)


def prepaid_pos(spark: SparkSession, source_dir: str) -> DataFrame:
    """POs tagged prepaid, with line counts and exact totals."""
    return purchasing.prepaid_pos(_report(SourceSet(spark, source_dir)))


def po_remaining_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO value, billed amount and remaining balance per supplier and currency."""
    return purchasing.po_remaining_by_supplier(_report(SourceSet(spark, source_dir)))


def po_receipt_accruals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods and services received on POs but not yet billed."""
    return purchasing.po_receipt_accruals(_report(SourceSet(spark, source_dir)))


def open_po_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remaining PO balances by supplier, currency and age band."""
    return purchasing.open_po_aging(_report(SourceSet(spark, source_dir)))


def po_line_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO lines the report drops or cannot decode, with one flag per reason."""
    src = SourceSet(spark, source_dir)
    return purchasing.po_line_exceptions(src.po_lines, src.po_headers, src.seeds,
                                         src.is_small("po_headers"))


def po_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per PO header, the PO lines' total against current ledger amounts posted to it."""
    src = SourceSet(spark, source_dir)
    return purchasing.po_ledger_reconciliation(
        src.po_headers, src.po_lines, current_lines(src.ledger_lines)
    )


def headcount_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-contractor headcount per division and standard location."""
    src = SourceSet(spark, source_dir)
    return workforce.headcount_by_location(src.workers, src.seeds)


def headcount_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows the headcount leaves out, counted by first reason."""
    src = SourceSet(spark, source_dir)
    return workforce.headcount_exceptions(src.workers, src.seeds)


# -- activity -----------------------------------------------------------------
def trailing_activity_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, the median across active users of their trailing 31-day activity."""
    events = read_source(spark, source_dir, "events")
    return activity.trailing_activity_median(activity.posts_from_events(events))


def approx_trailing_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, user count and an approximate median of trailing 31-day activity."""
    events = read_source(spark, source_dir, "events")
    return activity.approx_trailing_median(activity.posts_from_events(events))


def middle_users_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, the users in the middle half by trailing 31-day activity."""
    posts = activity.posts_from_events(read_source(spark, source_dir, "events"))
    return activity.middle_users_by_date(posts, store_for(spark, source_dir))


def export_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every user's daily and trailing activity as one ordered series."""
    posts = activity.posts_from_events(read_source(spark, source_dir, "events"))
    return activity.export_user_activity(posts, store_for(spark, source_dir))


# -- data quality ---------------------------------------------------------------
def duplicate_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger line ids delivered more than once, with rows, versions and latest change."""
    return quality.duplicate_ledger_lines(read_source(spark, source_dir, "ledger_lines"))


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines posted to a period other than their transaction month."""
    return quality.late_postings(current_lines(read_source(spark, source_dir, "ledger_lines")))


def unmapped_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines whose lookup keys match no seed or PO header, by kind and value."""
    src = SourceSet(spark, source_dir)
    return quality.unmapped_ledger_lines(
        current_lines(src.ledger_lines), src.seeds, src.po_headers, src.is_small("po_headers")
    )


def seed_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed key values that occur in more than one row of their table."""
    return quality.seed_key_check(SourceSet(spark, source_dir).seeds)


def vendor_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors spelled several ways that differ only in case or outer blanks."""
    return quality.vendor_name_variants(
        current_lines(read_source(spark, source_dir, "ledger_lines"))
    )


def duplicate_vendor_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor documents that may have been booked twice."""
    return quality.duplicate_vendor_documents(
        current_lines(read_source(spark, source_dir, "ledger_lines"))
    )


def propose_planning_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest known names for planning labels that match no lookup row."""
    src = SourceSet(spark, source_dir)
    return proposals.propose_planning_lookups(src.scenario_import, src.seeds)


# -- loads ------------------------------------------------------------------------
def load_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a ledger delivery with its declared schema, quarantining unusable rows; report per
    period."""
    delivery = read_source(spark, source_dir, "ledger_lines", enforce=True)
    return loads.load_ledger_lines(delivery, store_for(spark, source_dir), source_dir)


def load_scenario_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a planning export with its declared schema, quarantining unusable rows; report per
    scenario."""
    export = read_source(spark, source_dir, "scenario_import", enforce=True)
    return loads.load_scenario_import(export, store_for(spark, source_dir))


def merge_ledger_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert a ledger delivery into the current-ledger table; return the table."""
    delivery = read_source(spark, source_dir, "ledger_lines", enforce=True)
    return loads.merge_ledger_corrections(delivery, store_for(spark, source_dir))


# -- incremental (streaming) jobs ---------------------------------------------------
# Each processes the files available now and stops; running it again picks up
# files added since, from the checkpoint in the source folder's table store.
def stream_ledger_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the current-ledger table up to date as ledger line versions stream in."""
    versions = table_stream(spark, source_dir, "ledger_lines")
    return ledger_stream.stream_ledger_corrections(versions, store_for(spark, source_dir))


def stream_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the actuals table up to date as ledger line versions stream in."""
    src = SourceSet(spark, source_dir)
    versions = table_stream(spark, source_dir, "ledger_lines")
    return ledger_stream.stream_actuals(
        versions, store_for(spark, source_dir), src.seeds, src.po_headers,
        po_headers_small=src.is_small("po_headers"),
    )


def stream_summary(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Keep the dashboard summary up to date as ledger line versions stream in."""
    versions = table_stream(spark, source_dir, "ledger_lines")
    return summary_stream.stream_summary(
        versions, store_for(spark, source_dir), SourceSet(spark, source_dir), params
    )


def stream_po_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the PO line report up to date as PO lines stream in."""
    src = SourceSet(spark, source_dir)
    lines = table_stream(spark, source_dir, "po_lines")
    return purchasing_stream.stream_po_line_report(
        lines, store_for(spark, source_dir), src.po_headers, src.seeds,
        src.is_small("po_headers"),
    )


def stream_mileage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep monthly fleet mileage up to date as mileage records stream in."""
    records = table_stream(spark, source_dir, "fleet_mileage")
    return fleet_stream.stream_mileage_by_month(records, store_for(spark, source_dir))


def stream_activity_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the daily trailing activity median up to date as events stream in."""
    posts = activity.posts_from_events(table_stream(spark, source_dir, "events"))
    return activity_stream.stream_activity_median(posts, store_for(spark, source_dir))


# -- learned jobs ---------------------------------------------------------------------
def forecast_bucket_amounts(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Learned monthly amounts per bucket for the open months of the close year."""
    return learning.forecast_bucket_amounts(
        _actuals(SourceSet(spark, source_dir), params.cutoff), params.cutoff
    )


def forecast_accuracy(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """The learned forecast against the months that closed after the cutoff."""
    return learning.forecast_accuracy(_all_actuals(SourceSet(spark, source_dir)), params.cutoff)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The learned forecast replayed at past cutoffs, beside the historic mean."""
    return learning.forecast_backtest(_all_actuals(SourceSet(spark, source_dir)))


def plan_forecast_accuracy(
    spark: SparkSession, source_dir: str, params: CloseParams = STANDARD
) -> DataFrame:
    """Every plan scenario against the months that closed after the cutoff. The actuals that
    a close folds into the forecast master lie before its cutoff, so the plans suffice."""
    src = SourceSet(spark, source_dir)
    plans = forecasts_plan.relabel_live(_restated(src, params), params.label)
    return reporting.plan_forecast_accuracy(plans, _all_actuals(src), params.cutoff)


def _bucket_evidence(spark: SparkSession, source_dir: str, mapped: DataFrame) -> DataFrame:
    store, name = store_for(spark, source_dir), "bucket_evidence"
    return store.read(name, store.write(name, learning.bucket_evidence(mapped)))


def classify_unmapped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed bucket for every current line whose account has no seed row."""
    src = SourceSet(spark, source_dir)
    mapped, unmapped = learning.lines_by_mapping(src.ledger_lines, src.seeds)
    return learning.classify_unmapped_lines(_bucket_evidence(spark, source_dir, mapped), unmapped)


def classify_unmapped_accuracy(
    spark: SparkSession, source_dir: str, cutoff: dt.date = STANDARD.cutoff, months: int = 3
) -> DataFrame:
    """How often proposed buckets are right on the mapped lines of the last ``months`` months
    before ``cutoff``, learned from the months before those."""
    src = SourceSet(spark, source_dir)
    rows = actuals_plan.build_actuals(
        src.ledger_lines, src.seeds, src.po_headers, cutoff, src.is_small("po_headers"),
        carry=("entity", "entity_name", "department_no_hierarchy_id"),
    ).filter("child is not null").withColumnRenamed("bucket1", "_bucket")
    held_out = F.col("accounting_period_end_date") >= F.add_months(F.lit(cutoff), -months)
    evidence = _bucket_evidence(spark, source_dir, rows.filter(~held_out))
    return learning.classification_accuracy(evidence, rows.filter(held_out))
