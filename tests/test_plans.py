"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import activity, purchasing
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_source

from .compare import assert_same_rows

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")

TRANSFORMS = [
    "bucket_mapping", "sub_category_rule", "disposal_lines", "capex_by_project",
    "department_spend_by_month", "monthly_pl_by_line", "scenario_variance", "ytd_by_bucket",
    "top_vendors_by_spend", "reconcile_summary_totals", "approx_vendor_count",
    "amount_median_by_bucket", "approx_amount_quantiles", "dollars_per_mile", "miles_by_month",
    "po_line_report", "prepaid_pos", "po_remaining_by_supplier", "po_line_exceptions",
    "po_ledger_reconciliation", "open_po_aging", "headcount_by_location", "headcount_exceptions",
    "trailing_activity_median", "approx_trailing_median", "duplicate_ledger_lines",
    "bucket_change_impact", "duplicate_vendor_documents", "forecast_backtest",
    "plan_forecast_accuracy", "po_receipt_accruals", "post_close_changes",
    "late_postings", "unmapped_ledger_lines", "seed_key_check", "vendor_name_variants",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", TRANSFORMS)
def test_no_python_and_no_all_pairs_join(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    for node in PYTHON_EXEC + ALL_PAIRS:
        assert node not in plan, f"{name} plans {node}"


def test_trailing_median_uses_a_window_not_a_join(spark, sf_dir):
    plan = plan_of(jobs.trailing_activity_median(spark, sf_dir))
    assert "Window" in plan
    assert "Join" not in plan


def test_po_report_limits_descriptions_before_the_shuffle(spark, sf_dir):
    plan = plan_of(jobs.po_line_report(spark, sf_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("report", ["whole", "by supplier"])
def test_stored_po_tables_join_without_a_shuffle(spark, sf_dir, duck, report):
    src = jobs.SourceSet(spark, sf_dir)
    lines, headers = purchasing.store_po_tables(src.po_lines, src.po_headers, buckets=5)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = purchasing.po_line_report(lines, headers, src.seeds)
        if report == "by supplier":
            found = purchasing.po_remaining_by_supplier(found)
        plan = plan_of(found)
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the sum per supplier moves rows, one per supplier and task.
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan)) == (report == "by supplier")
    sql = purchasing.PO_LINE_REPORT_SQL if report == "whole" else purchasing.PO_REMAINING_BY_SUPPLIER_SQL
    assert_same_rows(rows, duck.execute(sql).fetchall())


def test_top_vendors_limits_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in plan_of(jobs.top_vendors_by_spend(spark, sf_dir))


def test_actuals_push_the_cutoff_to_the_scan_and_broadcast_seeds(spark, sf_dir):
    src = jobs.SourceSet(spark, sf_dir)
    plan = plan_of(jobs._actuals(src))
    assert "LessThan(accounting_period_end_date,2024-08-01)" in plan
    assert plan.count("BroadcastHashJoin") >= 4
    # The per-line latest-version table grows with the ledger: never broadcast.
    assert "ShuffledHashJoin" in plan or "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(jobs.headcount_by_location(spark, sf_dir))
    assert "ReadSchema: struct<employeeid:string,locationid:string,costcenterid:int>" in plan


def test_po_join_without_broadcast_salts_null_keys_and_keeps_results(spark, sf_dir):
    from ledgerloom.plans.actuals import build_actuals
    src = jobs.SourceSet(spark, sf_dir)
    broadcast = build_actuals(src.ledger_lines, src.seeds, src.po_headers, po_headers_small=True)
    shuffled = build_actuals(src.ledger_lines, src.seeds, src.po_headers, po_headers_small=False)
    assert broadcast.exceptAll(shuffled).count() == 0
    assert shuffled.exceptAll(broadcast).count() == 0


def test_ranks_and_series_hold_over_many_pieces(spark, sf_dir, duck, tmp_path):
    store = TableStore(spark, str(tmp_path))
    posts = activity.posts_from_events(read_source(spark, sf_dir, "events"))
    middle = activity.middle_users_by_date(posts, store, pieces=13)
    assert_same_rows(middle.collect(), duck.execute(activity.MIDDLE_USERS_BY_DATE_SQL).fetchall())
    pieces = store.read(activity.RANKED_ACTIVITY).groupBy("date").agg(F.count_distinct("piece").alias("n"))
    assert pieces.agg(F.max("n")).first()[0] > 1
    everyone = activity.middle_users_by_date(posts, store, trim=0.0)
    assert everyone.count() == activity.trailing_totals(posts).count()

    series = activity.export_user_activity(posts, store, files=6)
    spans = series.groupBy(F.input_file_name()).agg(F.min("user_id"), F.max("user_id")).collect()
    spans = sorted((r[1], r[2]) for r in spans)
    assert len(spans) == 6 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
