"""Actuals: the current ledger enriched with the seeds into the 51-column layout.

Each current ledger line before the cutoff is looked up in the account,
cost-centre, location and project seeds and in the PO headers (for the PO
creator), conformed to the ledger layout, bucketed, sub-categorised, and its
revenue and contra amounts sign-flipped.  Lookups keep every matching seed
row, so a repeated seed key repeats the line.

Plan: one scan of the ledger with the period filter pushed to Parquet; the
latest-version dedupe (see ``operators.versions``); broadcast hash joins for the
seeds (proven small); the PO header join is broadcast when proven small.
Otherwise lines without a PO stay where they are, and so do those of blanket POs, which
carry many lines each: their few headers are broadcast.  Only the other lines are shuffled
to their headers.  Everything after the joins is one projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.operators.lookups import frequent_values, lookup_frequent_first, maybe_broadcast
from ledgerloom.operators.versions import current_lines
from ledgerloom.schemas import LEDGER_LAYOUT, names
from ledgerloom.sources.seeds import Seeds

DEFAULT_CUTOFF = dt.date(2024, 8, 1)

ACCOUNT_COLUMNS = (
    ("account_id", "g_account_id"),
    ("child_gl_account", "g_child"),
    ("parent_id", "g_parent_id"),
    ("parent_gl_account", "g_parent"),
    ("fs", "g_fs"),
    ("mgmt_bucket", "g_mgmt_bucket"),
    ("sub_category", "g_sub_category"),
    ("ops_category", "g_ops_category"),
    ("ops_sub_category", "g_ops_sub_category"),
    ("workplace_category", "g_workplace_category"),
)

COST_CENTER_COLUMNS = (
    ("department_id", "c_department_id"),
    ("department_child_1", "c_department_child_1"),
    ("department_child_2", "c_department_child_2"),
    ("department_child_3", "c_department_child_3"),
    ("department_child_4", "c_department_child_4"),
    ("division", "c_division"),
    ("fsli", "c_fsli"),
)

LOCATION_COLUMNS = (
    ("location_id", "l_location_id"),
    ("original_location", "l_original_location"),
    ("simplified_location", "l_simplified_location"),
    ("state", "l_state"),
)

PROJECT_COLUMNS = (
    ("ledger_description", "p_ledger_description"),
    ("project_code_child", "p_project_code_child"),
    ("project_group", "p_project_group"),
    ("project_category", "p_project_category"),
)


def _aliased(pairs) -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in pairs]


def with_account_and_department(lines: DataFrame, seeds: Seeds) -> DataFrame:
    """Left lookups of the account and cost-centre seeds by id."""
    g = seeds.lookup("gl_accounts", *_aliased(ACCOUNT_COLUMNS))
    c = seeds.lookup("cost_centers", *_aliased(COST_CENTER_COLUMNS))
    return lines.join(g, F.col("account_number") == F.col("g_account_id"), "left").join(
        c, F.col("department_no_hierarchy_id") == F.col("c_department_id"), "left"
    )


def enrich_ledger(
    lines: DataFrame,
    seeds: Seeds,
    po_headers: DataFrame,
    po_headers_small: bool = False,
    frequent_pos: Sequence[str] = (),
) -> DataFrame:
    """Ledger lines with every lookup the actuals layout needs, as prefixed columns.
    ``frequent_pos`` names POs that carry many lines; it matters only for headers too many
    to broadcast."""
    loc = seeds.lookup("locations", *_aliased(LOCATION_COLUMNS))
    prj = seeds.lookup("projects", *_aliased(PROJECT_COLUMNS))
    po = maybe_broadcast(
        po_headers.select(
            F.col("po_id").alias("po_po_id"),
            F.col("created_by_fullname").alias("po_contact"),
            F.col("created_by_email").alias("po_contact_email"),
        ),
        po_headers_small,
    )
    if po_headers_small:
        lines = lines.join(po, F.col("po_number") == F.col("po_po_id"), "left")
    else:
        lines = lookup_frequent_first(lines, po, "po_number", "po_po_id", frequent_pos)
    return (
        with_account_and_department(lines, seeds)
        .join(loc, F.col("location_no_hierarchy_id") == F.col("l_location_id"), "left")
        .join(prj, F.trim(F.col("project_code")) == F.col("p_ledger_description"), "left")
    )


def ledger_bucket(account_number: Column | None = None) -> Column:
    """bucket1 of an enriched ledger line."""
    account = F.col("account_number") if account_number is None else account_number
    return rules.bucket1(
        account == F.lit(rules.CIP_ACCOUNT),
        F.col("c_division"),
        F.col("g_mgmt_bucket"),
        F.col("g_fs"),
    )


def conform_actuals(
    enriched: DataFrame, final_sub_category: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Map enriched ledger lines to the 51-column layout with the close's rules.

    Amounts are sign-flipped in decimal and only then converted to double.
    With ``final_sub_category`` False the account's own sub-category is kept
    (the value before the sub-category rule), for inspecting that rule.
    ``carry`` names input columns passed through after the 51 (for example a
    storage bucket an incremental job partitions by).
    """
    bucket = ledger_bucket()
    money = "double"
    cols = {
        "tran_date": F.col("tran_date"),
        "posting_period": F.col("posting_period"),
        "accounting_period_end_date": F.col("accounting_period_end_date"),
        "subsidiary_id": F.col("subsidiary_no_hierarchy_id").cast("int"),
        "subsidiary": F.col("subsidiary_no_hierarchy"),
        "department_id": F.col("department_no_hierarchy_id").cast("int"),
        "department_child_1": F.col("c_department_child_1"),
        "department_child_2": F.col("c_department_child_2"),
        "department_child_3": F.col("c_department_child_3"),
        "department_child_4": F.col("c_department_child_4"),
        "division": F.col("c_division"),
        "location_id": F.col("location_no_hierarchy_id").cast("int"),
        "standard_location": F.col("l_simplified_location"),
        "nation_state": F.col("l_state"),
        "class_id": F.col("class_no_hierarchy_id").cast("int"),
        "class_name": F.col("class_no_hierarchy"),
        "account_id": F.col("account_number").cast("string"),
        "child": F.col("g_child"),
        "parent_id": F.col("g_parent_id").cast("string"),
        "parent": F.col("g_parent"),
        "expense_type": F.col("type"),
        "account_type": F.col("account_type"),
        "fs": F.col("g_fs"),
        "fsli": F.col("c_fsli"),
        "bucket1": bucket,
        "bucket2": F.lit(None).cast("string"),
        "sub_category": F.col("g_sub_category"),
        "ops_category": F.col("g_ops_category"),
        "ops_sub_category": F.col("g_ops_sub_category"),
        "workplace_category": F.col("g_workplace_category"),
        "po_number": F.col("po_number"),
        "po_line_number": F.col("po_line_num").cast("string"),
        "vendor": rules.vendor(F.col("entity"), F.col("entity_name"), F.col("type"),
                               F.col("tranid")),
        "document_number": F.col("tranid"),
        "commodity": F.col("commodity"),
        "project_code": F.trim(F.col("project_code")),
        "project_group": F.col("p_project_group"),
        "project_category": F.col("p_project_category"),
        "memo": F.col("memo"),
        "item": F.col("item"),
        "currency": F.col("currency"),
        "amount": rules.flip_sign(F.col("amount"), F.col("account_number")).cast(money),
        "debit_amount": F.col("debit_amount").cast(money),
        "debit_fx_amount": F.col("debit_fx_amount").cast(money),
        "credit_amount": F.col("credit_amount").cast(money),
        "credit_fx_amount": F.col("credit_fx_amount").cast(money),
        "scenario": F.lit("Actuals"),
        "team": F.lit(None).cast("string"),
        "contact": F.col("po_contact"),
        "contact_email": F.col("po_contact_email"),
        "project": F.lit(None).cast("string"),
    }
    assert list(cols) == names(LEDGER_LAYOUT)
    conformed = enriched.select(*[c.alias(n) for n, c in cols.items()], *carry)
    if not final_sub_category:
        return conformed
    # A second projection reads the bucket computed above, so Catalyst does not
    # repeat the bucket CASE inside the sub-category rule.
    return conformed.withColumn(
        "sub_category",
        rules.sub_category(
            F.col("bucket1"), F.col("project_group"), F.col("standard_location"),
            F.col("sub_category"),
        ),
    )


def build_actuals(
    ledger_lines: DataFrame,
    seeds: Seeds,
    po_headers: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    po_headers_small: bool = False,
    carry: tuple[str, ...] = (),
    is_current: bool = False,
) -> DataFrame:
    """Actuals: current ledger lines with a period before ``cutoff`` (NULL periods
    dropped), enriched and conformed to the 51-column ledger layout. ``is_current`` says
    that ``ledger_lines`` holds no superseded versions or repeats."""
    lines = (ledger_lines if is_current else current_lines(ledger_lines)).filter(
        F.col("accounting_period_end_date") < F.lit(cutoff)
    )
    frequent = () if po_headers_small else frequent_values(ledger_lines, "po_number")
    return conform_actuals(
        enrich_ledger(lines, seeds, po_headers, po_headers_small, frequent), carry=carry
    )


def actuals_for_period(
    ledger_lines: DataFrame,
    seeds: Seeds,
    po_headers: DataFrame,
    period: dt.date,
    po_headers_small: bool = False,
) -> DataFrame:
    """Actuals rows of one accounting period, ignoring the cutoff."""
    lines = current_lines(ledger_lines).filter(
        F.col("accounting_period_end_date") == F.lit(period)
    )
    return conform_actuals(enrich_ledger(lines, seeds, po_headers, po_headers_small))


def bucket_mapping(ledger_lines: DataFrame, seeds: Seeds) -> DataFrame:
    """The bucket each (account, department) pair of the current ledger receives,
    with the lookup values that decide it and the number of lines."""
    enriched = with_account_and_department(current_lines(ledger_lines), seeds)
    return (
        enriched.groupBy(
            F.col("account_number"),
            F.col("department_no_hierarchy_id").alias("department_id"),
            F.col("c_division").alias("division"),
            F.col("g_mgmt_bucket").alias("mgmt_bucket"),
            F.col("g_fs").alias("fs"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "account_number",
            "department_id",
            "division",
            "mgmt_bucket",
            "fs",
            rules.bucket1(
                F.col("account_number") == F.lit(rules.CIP_ACCOUNT),
                F.col("division"),
                F.col("mgmt_bucket"),
                F.col("fs"),
            ).alias("bucket1"),
            "rows",
        )
    )


def sub_category_rule(pre_rule_actuals: DataFrame) -> DataFrame:
    """The sub-category assigned to each (bucket, project group, location,
    account sub-category) combination found in actuals before the rule."""
    return (
        pre_rule_actuals.groupBy(
            "bucket1",
            "project_group",
            "standard_location",
            F.col("sub_category").alias("account_sub_category"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "bucket1",
            "project_group",
            "standard_location",
            "account_sub_category",
            rules.sub_category(
                F.col("bucket1"),
                F.col("project_group"),
                F.col("standard_location"),
                F.col("account_sub_category"),
            ).alias("sub_category"),
            "rows",
        )
    )
