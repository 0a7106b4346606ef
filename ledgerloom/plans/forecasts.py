"""The forecast master: planning-tool scenarios restated against current seeds,
then actualized with closed months of actuals.

Restating maps every import row (repeats kept) to the 51-column ledger layout
through name-based seed lookups, buckets and sub-categorises it with the same
rules as actuals (bucket from the seed's ``fs`` and the account label's
four-character prefix) and renames scenarios.  Amounts keep their sign.

Actualizing appends the actuals of months 1..N of a year as ``Live`` rows and
then relabels every ``Live`` row, appended or already present, with the new
forecast label.  Forecast rows of the closed months stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.functions.codes import as_int, label_prefix
from ledgerloom.schemas import LEDGER_LAYOUT, names
from ledgerloom.sources.seeds import Seeds

LIVE = "Live"
DEFAULT_YEAR = 2024
DEFAULT_THROUGH_MONTH = 1
DEFAULT_LABEL = "2024 1+11"


def restate_scenarios(
    scenario_import: DataFrame,
    seeds: Seeds,
    renames: Mapping[str, str] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Rebuild the forecast master from the planning import (see module doc).
    ``carry`` names looked-up columns passed through after the 51."""
    renames = rules.DEFAULT_RENAMES if renames is None else renames
    g = seeds.lookup(
        "gl_accounts",
        F.col("account_id").alias("g_account_id"),
        F.col("child_gl_account").alias("g_child"),
        F.col("fs").alias("g_fs"),
        F.col("mgmt_bucket").alias("g_mgmt_bucket"),
        F.col("sub_category").alias("g_sub_category"),
        F.col("ops_category").alias("g_ops_category"),
        F.col("ops_sub_category").alias("g_ops_sub_category"),
        F.col("workplace_category").alias("g_workplace_category"),
    )
    c = seeds.lookup(
        "cost_centers",
        F.col("department_id").alias("c_department_id"),
        F.col("department_child_1").alias("c_department_child_1"),
        F.col("department_child_2").alias("c_department_child_2"),
        F.col("department_child_3").alias("c_department_child_3"),
        F.col("department_child_4").alias("c_department_child_4"),
        F.col("division").alias("c_division"),
    )
    loc = seeds.lookup(
        "locations",
        F.col("location_id").alias("l_location_id"),
        F.col("original_location").alias("l_original_location"),
        F.col("simplified_location").alias("l_simplified_location"),
    )
    prj = seeds.lookup(
        "projects",
        F.col("project_code_child").alias("p_project_code_child"),
        F.col("project_group").alias("p_project_group"),
        F.col("project_category").alias("p_project_category"),
    )
    account_label = label_prefix(F.col("child"))
    enriched = (
        scenario_import.join(g, as_int(account_label) == F.col("g_account_id"), "left")
        .join(c, F.col("department_name") == F.col("c_department_child_1"), "left")
        .join(loc, F.col("location1") == F.col("l_original_location"), "left")
        .join(prj, F.col("project_code") == F.col("p_project_code_child"), "left")
    )
    bucket = rules.bucket1(
        account_label == F.lit(str(rules.CIP_ACCOUNT)),
        F.col("c_division"),
        F.col("g_mgmt_bucket"),
        F.col("g_fs"),
    )
    null_str = F.lit(None).cast("string")
    cols = {
        "tran_date": F.lit(None).cast("date"),
        "posting_period": F.col("date"),
        "accounting_period_end_date": F.col("period"),
        "subsidiary_id": F.lit(1),
        "subsidiary": F.col("subsidiary_name"),
        "department_id": F.col("c_department_id"),
        "department_child_1": F.col("department_name"),
        "department_child_2": F.col("c_department_child_2"),
        "department_child_3": F.col("c_department_child_3"),
        "department_child_4": F.col("c_department_child_4"),
        "division": F.col("c_division"),
        "location_id": F.col("l_location_id"),
        "standard_location": F.col("l_simplified_location"),
        "nation_state": F.col("state"),
        "class_id": F.lit(1),
        "class_name": F.col("class_name"),
        "account_id": account_label,
        "child": F.col("g_child"),
        "parent_id": label_prefix(F.col("parent")),
        "parent": F.col("parent"),
        "expense_type": F.col("type"),
        "account_type": null_str,
        "fs": F.col("fs"),
        "fsli": F.col("fsli"),
        "bucket1": bucket,
        "bucket2": F.col("bucket2"),
        "sub_category": F.col("g_sub_category"),
        "ops_category": F.col("g_ops_category"),
        "ops_sub_category": F.col("g_ops_sub_category"),
        "workplace_category": F.col("g_workplace_category"),
        "po_number": F.col("po_number"),
        "po_line_number": F.col("po_line_number"),
        "vendor": F.col("vendor"),
        "document_number": F.col("document_number"),
        "commodity": F.col("commodity"),
        "project_code": F.col("project_code"),
        "project_group": F.col("p_project_group"),
        "project_category": F.col("p_project_category"),
        "memo": F.col("memo"),
        "item": null_str,
        "currency": F.lit("USD"),
        "amount": F.col("amount_net_").cast("double"),
        "debit_amount": F.col("debit").cast("double"),
        "debit_fx_amount": F.lit(0.0),
        "credit_amount": F.col("credit").cast("double"),
        "credit_fx_amount": F.lit(0.0),
        "scenario": rules.rename_scenario(F.col("scenario"), renames),
        "team": F.col("team"),
        "contact": F.col("contact"),
        "contact_email": F.lit("format"),
        "project": F.col("project"),
    }
    assert list(cols) == names(LEDGER_LAYOUT)
    staged = enriched.select(*[c.alias(n) for n, c in cols.items()], *carry)
    # The sub-category rule reads the bucket computed above; a second
    # projection keeps Catalyst from repeating the bucket CASE inside it.
    return staged.withColumn(
        "sub_category",
        rules.sub_category(
            F.col("bucket1"), F.col("project_group"), F.col("standard_location"),
            F.col("sub_category"),
        ),
    )


def closed_month_actuals(actuals: DataFrame, year: int, through_month: int) -> DataFrame:
    """Actuals of months 1..``through_month`` of ``year`` relabelled ``Live``.

    Written as a half-open date range on the period so that Parquet min/max
    statistics can skip row groups (month and year extraction cannot be pushed
    down)."""
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1) if through_month >= 12 else dt.date(year, through_month + 1, 1)
    return actuals.filter(
        (F.col("accounting_period_end_date") >= F.lit(start))
        & (F.col("accounting_period_end_date") < F.lit(end))
    ).withColumn("scenario", F.lit(LIVE))


def actualize_forecast(
    forecasts: DataFrame,
    actuals: DataFrame,
    year: int = DEFAULT_YEAR,
    through_month: int = DEFAULT_THROUGH_MONTH,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Forecast master plus closed-month actuals, every ``Live`` row relabelled."""
    cols = names(LEDGER_LAYOUT)
    stacked = forecasts.select(*cols).unionByName(
        closed_month_actuals(actuals.select(*cols), year, through_month)
    )
    return relabel_live(stacked, label)


def relabel_live(forecasts: DataFrame, label: str) -> DataFrame:
    """``forecasts`` with the ``Live`` scenario renamed to ``label``."""
    scenario = F.col("scenario")
    return forecasts.withColumn(
        "scenario", F.when(scenario == F.lit(LIVE), F.lit(label)).otherwise(scenario)
    )
