"""Business rules of the close, as Column builders.

Each rule is a searched CASE: the first branch whose condition is true wins, and
a condition that evaluates to NULL does not match.  The literal lists below are
the finance team's configuration; callers may pass their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Management buckets that keep their own bucket even inside the Workplace and
# Operations divisions.
PROTECTED_BUCKETS = (
    "Headcount",
    "T&E",
    "SW Licenses",
    "Personnel - Base",
    "Personnel - Other",
    "Omit",
    "Revenue/Commercial Receipts",
    "COGS",
    "Depreciation",
    "Vehicle Leases",
    "Allocations",
)

# Construction-in-progress account and the divisions whose spend on it counts
# as office and terminal capex.
CIP_ACCOUNT = 1695
OFFICE_DIVISIONS = ("Workplace", "Corporate IT")
OPERATIONS_DIVISIONS = ("Operations", "Vehicle Operations")

# Buckets whose sub-category is the project group.
PROJECT_BUCKETS = ("HW Programs", "HW Builds - CAPEX", "Other Capex")
# Buckets whose sub-category is the standard location.
LOCATION_BUCKETS = ("Office & Terminals", "Placeholder")

# Revenue and contra accounts whose actual amounts change sign.
SIGN_FLIP_ACCOUNTS = (4001, 4002, 4003, 4004, 4005, 4006, 7040)

# Capital buckets and the placeholder account that marks non-cash capex.
CAPEX_BUCKETS = ("Office & Terminals", "HW Builds - CAPEX", "Other Capex")
NON_CASH_CHILD = "1670 - placeholder"

# Disposal reclassification: memo fragment, account prefix and the values set.
DISPOSAL_MEMO = "Asset Write"
DISPOSAL_ACCOUNT_PREFIX = "16"
DISPOSAL_BUCKET = "Disposals (Non-Cash)"

# Bucket holding operating metrics rather than money in the unified table.
MILES_BUCKET = "Miles"
OPS_METRICS_CATEGORY = "Loads And Miles"

# Default scenario renames applied when the forecast master is restated.
DEFAULT_RENAMES = {"Budget 24v1_rev2": "Budget 24v1"}


def bucket1(
    account_is_cip: Column,
    division: Column,
    mgmt_bucket: Column,
    fs: Column,
    protected: Iterable[str] = PROTECTED_BUCKETS,
) -> Column:
    """Management bucket of a line from its account, division and account seed.

    ``account_is_cip`` is a boolean Column saying whether the line books to the
    construction-in-progress account; the ledger compares an integer account
    and the planning import a four-character label, so the caller decides.
    A NULL division or fs makes the override conditions fail, leaving the
    account's own ``mgmt_bucket``.
    """
    protected = list(protected)
    guarded = ~mgmt_bucket.isin(protected) & (fs != F.lit("Capex"))
    return (
        F.when(account_is_cip & division.isin(*OFFICE_DIVISIONS), F.lit("Office & Terminals"))
        .when(account_is_cip & ~division.isin(*OFFICE_DIVISIONS), F.lit("Other Capex"))
        .when((division == F.lit("Workplace")) & guarded, F.lit("Workplace"))
        .when(division.isin(*OPERATIONS_DIVISIONS) & guarded, F.lit("Operations"))
        .otherwise(mgmt_bucket)
    )


def sub_category(
    bucket: Column, project_group: Column, standard_location: Column, account_sub_category: Column
) -> Column:
    """Sub-category override: project group for project buckets, location for sites."""
    in_projects = bucket.isin(*PROJECT_BUCKETS)
    return (
        F.when(in_projects & (F.length(project_group) >= 1), project_group)
        .when(in_projects, F.lit("Other Projects"))
        .when(bucket.isin(*LOCATION_BUCKETS), standard_location)
        .otherwise(account_sub_category)
    )


def vendor(entity: Column, entity_name: Column, tran_type: Column, tranid: Column) -> Column:
    """Vendor of a ledger line: a non-empty entity, else the entity name, else
    ``"<type> - <document number>"`` (NULL when either part is NULL)."""
    return F.coalesce(
        F.nullif(entity, F.lit("")),
        entity_name,
        F.concat(tran_type, F.lit(" - "), tranid),
    )


def flip_sign(amount: Column, account_number: Column, accounts=SIGN_FLIP_ACCOUNTS) -> Column:
    """Negate actual amounts booked to revenue and contra accounts."""
    return F.when(account_number.isin(*accounts), -amount).otherwise(amount)


def category(bucket: Column, child: Column) -> Column:
    """Reporting category of a consolidated ledger line."""
    in_capex = bucket.isin(*CAPEX_BUCKETS)
    return (
        F.when(in_capex & (child == F.lit(NON_CASH_CHILD)), F.lit("Non-Cash Financials"))
        .when(bucket == F.lit("Revenue/Commercial Receipts"), F.lit("Revenue"))
        .when(bucket.isin("Personnel - Base", "Personnel - Other"), F.lit("Personnel"))
        .when(in_capex, F.lit("Capex"))
        .when(bucket == F.lit("Depreciation"), F.lit("Depreciation"))
        .when(bucket == F.lit("Headcount"), F.lit("Headcount"))
        .when(bucket.isin("Vehicle Leases", "Omit"), F.lit("Omitted accounts"))
        .when(bucket == F.lit("Allocations"), F.lit("Allocations"))
        .otherwise(F.lit("Other Opex"))
    )


def pl_location(category_col: Column) -> Column:
    """P&L line of a category."""
    return (
        F.when(category_col == F.lit("Revenue"), F.lit("1. Revenue"))
        .when(category_col.isin("Personnel", "Other Opex"), F.lit("2. OPEX"))
        .when(category_col == F.lit("Capex"), F.lit("3. CAPEX"))
        .when(category_col == F.lit("Allocations"), F.lit("4. Allocations"))
        .otherwise(F.lit("Other"))
    )


def is_disposal(memo: Column, child: Column) -> Column:
    """Asset write-off on a fixed-asset account (case-sensitive match)."""
    return memo.contains(DISPOSAL_MEMO) & child.startswith(DISPOSAL_ACCOUNT_PREFIX)


def disposal_overrides() -> dict[str, Column]:
    """Values the disposal reclassification writes over a matching row."""
    return {
        "sub_category": F.lit("Disposal"),
        "bucket1": F.lit(DISPOSAL_BUCKET),
        "ops_category": F.lit(DISPOSAL_BUCKET),
        "ops_sub_category": F.lit(DISPOSAL_BUCKET),
        "category": F.lit("Capex"),
        "p_l_location": F.lit("3. CAPEX"),
    }


def rename_scenario(scenario: Column, renames: Mapping[str, str]) -> Column:
    """Relabel scenarios; all renames read the original label (simultaneous)."""
    out = None
    for old, new in renames.items():
        out = (F.when(scenario == F.lit(old), F.lit(new)) if out is None
               else out.when(scenario == F.lit(old), F.lit(new)))
    return scenario if out is None else out.otherwise(scenario)
