"""Declared schemas of the source tables and column layouts of the outputs.

Sources are read with these schemas so that a delivery whose files do not
conform fails on read instead of producing silently retyped columns.  Money and
miles are ``decimal(19,4)`` in every source; outputs that the reporting layer
consumes carry ``double`` where the layout says so.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# Sums of money are widened to the largest decimal so that they stay exact.
MONEY_SUM = T.DecimalType(38, 4)
# Consolidated amounts are money divided by 1000: at most 7 decimal places.
SCALED_SUM = T.DecimalType(38, 7)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(19,4)": MONEY,
    "DECIMAL(38,4)": MONEY_SUM,
}


def _schema(spec: str) -> T.StructType:
    """A flat StructType from ``"name TYPE, name TYPE, ..."`` (no session needed)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


LEDGER_LINES = _schema(
    "line_id BIGINT, tran_date DATE, posting_period STRING, accounting_period_end_date DATE, "
    "subsidiary_no_hierarchy_id INT, subsidiary_no_hierarchy STRING, department_no_hierarchy_id INT, "
    "location_no_hierarchy_id INT, class_no_hierarchy_id INT, class_no_hierarchy STRING, "
    "account_number INT, type STRING, account_type STRING, po_number STRING, po_line_num INT, "
    "entity STRING, entity_name STRING, tranid STRING, commodity STRING, project_code STRING, "
    "memo STRING, item STRING, currency STRING, amount DECIMAL(19,4), debit_amount DECIMAL(19,4), "
    "debit_fx_amount DECIMAL(19,4), credit_amount DECIMAL(19,4), credit_fx_amount DECIMAL(19,4), "
    "last_modified TIMESTAMP_NTZ"
)

SCENARIO_IMPORT = _schema(
    "date STRING, period DATE, subsidiary_name STRING, department_name STRING, location1 STRING, "
    "state STRING, class_name STRING, child STRING, parent STRING, type STRING, fs STRING, "
    "fsli STRING, bucket2 STRING, po_number STRING, po_line_number STRING, vendor STRING, "
    "document_number STRING, commodity STRING, project_code STRING, memo STRING, "
    "amount_net_ DECIMAL(19,4), debit DECIMAL(19,4), credit DECIMAL(19,4), scenario STRING, "
    "team STRING, contact STRING, project STRING"
)

OPS_ARCHIVE = _schema(
    "tran_date DATE, posting_period STRING, accounting_period_end_date DATE, subsidiary_id INT, "
    "subsidiary STRING, department_id INT, department_child_1 STRING, department_child_2 STRING, "
    "department_child_3 STRING, department_child_4 STRING, division STRING, location_id INT, "
    "standard_location STRING, nation_state STRING, account_id STRING, child STRING, "
    "parent_id STRING, parent STRING, fs STRING, fsli STRING, bucket1 STRING, sub_category STRING, "
    "ops_category STRING, ops_sub_category STRING, workplace_category STRING, po_number STRING, "
    "po_line_number STRING, vendor STRING, document_number STRING, commodity STRING, "
    "project_code STRING, project_group STRING, project_category STRING, memo STRING, "
    "item STRING, currency STRING, amount DECIMAL(19,4), scenario STRING, team STRING, "
    "contact STRING, contact_email STRING, project STRING"
)

PO_HEADERS = _schema(
    "po_id STRING, po_number STRING, status STRING, created_at TIMESTAMP_NTZ, "
    "ship_to_user_fullname STRING, updated_by_fullname STRING, supplier_display_name STRING, "
    "created_by_fullname STRING, created_by_email STRING"
)

PO_LINES = _schema(
    "po_line_id BIGINT, order_header_number STRING, line_num INT, status STRING, "
    "description STRING, currency_code STRING, account_code STRING, "
    "accounting_total DECIMAL(19,4), price DECIMAL(19,4), quantity DECIMAL(19,4), "
    "total DECIMAL(19,4), received DECIMAL(19,4), invoiced DECIMAL(19,4)"
)

WORKERS = _schema("employeeid STRING, locationid STRING, costcenterid INT")

FLEET_MILEAGE = _schema(
    "vehicle_id STRING, start_date DATE, logged_miles DECIMAL(19,4), "
    "est_unlogged_miles DECIMAL(19,4)"
)

EVENTS = _schema(
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
    "props STRING"
)

GL_ACCOUNTS = _schema(
    "account_id INT, child_gl_account STRING, parent_id INT, parent_gl_account STRING, fs STRING, "
    "mgmt_bucket STRING, sub_category STRING, ops_category STRING, ops_sub_category STRING, "
    "workplace_category STRING"
)

COST_CENTERS = _schema(
    "department_id INT, department_child_1 STRING, department_child_2 STRING, "
    "department_child_3 STRING, department_child_4 STRING, division STRING, fsli STRING"
)

LOCATIONS = _schema(
    "location_id INT, original_location STRING, simplified_location STRING, state STRING"
)

PROJECTS = _schema(
    "ledger_description STRING, project_code_child STRING, project_group STRING, "
    "project_category STRING"
)

BUILDINGS = _schema("building_code STRING, location_id INT")

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ledger_lines": LEDGER_LINES,
    "scenario_import": SCENARIO_IMPORT,
    "ops_archive": OPS_ARCHIVE,
    "po_headers": PO_HEADERS,
    "po_lines": PO_LINES,
    "workers": WORKERS,
    "fleet_mileage": FLEET_MILEAGE,
    "events": EVENTS,
    "gl_accounts": GL_ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "locations": LOCATIONS,
    "projects": PROJECTS,
    "buildings": BUILDINGS,
}

# The 51-column ledger layout shared by actuals and the forecast master.
LEDGER_LAYOUT = _schema(
    "tran_date DATE, posting_period STRING, accounting_period_end_date DATE, subsidiary_id INT, "
    "subsidiary STRING, department_id INT, department_child_1 STRING, department_child_2 STRING, "
    "department_child_3 STRING, department_child_4 STRING, division STRING, location_id INT, "
    "standard_location STRING, nation_state STRING, class_id INT, class_name STRING, "
    "account_id STRING, child STRING, parent_id STRING, parent STRING, expense_type STRING, "
    "account_type STRING, fs STRING, fsli STRING, bucket1 STRING, bucket2 STRING, "
    "sub_category STRING, ops_category STRING, ops_sub_category STRING, "
    "workplace_category STRING, po_number STRING, po_line_number STRING, vendor STRING, "
    "document_number STRING, commodity STRING, project_code STRING, project_group STRING, "
    "project_category STRING, memo STRING, item STRING, currency STRING, amount DOUBLE, "
    "debit_amount DOUBLE, debit_fx_amount DOUBLE, credit_amount DOUBLE, "
    "credit_fx_amount DOUBLE, scenario STRING, team STRING, contact STRING, "
    "contact_email STRING, project STRING"
)

# The 44-column consolidated (unified) reporting layout.
UNIFIED_LAYOUT = _schema(
    "tran_date DATE, posting_period STRING, accounting_period_end_date DATE, subsidiary_id INT, "
    "subsidiary STRING, department_id INT, department_child_1 STRING, department_child_2 STRING, "
    "department_child_3 STRING, department_child_4 STRING, division STRING, location_id INT, "
    "standard_location STRING, nation_state STRING, account_id STRING, child STRING, "
    "parent_id STRING, parent STRING, fs STRING, fsli STRING, bucket1 STRING, "
    "sub_category STRING, ops_category STRING, ops_sub_category STRING, "
    "workplace_category STRING, po_number STRING, po_line_number STRING, vendor STRING, "
    "document_number STRING, commodity STRING, project_code STRING, project_group STRING, "
    "project_category STRING, memo STRING, item STRING, currency STRING, amount DOUBLE, "
    "scenario STRING, team STRING, contact STRING, contact_email STRING, project STRING, "
    "category STRING, p_l_location STRING"
)

# The fifteen dashboard dimensions of the pre-aggregated summary, in order.
SUMMARY_KEYS = [
    "accounting_period_end_date",
    "department_child_1",
    "division",
    "standard_location",
    "vendor",
    "child",
    "parent",
    "fs",
    "fsli",
    "bucket1",
    "sub_category",
    "category",
    "p_l_location",
    "project_group",
    "scenario",
]

SUMMARY_LAYOUT = _schema(
    ", ".join(
        f"{k} {'DATE' if k == 'accounting_period_end_date' else 'STRING'}" for k in SUMMARY_KEYS
    )
    + ", amount DOUBLE"
)

PO_REPORT_LAYOUT = _schema(
    "po_number STRING, po_status STRING, created_at TIMESTAMP_NTZ, created_by STRING, "
    "updated_by STRING, supplier_display_name STRING, po_description STRING, line_num INT, "
    "line_status STRING, description STRING, currency_code STRING, account_id INT, "
    "child_gl_account STRING, parent_id INT, parent_gl_account STRING, mgmt_bucket STRING, "
    "fs STRING, department_child_1 STRING, division STRING, simplified_location STRING, "
    "total_usd DECIMAL(19,4), price DECIMAL(19,4), quantity DECIMAL(19,4), "
    "total_lcl DECIMAL(19,4), received DECIMAL(19,4), invoiced DECIMAL(19,4), "
    "total_billed DECIMAL(19,4), remaining DECIMAL(19,4), prepaid_tag STRING"
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
