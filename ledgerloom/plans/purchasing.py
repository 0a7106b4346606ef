"""Purchase-order reports.

The PO line report lists every PO line that has a header, with the header's
fields, the account segments decoded from the line's account code and looked
up in the seeds, rounded billing figures, the PO's joined description and a
prepaid tag.  Both of the last two are properties of the whole PO.

Plan: lines join their headers (broadcast when the header table is proven
small, otherwise a shuffle join) and the three seeds (broadcast).  The two
per-PO properties come from one aggregate keyed by PO: the prepaid flag is a
``bool_or`` (partial aggregation), and the description only ever needs the
first ``width // 2 + 1`` descriptions in line order, because each further one
adds at least a two-character separator to a string that is cut at ``width``.
A ``row_number() <= k`` filter lets Spark keep only k rows per PO *before* the
shuffle (window group limit), so a PO with millions of lines moves at most k
rows per map task.  The per-PO result joins back to the lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.codes import account_code_fields, is_malformed_account_code
from ledgerloom.functions.numeric import exact_sum, round_money
from ledgerloom.operators.lookups import maybe_broadcast
from ledgerloom.operators.versions import CURRENT_LINES_CTE
from ledgerloom.schemas import MONEY, MONEY_SUM, PO_REPORT_LAYOUT, names
from ledgerloom.sources.seeds import Seeds

PREPAID_ACCOUNT = "1500 - Prepaids - Automated"
PREPAID_TAG = "Prepaids"
DESCRIPTION_SEPARATOR = "; "
DESCRIPTION_WIDTH = 128
PO_LINES_VIEW = "purchase_order_lines"
PO_HEADERS_VIEW = "purchase_order_headers"


def store_po_tables(po_lines: DataFrame, po_headers: DataFrame, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """PO lines and headers as Spark tables, both dealt into ``buckets`` by PO number and
    sorted, so that reports on them join and group by PO without a shuffle.

    ``buckets`` defaults to the session's shuffle partitions. Each call writes new tables
    and points the views ``purchase_order_lines`` and ``purchase_order_headers`` to them;
    tables stored before are kept for readers that still use them."""
    spark = po_lines.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = []
    for view, rows, key in (
        (PO_LINES_VIEW, po_lines, "order_header_number"), (PO_HEADERS_VIEW, po_headers, "po_number"),
    ):
        table = f"{view}_{uuid.uuid4().hex}"
        # Gathered first, or every task would write a file to each bucket.
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
        stored.append(spark.table(view))
    return stored[0], stored[1]


def decoded_po_lines(
    po_lines: DataFrame, po_headers: DataFrame, seeds: Seeds, headers_small: bool = False
) -> DataFrame:
    """PO lines with their header (inner join) and the seed rows their account
    code names (left joins; every matching seed row kept)."""
    hdr = maybe_broadcast(
        po_headers.select(
            F.col("po_number").alias("h_po_number"),
            F.col("status").alias("h_status"),
            F.col("created_at").alias("h_created_at"),
            F.col("ship_to_user_fullname").alias("h_created_by"),
            F.col("updated_by_fullname").alias("h_updated_by"),
            F.col("supplier_display_name").alias("h_supplier"),
        ),
        headers_small,
    )
    g = seeds.lookup(
        "gl_accounts",
        F.col("account_id").alias("g_account_id"),
        F.col("child_gl_account").alias("g_child"),
        F.col("parent_id").alias("g_parent_id"),
        F.col("parent_gl_account").alias("g_parent"),
        F.col("mgmt_bucket").alias("g_mgmt_bucket"),
        F.col("fs").alias("g_fs"),
    )
    c = seeds.lookup(
        "cost_centers",
        F.col("department_id").alias("c_department_id"),
        F.col("department_child_1").alias("c_department_child_1"),
        F.col("division").alias("c_division"),
    )
    loc = seeds.lookup(
        "locations",
        F.col("location_id").alias("l_location_id"),
        F.col("simplified_location").alias("l_simplified_location"),
    )
    seg = account_code_fields(F.col("account_code"))
    lines = po_lines.select(
        "*",
        seg["department_id"].alias("seg_department_id"),
        seg["location_id"].alias("seg_location_id"),
        seg["account_id"].alias("seg_account_id"),
    )
    return (
        lines.join(hdr, F.col("order_header_number") == F.col("h_po_number"), "inner")
        .join(g, F.col("seg_account_id") == F.col("g_account_id"), "left")
        .join(c, F.col("seg_department_id") == F.col("c_department_id"), "left")
        .join(loc, F.col("seg_location_id") == F.col("l_location_id"), "left")
    )


def po_properties(
    decoded: DataFrame,
    width: int = DESCRIPTION_WIDTH,
    separator: str = DESCRIPTION_SEPARATOR,
) -> DataFrame:
    """Per PO: the joined description (cut to ``width``) and the prepaid flag."""
    keep = width // max(len(separator), 1) + 1
    description = F.col("description")
    # A line gives an entry for its description and one for being prepaid. Both kinds are
    # limited per PO, so one pass over the lines yields both properties.
    entries = F.array_compact(F.array(
        F.when(description.isNotNull(), F.struct(F.lit(False).alias("prepaid"), description)),
        F.when(F.col("g_child") == F.lit(PREPAID_ACCOUNT), F.struct(F.lit(True).alias("prepaid"), description)),
    ))
    order = Window.partitionBy("h_po_number", "prepaid").orderBy(
        F.col("line_num").asc_nulls_last(), description.asc_nulls_last()
    )
    parts = F.array_sort(F.collect_list(F.when(~F.col("prepaid"), F.struct("_pos", description))))
    return (
        decoded.select("h_po_number", "line_num", F.inline(entries))
        .withColumn("_pos", F.row_number().over(order))
        .filter(F.col("_pos") <= keep)
        .groupBy(F.col("h_po_number").alias("f_po_number"))
        .agg(F.bool_or("prepaid").alias("is_prepaid"), parts.alias("_parts"))
        .select(
            "f_po_number",
            "is_prepaid",
            F.when(
                F.size("_parts") > 0,
                F.left(
                    F.array_join(F.transform("_parts", lambda p: p["description"]), separator),
                    F.lit(width),
                ),
            ).alias("po_description"),
        )
    )


def po_line_report(
    po_lines: DataFrame,
    po_headers: DataFrame,
    seeds: Seeds,
    headers_small: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The 29-column PO line report (see module doc); ``carry`` names line
    columns passed through after the 29."""
    decoded = decoded_po_lines(po_lines, po_headers, seeds, headers_small)
    props = po_properties(decoded)
    joined = decoded.join(props, F.col("h_po_number") == F.col("f_po_number"), "left")
    billed = F.when(
        F.col("quantity").isNotNull(),
        round_money(round_money(F.col("invoiced")) * round_money(F.col("price"))),
    ).otherwise(F.col("invoiced"))
    money = MONEY
    cols = {
        "po_number": F.col("h_po_number"),
        "po_status": F.col("h_status"),
        "created_at": F.col("h_created_at"),
        "created_by": F.col("h_created_by"),
        "updated_by": F.col("h_updated_by"),
        "supplier_display_name": F.col("h_supplier"),
        "po_description": F.col("po_description"),
        "line_num": F.col("line_num"),
        "line_status": F.col("status"),
        "description": F.col("description"),
        "currency_code": F.col("currency_code"),
        "account_id": F.col("g_account_id"),
        "child_gl_account": F.col("g_child"),
        "parent_id": F.col("g_parent_id"),
        "parent_gl_account": F.col("g_parent"),
        "mgmt_bucket": F.col("g_mgmt_bucket"),
        "fs": F.col("g_fs"),
        "department_child_1": F.col("c_department_child_1"),
        "division": F.col("c_division"),
        "simplified_location": F.col("l_simplified_location"),
        "total_usd": round_money(F.col("accounting_total")).cast(money),
        "price": F.col("price"),
        "quantity": F.col("quantity"),
        "total_lcl": round_money(F.col("total")).cast(money),
        "received": F.col("received"),
        "invoiced": F.col("invoiced"),
        "total_billed": billed.cast(money),
        "remaining": (round_money(F.col("total")) - billed).cast(money),
        "prepaid_tag": F.when(F.col("is_prepaid"), F.lit(PREPAID_TAG)),
    }
    assert list(cols) == names(PO_REPORT_LAYOUT)
    return joined.select(*[c.alias(n) for n, c in cols.items()], *carry)


def prepaid_pos(report: DataFrame) -> DataFrame:
    """POs tagged prepaid, with line counts and exact totals."""
    return (
        report.filter(F.col("prepaid_tag") == F.lit(PREPAID_TAG))
        .groupBy("po_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(F.col("child_gl_account") == F.lit(PREPAID_ACCOUNT),
                                  F.lit(False))).alias("prepaid_lines"),
            exact_sum(F.col("total_lcl")).alias("total_lcl"),
            exact_sum(F.col("remaining")).alias("remaining"),
        )
    )


def po_remaining_by_supplier(report: DataFrame) -> DataFrame:
    """PO value, billed amount and remaining balance per supplier and currency."""
    return report.groupBy("supplier_display_name", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("po_number").alias("pos"),
        exact_sum(F.col("total_lcl")).alias("total_lcl"),
        exact_sum(F.col("total_billed")).alias("total_billed"),
        exact_sum(F.col("remaining")).alias("remaining"),
    )


def po_receipt_accruals(report: DataFrame) -> DataFrame:
    """What has been received but not yet billed, per account, department and currency.

    Each line is valued alone, so one billed ahead of its receipt (``billed_ahead``) never
    lowers the accrual of another."""
    received = F.when(
        F.col("quantity").isNotNull(),
        round_money(round_money(F.col("received")) * round_money(F.col("price"))),
    ).otherwise(F.col("received"))
    zero = F.lit(0).cast(MONEY_SUM)
    lines = report.withColumn("received_value", F.coalesce(received.cast(MONEY_SUM), zero)).withColumn(
        "billed", F.coalesce(F.col("total_billed").cast(MONEY_SUM), zero)
    )
    open_value = F.col("received_value") - F.col("billed")
    return lines.groupBy("account_id", "department_child_1", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("received_value")).alias("received_value"),
        exact_sum(F.col("billed")).alias("billed"),
        exact_sum(F.greatest(open_value, zero)).alias("accrual"),
        exact_sum(F.greatest(-open_value, zero)).alias("billed_ahead"),
    )


def po_line_exceptions(
    po_lines: DataFrame, po_headers: DataFrame, seeds: Seeds, headers_small: bool = False
) -> DataFrame:
    """PO lines the report drops or cannot decode, with one boolean per reason.

    Each existence test is a left-semi style lookup expressed as a left join
    to the distinct key set, so repeated seed keys cannot multiply lines."""
    seg = account_code_fields(F.col("account_code"))
    hdr_keys = maybe_broadcast(
        po_headers.select(F.col("po_number").alias("_hdr")).distinct(), headers_small
    )
    acct = maybe_broadcast(
        seeds.gl_accounts.select(F.col("account_id").alias("_acct")).distinct(),
        seeds.small.get("gl_accounts", False),
    )
    dept = maybe_broadcast(
        seeds.cost_centers.select(F.col("department_id").alias("_dept")).distinct(),
        seeds.small.get("cost_centers", False),
    )
    loc = maybe_broadcast(
        seeds.locations.select(F.col("location_id").alias("_loc")).distinct(),
        seeds.small.get("locations", False),
    )
    checked = (
        po_lines.select(
            "po_line_id", "order_header_number", "account_code",
            is_malformed_account_code(F.col("account_code")).alias("malformed"),
            seg["department_id"].alias("_d"), seg["location_id"].alias("_l"),
            seg["account_id"].alias("_a"),
        )
        .join(hdr_keys, F.col("order_header_number") == F.col("_hdr"), "left")
        .join(acct, F.col("_a") == F.col("_acct"), "left")
        .join(dept, F.col("_d") == F.col("_dept"), "left")
        .join(loc, F.col("_l") == F.col("_loc"), "left")
    )
    well = ~F.col("malformed")
    out = checked.select(
        "po_line_id",
        "order_header_number",
        "account_code",
        F.col("_hdr").isNull().alias("orphan"),
        F.col("malformed"),
        (well & F.col("_acct").isNull()).alias("unknown_account"),
        (well & F.col("_dept").isNull()).alias("unknown_department"),
        (well & F.col("_loc").isNull()).alias("unknown_location"),
    )
    return out.filter(
        F.col("orphan") | F.col("malformed") | F.col("unknown_account")
        | F.col("unknown_department") | F.col("unknown_location")
    )


def po_ledger_reconciliation(
    po_headers: DataFrame, po_lines: DataFrame, current_ledger: DataFrame
) -> DataFrame:
    """Per PO header row: its lines' total next to the current ledger amounts
    posted against its id (exact text match).  Both sides are aggregated to
    one row per PO before joining, so no PO's lines meet its ledger lines."""
    line_totals = po_lines.groupBy(F.col("order_header_number").alias("_pn")).agg(
        F.count(F.lit(1)).alias("po_lines"), exact_sum(F.col("total")).alias("po_total")
    )
    ledger_totals = (
        current_ledger.filter(F.col("po_number").isNotNull())
        .groupBy(F.col("po_number").alias("_pid"))
        .agg(F.count(F.lit(1)).alias("ledger_lines"),
             exact_sum(F.col("amount")).alias("ledger_amount"))
    )
    return (
        po_headers.select("po_id", "po_number")
        .join(line_totals, F.col("po_number") == F.col("_pn"), "left")
        .join(ledger_totals, F.col("po_id") == F.col("_pid"), "left")
        .select(
            "po_id",
            "po_number",
            F.coalesce(F.col("po_lines"), F.lit(0)).cast("bigint").alias("po_lines"),
            "po_total",
            F.coalesce(F.col("ledger_lines"), F.lit(0)).cast("bigint").alias("ledger_lines"),
            "ledger_amount",
        )
    )


# Upper bounds (days, inclusive) of the PO age bands; older POs fall in the last band.
AGE_BANDS = ((30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365"))
OLDEST_BAND = "over 365"


def open_po_aging(report: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Remaining PO balance per supplier, currency and age band of the PO.

    A PO's age is the number of days from its creation to ``as_of``, by default
    the newest PO creation date in the report (one scalar from a one-row
    aggregate, so the result depends only on the data).  Only lines with a
    non-zero remaining balance count."""
    if as_of is None:
        as_of = report.agg(F.max(F.to_date("created_at"))).first()[0]
    age = F.datediff(F.lit(as_of), F.to_date("created_at"))
    band = F.when(age <= AGE_BANDS[0][0], F.lit(AGE_BANDS[0][1]))
    for limit, label in AGE_BANDS[1:]:
        band = band.when(age <= limit, F.lit(label))
    band = band.otherwise(F.lit(OLDEST_BAND))
    open_lines = report.filter(F.col("remaining").isNotNull() & (F.col("remaining") != 0))
    return open_lines.groupBy(
        "supplier_display_name", "currency_code", band.alias("age_band")
    ).agg(
        F.count_distinct("po_number").alias("pos"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("remaining")).alias("remaining"),
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views named after the source tables, with the jobs' default parameters.  The
# tests run it on the same Parquet files and compare; it is written in another
# shape than the DataFrame plan (subqueries, self-joins) so a shared mistake is unlikely.

_PO_DECODED = """
decoded AS (
    SELECT po.po_number, po.status AS po_status, po.created_at,
        po.ship_to_user_fullname AS created_by, po.updated_by_fullname AS updated_by,
        po.supplier_display_name, pl.line_num, pl.status AS line_status, pl.description,
        pl.currency_code, g.account_id, g.child_gl_account, g.parent_id, g.parent_gl_account,
        g.mgmt_bucket, g.fs, c.department_child_1, c.division, l.simplified_location,
        CAST(round(pl.accounting_total, 2) AS DECIMAL(19, 4)) AS total_usd, pl.price,
        pl.quantity, CAST(round(pl.total, 2) AS DECIMAL(19, 4)) AS total_lcl, pl.received,
        pl.invoiced,
        CASE WHEN pl.quantity IS NOT NULL
             THEN CAST(round(round(pl.invoiced, 2) * round(pl.price, 2), 2) AS DECIMAL(19, 4))
             ELSE CAST(pl.invoiced AS DECIMAL(19, 4)) END AS total_billed
    FROM po_lines pl
    JOIN po_headers po ON pl.order_header_number = po.po_number
    LEFT JOIN gl_accounts g ON TRY_CAST(split_part(pl.account_code, '-', 4) AS INTEGER) = g.account_id
    LEFT JOIN cost_centers c
        ON TRY_CAST(split_part(pl.account_code, '-', 2) AS INTEGER) = c.department_id
    LEFT JOIN locations l
        ON TRY_CAST(split_part(pl.account_code, '-', 3) AS INTEGER) = l.location_id
),
per_po AS (
    SELECT po_number,
        left(string_agg(description, '; ' ORDER BY line_num NULLS LAST, description), 128)
            AS po_description,
        bool_or(COALESCE(child_gl_account = '1500 - Prepaids - Automated', false)) AS prepaid
    FROM decoded GROUP BY po_number
),
report AS (
    SELECT d.po_number, d.po_status, d.created_at, d.created_by, d.updated_by,
        d.supplier_display_name, p.po_description, d.line_num, d.line_status, d.description,
        d.currency_code, d.account_id, d.child_gl_account, d.parent_id, d.parent_gl_account,
        d.mgmt_bucket, d.fs, d.department_child_1, d.division, d.simplified_location,
        d.total_usd, d.price, d.quantity, d.total_lcl, d.received, d.invoiced, d.total_billed,
        CAST(d.total_lcl - d.total_billed AS DECIMAL(19, 4)) AS remaining,
        CASE WHEN p.prepaid THEN 'Prepaids' END AS prepaid_tag
    FROM decoded d JOIN per_po p ON d.po_number = p.po_number
)"""


PO_LINE_REPORT_SQL = "WITH" + _PO_DECODED + "\nSELECT * FROM report"


PREPAID_POS_SQL = "WITH" + _PO_DECODED + """
SELECT po_number, count(*) AS lines,
    count(*) FILTER (WHERE child_gl_account = '1500 - Prepaids - Automated') AS prepaid_lines,
    CAST(sum(total_lcl) AS DECIMAL(38, 4)) AS total_lcl,
    CAST(sum(remaining) AS DECIMAL(38, 4)) AS remaining
FROM report WHERE prepaid_tag = 'Prepaids' GROUP BY ALL"""


PO_REMAINING_BY_SUPPLIER_SQL = "WITH" + _PO_DECODED + """
SELECT supplier_display_name, currency_code, count(*) AS lines, count(DISTINCT po_number) AS pos,
    CAST(sum(total_lcl) AS DECIMAL(38, 4)) AS total_lcl,
    CAST(sum(total_billed) AS DECIMAL(38, 4)) AS total_billed,
    CAST(sum(remaining) AS DECIMAL(38, 4)) AS remaining
FROM report GROUP BY ALL"""


PO_LINE_EXCEPTIONS_SQL = """
WITH flags AS (
    SELECT po_line_id, order_header_number, account_code,
        NOT EXISTS (SELECT 1 FROM po_headers h WHERE h.po_number = pl.order_header_number)
            AS orphan,
        COALESCE(NOT (account_code IS NOT NULL
             AND len(string_split(account_code, '-')) = 4
             AND TRY_CAST(split_part(account_code, '-', 2) AS INTEGER) IS NOT NULL
             AND TRY_CAST(split_part(account_code, '-', 3) AS INTEGER) IS NOT NULL
             AND TRY_CAST(split_part(account_code, '-', 4) AS INTEGER) IS NOT NULL), true)
            AS malformed,
        TRY_CAST(split_part(account_code, '-', 2) AS INTEGER) AS d,
        TRY_CAST(split_part(account_code, '-', 3) AS INTEGER) AS l,
        TRY_CAST(split_part(account_code, '-', 4) AS INTEGER) AS a
    FROM po_lines pl
)
SELECT po_line_id, order_header_number, account_code, orphan, malformed,
    NOT malformed AND a NOT IN (SELECT account_id FROM gl_accounts WHERE account_id IS NOT NULL)
        AS unknown_account,
    NOT malformed AND d NOT IN (SELECT department_id FROM cost_centers
                                WHERE department_id IS NOT NULL) AS unknown_department,
    NOT malformed AND l NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
        AS unknown_location
FROM flags
WHERE orphan OR malformed
   OR (NOT malformed AND a NOT IN (SELECT account_id FROM gl_accounts WHERE account_id IS NOT NULL))
   OR (NOT malformed AND d NOT IN (SELECT department_id FROM cost_centers
                                   WHERE department_id IS NOT NULL))
   OR (NOT malformed AND l NOT IN (SELECT location_id FROM locations
                                   WHERE location_id IS NOT NULL))"""


PO_LEDGER_RECONCILIATION_SQL = "WITH" + CURRENT_LINES_CTE + """
SELECT h.po_id, h.po_number,
    (SELECT count(*) FROM po_lines pl WHERE pl.order_header_number = h.po_number) AS po_lines,
    (SELECT CAST(sum(total) AS DECIMAL(38, 4)) FROM po_lines pl
      WHERE pl.order_header_number = h.po_number) AS po_total,
    (SELECT count(*) FROM current_lines f WHERE f.po_number = h.po_id) AS ledger_lines,
    (SELECT CAST(sum(amount) AS DECIMAL(38, 4)) FROM current_lines f
      WHERE f.po_number = h.po_id) AS ledger_amount
FROM po_headers h"""


OPEN_PO_AGING_SQL = "WITH" + _PO_DECODED + """,
aged AS (
    SELECT r.*, date_diff('day', CAST(r.created_at AS DATE),
                          (SELECT max(CAST(created_at AS DATE)) FROM report)) AS age
    FROM report r
)
SELECT supplier_display_name, currency_code,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
         WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS age_band,
    count(DISTINCT po_number) AS pos, count(*) AS lines,
    CAST(sum(remaining) AS DECIMAL(38, 4)) AS remaining
FROM aged WHERE remaining IS NOT NULL AND remaining <> 0
GROUP BY ALL"""
