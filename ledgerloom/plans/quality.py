"""Data-quality reports on the ledger and the seeds.

They surface what the close silently absorbs: re-delivered lines, postings to
another month, keys that match no lookup (and so lose their mapping), repeated
seed keys (which multiply rows in every join) and vendors spelled several ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact_sum
from ledgerloom.operators.lookups import maybe_broadcast, spread_null_keys
from ledgerloom.operators.versions import CURRENT_LINES_CTE
from ledgerloom.sources.seeds import Seeds

# Lines of this account count heads, not money.
HEADCOUNT_ACCOUNT = 9000


def duplicate_ledger_lines(ledger_lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once: rows, distinct versions, latest change.

    Exact copies collapse in the partial step of the first aggregate, before
    any shuffle; the second aggregate sees one row per distinct version."""
    versions = ledger_lines.groupBy(*ledger_lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("line_id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.max("last_modified").alias("latest_modified"),
        )
        .filter(F.col("rows") >= 2)
    )


def late_postings(current_ledger: DataFrame) -> DataFrame:
    """Current lines booked to a period other than their transaction month."""
    tran_month_end = F.last_day("tran_date")
    late = current_ledger.filter(
        F.col("accounting_period_end_date").isNotNull()
        & (F.col("accounting_period_end_date") != tran_month_end)
    )
    return late.groupBy(
        "accounting_period_end_date", tran_month_end.alias("tran_month_end")
    ).agg(F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("amount"))


def unmapped_ledger_lines(
    current_ledger: DataFrame, seeds: Seeds, po_headers: DataFrame, po_headers_small: bool = False
) -> DataFrame:
    """Current lines whose lookup keys match nothing, by kind of key and value.

    One pass: each lookup contributes its distinct key set through a left join
    (so repeated seed keys cannot multiply lines), the misses of a line become
    an array of (kind, key) pairs, and exploding it feeds one aggregate."""

    def keys(df: DataFrame, col: str, alias: str, small: bool) -> DataFrame:
        return maybe_broadcast(df.select(F.col(col).alias(alias)).distinct(), small)

    acct = keys(seeds.gl_accounts, "account_id", "_acct", seeds.small.get("gl_accounts", False))
    dept = keys(seeds.cost_centers, "department_id", "_dept",
                seeds.small.get("cost_centers", False))
    loc = keys(seeds.locations, "location_id", "_loc", seeds.small.get("locations", False))
    prj = keys(seeds.projects, "ledger_description", "_prj", seeds.small.get("projects", False))
    po = keys(po_headers, "po_id", "_po", po_headers_small)
    project = F.trim(F.col("project_code"))
    joined = (
        current_ledger.select(
            "account_number", "department_no_hierarchy_id", "location_no_hierarchy_id",
            "project_code", "po_number", "amount", F.col("line_id").alias("_row"),
        )
        .join(acct, F.col("account_number") == F.col("_acct"), "left")
        .join(dept, F.col("department_no_hierarchy_id") == F.col("_dept"), "left")
        .join(loc, F.col("location_no_hierarchy_id") == F.col("_loc"), "left")
        .join(prj, project == F.col("_prj"), "left")
        .join(po, (F.col("po_number") if po_headers_small
                   else spread_null_keys(F.col("po_number"), F.col("_row"))) == F.col("_po"),
              "left")
    )

    def miss(kind: str, key, matched: str):
        return F.when(
            key.isNotNull() & F.col(matched).isNull(),
            F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key_value")),
        )

    misses = F.array(
        miss("account", F.col("account_number"), "_acct"),
        miss("department", F.col("department_no_hierarchy_id"), "_dept"),
        miss("location", F.col("location_no_hierarchy_id"), "_loc"),
        miss("project", project, "_prj"),
        miss("po", F.col("po_number"), "_po"),
    )
    exploded = joined.select(
        F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("m"), "amount"
    )
    return exploded.groupBy(
        F.col("m.kind").alias("kind"), F.col("m.key_value").alias("key_value")
    ).agg(F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("amount"))


# Lookup keys the close joins on, per seed table.
SEED_KEYS = (
    ("gl_accounts", "account_id"),
    ("cost_centers", "department_id"),
    ("cost_centers", "department_child_1"),
    ("locations", "location_id"),
    ("locations", "original_location"),
    ("projects", "ledger_description"),
    ("projects", "project_code_child"),
    ("buildings", "building_code"),
)


def seed_key_check(seeds: Seeds) -> DataFrame:
    """Seed key values occurring in two or more rows of their table (NULL included)."""
    parts = [
        getattr(seeds, table)
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(F.lit(table).alias("seed"), F.lit(column).alias("key_column"),
                "key_value", "rows")
        for table, column in SEED_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_vendor(entity, entity_name):
    """Vendor as the accounting system names it: a non-empty entity, else the entity name."""
    return F.coalesce(F.nullif(entity, F.lit("")), entity_name)


def vendor_name_variants(current_ledger: DataFrame) -> DataFrame:
    """Vendors spelled several ways that differ only in case or outer blanks.

    The (normalized, spelling) pairs are aggregated first, so a vendor on a
    third of all lines still reaches the final aggregate as a handful of rows."""
    vendor = raw_vendor(F.col("entity"), F.col("entity_name"))
    normalized = F.lower(F.trim(vendor))
    spellings = (
        current_ledger.select(normalized.alias("normalized"), vendor.alias("spelling"))
        .filter(F.col("normalized").isNotNull() & (F.col("normalized") != F.lit("")))
        .groupBy("normalized", "spelling")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("lines"))
        .filter(F.col("spellings") >= 2)
    )


def duplicate_vendor_documents(current_ledger: DataFrame, days: int = 30) -> DataFrame:
    """Vendor documents that may have been booked twice: another document of the same
    vendor, currency and positive total lies at most ``days`` days away.

    Partners are counted from the number of documents per day, so a vendor that bills one
    amount very often never has its documents compared in pairs."""
    vendor = F.lower(F.trim(raw_vendor(F.col("entity"), F.col("entity_name"))))
    documents = (
        current_ledger.filter(~F.col("account_number").eqNullSafe(F.lit(HEADCOUNT_ACCOUNT)))
        .select(vendor.alias("vendor"), "currency", F.col("tranid").alias("document_number"), "tran_date", "amount")
        .dropna()
        .filter(F.col("vendor") != F.lit(""))
        .groupBy("vendor", "currency", "document_number")
        .agg(F.min("tran_date").alias("document_date"), exact_sum(F.col("amount")).alias("amount"))
        .filter(F.col("amount") > 0)
    )
    total = ["vendor", "currency", "amount"]
    nearby = (
        Window.partitionBy(*total)
        .orderBy(F.unix_date("document_date"))
        .rangeBetween(-days, days)
    )
    partners = (
        documents.groupBy(*total, "document_date")
        .agg(F.count(F.lit(1)).alias("_documents"))
        .withColumn("partners", F.sum("_documents").over(nearby) - 1)
        .filter(F.col("partners") > 0)
    )
    return documents.join(partners, [*total, "document_date"]).select(
        "vendor", "currency", "document_number", "document_date", "amount", "partners"
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views named after the source tables, with the jobs' default parameters.  The
# tests run it on the same Parquet files and compare; it is written in another
# shape than the DataFrame plan (subqueries, self-joins) so a shared mistake is unlikely.

DUPLICATE_VENDOR_DOCUMENTS_SQL = f"""
WITH {CURRENT_LINES_CTE},
documents AS (
    SELECT lower(trim(COALESCE(NULLIF(entity, ''), entity_name), ' ')) AS vendor, currency,
        tranid AS document_number, min(tran_date) AS document_date,
        CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
    FROM current_lines
    WHERE account_number IS DISTINCT FROM 9000 AND tranid IS NOT NULL AND currency IS NOT NULL
      AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT a.vendor, a.currency, a.document_number, a.document_date, a.amount, count(*) AS partners
FROM documents a JOIN documents b
  ON a.vendor = b.vendor AND a.currency = b.currency AND a.amount = b.amount
 AND a.document_number <> b.document_number
 AND abs(date_diff('day', a.document_date, b.document_date)) <= 30
WHERE a.amount > 0 AND a.vendor <> ''
GROUP BY ALL"""


DUPLICATE_LEDGER_LINES_SQL = """
SELECT line_id, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_lines d WHERE d.line_id = l.line_id))
        AS versions,
    max(last_modified) AS latest_modified
FROM ledger_lines l GROUP BY line_id HAVING count(*) >= 2"""


LATE_POSTINGS_SQL = "WITH" + CURRENT_LINES_CTE + """
SELECT accounting_period_end_date, last_day(tran_date) AS tran_month_end, count(*) AS lines,
    CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
FROM current_lines
WHERE accounting_period_end_date IS NOT NULL AND accounting_period_end_date <> last_day(tran_date)
GROUP BY ALL"""


UNMAPPED_LEDGER_LINES_SQL = "WITH" + CURRENT_LINES_CTE + """,
misses AS (
    SELECT 'account' AS kind, CAST(account_number AS VARCHAR) AS key_value, amount
    FROM current_lines f WHERE account_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM gl_accounts g WHERE g.account_id = f.account_number)
    UNION ALL
    SELECT 'department', CAST(department_no_hierarchy_id AS VARCHAR), amount
    FROM current_lines f WHERE department_no_hierarchy_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cost_centers c
                      WHERE c.department_id = f.department_no_hierarchy_id)
    UNION ALL
    SELECT 'location', CAST(location_no_hierarchy_id AS VARCHAR), amount
    FROM current_lines f WHERE location_no_hierarchy_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = f.location_no_hierarchy_id)
    UNION ALL
    SELECT 'project', trim(project_code), amount
    FROM current_lines f WHERE project_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.ledger_description = trim(f.project_code))
    UNION ALL
    SELECT 'po', po_number, amount
    FROM current_lines f WHERE po_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM po_headers h WHERE h.po_id = f.po_number)
)
SELECT kind, key_value, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38, 4)) AS amount
FROM misses GROUP BY ALL"""


SEED_KEY_CHECK_SQL = """
SELECT 'gl_accounts' AS seed, 'account_id' AS key_column, CAST(account_id AS VARCHAR) AS key_value,
    count(*) AS rows FROM gl_accounts GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'cost_centers', 'department_id', CAST(department_id AS VARCHAR), count(*)
    FROM cost_centers GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'cost_centers', 'department_child_1', department_child_1, count(*)
    FROM cost_centers GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'locations', 'location_id', CAST(location_id AS VARCHAR), count(*)
    FROM locations GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'locations', 'original_location', original_location, count(*)
    FROM locations GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'projects', 'ledger_description', ledger_description, count(*)
    FROM projects GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'projects', 'project_code_child', project_code_child, count(*)
    FROM projects GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT 'buildings', 'building_code', building_code, count(*)
    FROM buildings GROUP BY ALL HAVING count(*) >= 2"""


VENDOR_NAME_VARIANTS_SQL = "WITH" + CURRENT_LINES_CTE + """,
v AS (
    SELECT COALESCE(NULLIF(entity, ''), entity_name) AS spelling,
        lower(trim(COALESCE(NULLIF(entity, ''), entity_name))) AS normalized
    FROM current_lines
)
SELECT normalized, count(DISTINCT spelling) AS spellings, count(*) AS lines
FROM v WHERE normalized IS NOT NULL AND normalized <> ''
GROUP BY normalized HAVING count(DISTINCT spelling) >= 2"""
