"""Proposals for planning labels that match no lookup row.

The planning import names departments, locations, projects and accounts. A misspelt
name loses its mapping when scenarios are restated. Each such label is compared with
every known name of its kind by edit distance, case and outer blanks aside, and the
nearest names are proposed.

Plan: one aggregate turns the import into its distinct labels, so the comparison grows
with the labels, not with the rows. The known names travel as blocks of bounded size;
a lookup table of tens of rows is one block, which joins each label to one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.codes import as_int, label_prefix
from ledgerloom.functions.numeric import exact_sum
from ledgerloom.sources.seeds import Seeds

DEFAULT_PROPOSALS = 3
NAMES_PER_BLOCK = 1000
# By kind: the import column, the lookup table and its column of names.
LABELS = {
    "department": ("department_name", "cost_centers", "department_child_1"),
    "location": ("location1", "locations", "original_location"),
    "project": ("project_code", "projects", "project_code_child"),
    "account": ("child", "gl_accounts", "child_gl_account"),
}


def _match_key(kind: Column, label: Column) -> Column:
    """What restating looks a label up by: accounts by their leading number."""
    return F.when(kind == "account", as_int(label_prefix(label)).cast("string")).otherwise(label)


def unmatched_labels(scenario_import: DataFrame, seeds: Seeds) -> DataFrame:
    """Distinct labels that restating finds no lookup row for, with the import's rows and
    exact amount. NULL and blank labels are left out."""
    labels = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, (c, _, _) in LABELS.items()])
    found = (
        scenario_import.select(F.explode(labels).alias("label"), "amount_net_")
        .select("label.*", "amount_net_")
        .filter(F.trim("value") != "")
        .groupBy("kind", "value")
        .agg(F.count("*").alias("rows"), exact_sum(F.col("amount_net_")).alias("amount"))
    )
    keys = known_names(seeds, {"account": "account_id"}).withColumnRenamed("name", "key")
    matches = (found["kind"] == keys["kind"]) & (_match_key(found["kind"], F.col("value")) == keys["key"])
    return found.join(keys, matches, "left_anti")


def known_names(seeds: Seeds, columns: dict[str, str] | None = None) -> DataFrame:
    """``kind`` and ``name`` of all lookup rows; ``columns`` replaces the name's column."""
    every = None
    for kind, (_, table, column) in LABELS.items():
        name = F.col((columns or {}).get(kind, column)).cast("string").alias("name")
        rows = seeds.lookup(table, F.lit(kind).alias("kind"), name).filter("name is not null")
        every = rows if every is None else every.unionByName(rows)
    return every.distinct()


def nearest_names(labels: DataFrame, known: DataFrame, k: int = DEFAULT_PROPOSALS) -> DataFrame:
    """For each row of ``labels`` (``kind``, ``value``), the ``k`` names of its kind that
    the fewest edits lead to, ties in code-point order: ``rank``, ``proposal``, ``distance``."""

    def plain(text: Column) -> Column:
        return F.lower(F.trim(text))

    numbered = known.withColumn("_n", F.row_number().over(Window.partitionBy("kind").orderBy("name")))
    blocks = numbered.groupBy("kind", F.floor((F.col("_n") - 1) / NAMES_PER_BLOCK).alias("_block")).agg(
        F.collect_list("name").alias("_names")
    )
    compared = F.transform(
        "_names", lambda name: F.struct(F.levenshtein(plain(F.col("value")), plain(name)).alias("distance"), name.alias("proposal"))
    )
    nearest = Window.partitionBy("kind", "value").orderBy("distance", "proposal")
    return (
        labels.join(blocks, "kind")
        .withColumn("_near", F.explode(F.slice(F.array_sort(compared), 1, k)))
        .select(*labels.columns, "_near.*")
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
    )


def propose_planning_lookups(scenario_import: DataFrame, seeds: Seeds, k: int = DEFAULT_PROPOSALS) -> DataFrame:
    """The ``k`` nearest known names for every planning label without a lookup row."""
    return nearest_names(unmatched_labels(scenario_import, seeds), known_names(seeds), k).select(
        "kind", "value", "rank", "proposal", "distance", "rows", "amount"
    )


# What ``propose_planning_lookups`` returns, stated a second time in DuckDB SQL over the
# source tables by comparing all pairs; the tests compare both.
PROPOSE_PLANNING_LOOKUPS_SQL = """
WITH labels AS (
    SELECT 'department' AS kind, department_name AS value, amount_net_ FROM scenario_import
    UNION ALL SELECT 'location', location1, amount_net_ FROM scenario_import
    UNION ALL SELECT 'project', project_code, amount_net_ FROM scenario_import
    UNION ALL SELECT 'account', child, amount_net_ FROM scenario_import
),
known AS (
    SELECT 'department' AS kind, department_child_1 AS proposal FROM cost_centers
    UNION SELECT 'location', original_location FROM locations
    UNION SELECT 'project', project_code_child FROM projects
    UNION SELECT 'account', child_gl_account FROM gl_accounts
),
unmatched AS (
    SELECT kind, value, count(*) AS rows, sum(amount_net_) AS amount FROM labels l
    WHERE trim(value) <> '' AND CASE WHEN kind = 'account'
        THEN NOT EXISTS (SELECT 1 FROM gl_accounts g WHERE g.account_id = TRY_CAST(left(l.value, 4) AS INTEGER))
        ELSE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = l.kind AND k.proposal = l.value) END
    GROUP BY ALL
),
pairs AS (
    SELECT u.*, proposal, levenshtein(lower(trim(value)), lower(trim(proposal))) AS distance
    FROM unmatched u JOIN known USING (kind) WHERE proposal IS NOT NULL
)
SELECT kind, value, row_number() OVER (PARTITION BY kind, value ORDER BY distance, proposal) AS rank,
    proposal, distance, rows, amount
FROM pairs QUALIFY rank <= 3"""
