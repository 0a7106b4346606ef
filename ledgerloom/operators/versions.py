"""Current versions of re-delivered records.

The accounting system re-delivers a transaction line whenever it changes, and
deliveries overlap, so a line may arrive as several exact copies and several
versions.  The current ledger keeps, per ``line_id``, every distinct row whose
``last_modified`` is the line's greatest.

Plan shape: the greatest version per line is an aggregate of two columns (one row per
line id, so it grows with the ledger and is never broadcast: the join is hinted as a
shuffled hash join, each task hashing only its share of line ids).  A left-semi join on
(line, version) keeps the matching rows.  Copies of a row meet in the same task there, so
they are removed without another shuffle: whole rows are shuffled once.  A line with very
many rows only makes that join skewed, which adaptive execution splits.

Most ledger lines arrive once and are in force as they are.  Their rows stay where they were
read; only those of lines that may have arrived again go the way above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.repeats import split_repeated


def latest_versions(
    rows: DataFrame, key: str = "line_id", version: str = "last_modified"
) -> DataFrame:
    """Per ``key``, which is never NULL, the distinct rows carrying the greatest ``version``."""
    latest = (
        rows.groupBy(F.col(key).alias("_latest_key"))
        .agg(F.max(version).alias("_latest_version"))
        .hint("shuffle_hash")
    )
    newest = (F.col(key) == F.col("_latest_key")) & (F.col(version) == F.col("_latest_version"))
    return rows.join(latest, newest, "left_semi").dropDuplicates()


def current_lines(ledger_lines: DataFrame) -> DataFrame:
    """The current ledger: latest version of every line, exact repeats once."""
    known = ledger_lines.filter(F.col("line_id").isNotNull() & F.col("last_modified").isNotNull())
    once, others = split_repeated(known, "line_id")
    return once.unionByName(latest_versions(others, "line_id", "last_modified"))


# The current version of every ledger line, as a DuckDB common table expression
# that the SQL statements of the jobs build on.

CURRENT_LINES_CTE = """
current_lines AS (
    SELECT DISTINCT l.* FROM ledger_lines l
    WHERE l.last_modified = (SELECT max(m.last_modified) FROM ledger_lines m
                             WHERE m.line_id = l.line_id)
)"""
