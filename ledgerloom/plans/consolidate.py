"""Consolidation: actuals, the forecast master and the operating-metrics archive
stacked into the 44-column unified reporting table, and its pre-aggregated
dashboard summary.

Ledger rows (actuals and forecasts) whose bucket is ``Omit`` or NULL are left
out; the rest are expressed in thousands and classified into a category and a
P&L line.  Archive rows are kept whole and unscaled as ``Loads And Miles``.
Asset write-offs on fixed-asset accounts are finally reclassified as non-cash
disposals, on all three sources.

Plan: a union of three narrow projections with no shuffle; the summary is one
hash aggregate whose partial step runs before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.functions.numeric import scaled_sum, to_thousands
from ledgerloom.operators.repeats import split_repeated
from ledgerloom.plans.forecasts import relabel_live
from ledgerloom.schemas import SCALED_SUM, SUMMARY_KEYS, UNIFIED_LAYOUT, names

UNIFIED_COLUMNS = names(UNIFIED_LAYOUT)
SHARED_COLUMNS = UNIFIED_COLUMNS[:-2]


def ledger_to_unified(ledger: DataFrame) -> DataFrame:
    """Actuals or forecast rows in the unified layout (bucket ``Omit``/NULL dropped)."""
    kept = ledger.filter(F.col("bucket1") != F.lit("Omit"))
    cols = [to_thousands(F.col(c)).alias(c) if c == "amount" else F.col(c)
            for c in SHARED_COLUMNS]
    cat = rules.category(F.col("bucket1"), F.col("child"))
    return kept.select(*cols, cat.alias("category")).withColumn(
        "p_l_location", rules.pl_location(F.col("category"))
    )


def archive_to_unified(ops_archive: DataFrame) -> DataFrame:
    """Operating-metrics archive rows in the unified layout, unscaled."""
    cols = [F.col(c).cast("double").alias(c) if c == "amount" else F.col(c)
            for c in SHARED_COLUMNS]
    return ops_archive.select(
        *cols,
        F.lit(rules.OPS_METRICS_CATEGORY).alias("category"),
        F.lit(rules.OPS_METRICS_CATEGORY).alias("p_l_location"),
    )


def reclass_disposals(unified: DataFrame) -> DataFrame:
    """Overwrite the classification of asset write-offs, all columns at once."""
    hit = F.coalesce(rules.is_disposal(F.col("memo"), F.col("child")), F.lit(False))
    overrides = rules.disposal_overrides()
    return unified.select(
        *[F.when(hit, overrides[c]).otherwise(F.col(c)).alias(c) if c in overrides else F.col(c)
          for c in UNIFIED_COLUMNS]
    )


def consolidate_financials(
    actuals: DataFrame, forecasts: DataFrame, ops_archive: DataFrame
) -> DataFrame:
    """The 44-column unified table (see module doc)."""
    stacked = (
        ledger_to_unified(actuals)
        .unionByName(ledger_to_unified(forecasts))
        .unionByName(archive_to_unified(ops_archive))
    )
    return reclass_disposals(stacked)


def closed_actuals_to_unified(
    actuals: DataFrame, year: int, through_month: int, label: str
) -> DataFrame:
    """Actuals in the unified layout: each row and, when its period is a closed month, the
    copy that the actualization appends under ``label``."""
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1) if through_month >= 12 else dt.date(year, through_month + 1, 1)
    period = F.col("accounting_period_end_date")
    closed = (period >= F.lit(start)) & (period < F.lit(end))
    fanned = actuals.withColumn(
        "scenario",
        F.explode(
            F.when(closed, F.array(F.col("scenario"), F.lit(label)))
            .otherwise(F.array(F.col("scenario")))
        ),
    )
    return reclass_disposals(ledger_to_unified(fanned))


def plans_and_archive_to_unified(restated: DataFrame, ops_archive: DataFrame, label: str) -> DataFrame:
    """The restated master, its ``Live`` rows under ``label``, and the archive."""
    return reclass_disposals(
        ledger_to_unified(relabel_live(restated, label)).unionByName(archive_to_unified(ops_archive))
    )


def consolidate_close(
    actuals: DataFrame,
    restated: DataFrame,
    ops_archive: DataFrame,
    year: int,
    through_month: int,
    label: str,
) -> DataFrame:
    """``consolidate_financials(actuals, actualize_forecast(restated, actuals, ...),
    ops_archive)`` computed with a single pass over actuals, so the ledger is deduplicated
    and enriched once instead of once per use."""
    return closed_actuals_to_unified(actuals, year, through_month, label).unionByName(
        plans_and_archive_to_unified(restated, ops_archive, label)
    )


def summarize_financials(unified: DataFrame, is_stored: bool = False) -> DataFrame:
    """Sum of unified amounts by the fifteen dashboard dimensions (NULL is a key).

    ``is_stored`` says that ``unified`` is a stored table, cheap to read again: then rows
    alone with their dimensions, often the most, are not shuffled."""
    if is_stored:
        once, others = split_repeated(unified, *SUMMARY_KEYS)
        alone = once.select(*SUMMARY_KEYS, F.col("amount").cast(SCALED_SUM).cast("double").alias("amount"))
        return alone.unionByName(summarize_financials(others))
    return unified.groupBy(*SUMMARY_KEYS).agg(scaled_sum(F.col("amount")).alias("amount"))


# What ``summarize_financials`` returns, stated a second time in DuckDB SQL over a
# view of the unified table; the tests compare both.
SUMMARY_ROWS_SQL = (
    f"SELECT {', '.join(SUMMARY_KEYS)}, sum(amount) AS amount FROM unified GROUP BY ALL"
)
