"""Incremental PO line report.

PO lines arrive as files; headers and seeds are static lookups.  The PO
description and prepaid tag depend on every line of a PO, so lines are stored
in ranges of PO numbers: each micro-batch adds its lines to the touched ranges
(exact copies of stored lines count once) and recomputes the report for those
ranges, which hold every line of every PO that received one. New lines mostly
belong to recent POs, so a batch touches few ranges however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import purchasing
from ledgerloom.schemas import PO_REPORT_LAYOUT, names
from ledgerloom.sources.seeds import Seeds
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.common import checkpoint_location, run_until_caught_up

STREAM_PO_LINES = "stream_po_lines"
STREAM_PO_REPORT = "stream_po_line_report"
PO_RANGE = "po_range"
DEFAULT_POS_PER_RANGE = 100_000


def _with_po_range(lines: DataFrame, width: int) -> DataFrame:
    """PO numbers without a numeric end share the range -1."""
    number = F.regexp_extract("order_header_number", r"(\d{1,18})$", 1).try_cast("bigint")
    return lines.withColumn(PO_RANGE, F.coalesce(F.floor(number / width), F.lit(-1)).cast("bigint"))


def stream_po_line_report(
    lines: DataFrame,
    store: TableStore,
    po_headers: DataFrame,
    seeds: Seeds,
    headers_small: bool = False,
    width: int = DEFAULT_POS_PER_RANGE,
) -> DataFrame:
    """Keep the PO line report current as lines stream in; returns the report
    after all available input."""

    def batch(df: DataFrame, batch_id: int) -> None:
        incoming = _with_po_range(df, width)
        touched = sorted(r[0] for r in incoming.select(PO_RANGE).distinct().collect())
        if not touched:
            return
        if store.exists(STREAM_PO_LINES):
            stored = store.read(STREAM_PO_LINES).filter(F.col(PO_RANGE).isin(touched))
            candidates = stored.unionByName(incoming.select(*stored.columns))
        else:
            candidates = incoming
        # A replayed delivery brings exact copies of lines already stored.
        merged = candidates.dropDuplicates()
        store.replace_partitions(STREAM_PO_LINES, merged, PO_RANGE, touched, (PO_RANGE,))
        report = purchasing.po_line_report(
            merged, po_headers, seeds, headers_small, carry=(PO_RANGE,)
        )
        store.replace_partitions(STREAM_PO_REPORT, report, PO_RANGE, touched, (PO_RANGE,))

    run_until_caught_up(lines, batch, checkpoint_location(store, STREAM_PO_REPORT))
    return store.read(STREAM_PO_REPORT).select(*names(PO_REPORT_LAYOUT))

