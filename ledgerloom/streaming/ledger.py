"""Incremental current ledger and actuals.

Ledger line versions arrive as files in any order.  Each micro-batch merges
its versions into a latest-version table partitioned by ``line_id`` ranges
(only the touched ranges are rewritten; see ``plans.loads``).  The actuals
stream then rebuilds the actuals rows of exactly those ranges from the merged
lines and replaces those partitions of its actuals table, so a late or out-of-order version
replaces the rows of the version it supersedes.  After all input, the tables
equal the batch jobs over the whole ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import actuals as actuals_plan
from ledgerloom.plans.loads import (
    DEFAULT_LINE_RANGE,
    LINE_BUCKET,
    upsert_line_versions,
)
from ledgerloom.schemas import LEDGER_LAYOUT, LEDGER_LINES, names
from ledgerloom.sources.seeds import Seeds
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.common import checkpoint_location, run_until_caught_up

STREAM_CURRENT_LEDGER = "stream_current_ledger"
STREAM_ACTUALS_LEDGER = "stream_actuals_ledger"
STREAM_ACTUALS = "stream_actuals"


def stream_ledger_corrections(
    versions: DataFrame, store: TableStore, width: int = DEFAULT_LINE_RANGE
) -> DataFrame:
    """Upsert a stream of line versions into the current-ledger table; returns
    the table once all available input is processed."""

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_line_versions(df, store, STREAM_CURRENT_LEDGER, width)

    run_until_caught_up(versions, batch, checkpoint_location(store, STREAM_CURRENT_LEDGER))
    return store.read(STREAM_CURRENT_LEDGER).select(*names(LEDGER_LINES))


def stream_actuals(
    versions: DataFrame,
    store: TableStore,
    seeds: Seeds,
    po_headers: DataFrame,
    cutoff: dt.date = actuals_plan.DEFAULT_CUTOFF,
    po_headers_small: bool = False,
    width: int = DEFAULT_LINE_RANGE,
) -> DataFrame:
    """Maintain the actuals table from a stream of line versions; seeds and PO
    headers are static lookups.  Returns the table after all available input."""

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = upsert_line_versions(df, store, STREAM_ACTUALS_LEDGER, width)
        if not touched:
            return
        lines = store.read(STREAM_ACTUALS_LEDGER).filter(F.col(LINE_BUCKET).isin(touched))
        fresh = actuals_plan.build_actuals(
            lines, seeds, po_headers, cutoff, po_headers_small, carry=(LINE_BUCKET,), is_current=True
        )
        # The merged lines lie together by range, and so do the rows made of them.
        store.replace_partitions(STREAM_ACTUALS, fresh, LINE_BUCKET, touched)

    run_until_caught_up(versions, batch, checkpoint_location(store, STREAM_ACTUALS))
    return store.read(STREAM_ACTUALS).select(*names(LEDGER_LAYOUT))
