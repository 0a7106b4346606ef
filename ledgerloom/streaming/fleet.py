"""Incremental monthly fleet mileage.

Mileage records arrive as files, late months included.  Each micro-batch
stores its records under (month, batch id) partitions, which a replay of the
batch overwrites with the same rows, and recomputes the monthly totals of the
months it touched from all stored records of those months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import fleet
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.common import checkpoint_location, run_until_caught_up

STREAM_MILEAGE = "stream_fleet_mileage"
STREAM_MILES_BY_MONTH = "stream_miles_by_month"
MILES_COLUMNS = ["period", "records", "vehicles", "logged_miles", "unlogged_miles", "miles"]


def _in_periods(periods: list) -> F.Column:
    known = [p for p in periods if p is not None]
    test = F.col("period").isin(known) if known else F.lit(False)
    if None in periods:
        test = test | F.col("period").isNull()
    return test


def stream_mileage_by_month(
    records: DataFrame, store: TableStore
) -> DataFrame:
    """Keep monthly mileage totals current as records stream in."""

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("period", F.last_day("start_date")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        periods = [r[0] for r in rows.select("period").distinct().collect()]
        if not periods:
            return
        # A replayed batch supplies its own batch id again, replacing its rows.
        store.replace_partitions(STREAM_MILEAGE, rows, "batch_id", [batch_id],
                                 ("period", "batch_id"))
        stored = store.read(STREAM_MILEAGE).filter(_in_periods(periods))
        monthly = fleet.miles_by_month(stored.drop("period", "batch_id"))
        store.replace_partitions(STREAM_MILES_BY_MONTH, monthly, "period", periods, ("period",))

    run_until_caught_up(records, batch, checkpoint_location(store, STREAM_MILES_BY_MONTH))
    return store.read(STREAM_MILES_BY_MONTH).select(*MILES_COLUMNS)
