"""Incremental daily trailing-activity median.

Events stream in any order.  A streaming aggregate keeps each (user, day)
activity count in Spark's checkpointed state store and emits the counts that
changed in each micro-batch (update mode).  The batch function writes those
counts over the daily table (keyed by user and day, so a replay writes the
same values) and recomputes the median of every affected date: each changed
day and the 30 days after it, from the daily counts of the 30 days before
each of them.  No watermark is set, because an event of any age must still
revise its dates; the state holds one counter per (user, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import activity
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.common import checkpoint_location, run_until_caught_up

STREAM_DAILY_ACTIVITY = "stream_daily_activity"
STREAM_ACTIVITY_MEDIAN = "stream_activity_median"


def _days_around(days: list[dt.date], before: int, after: int) -> list[dt.date]:
    out: set[dt.date] = set()
    for d in days:
        for k in range(-before, after + 1):
            out.add(d + dt.timedelta(days=k))
    return sorted(out)


def stream_activity_median(
    posts: DataFrame, store: TableStore, days: int = activity.TRAILING_DAYS
) -> DataFrame:
    """Keep the daily trailing median current as activity rows stream in."""
    daily_counts = (
        posts.filter(F.col("date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.count("activity").alias("posts"))
    )

    def batch(changed: DataFrame, batch_id: int) -> None:
        # The set of changed days is bounded by the calendar, not by the data.
        touched = sorted(r[0] for r in changed.select("date").distinct().collect())
        if not touched:
            return
        if store.exists(STREAM_DAILY_ACTIVITY):
            stored = store.read(STREAM_DAILY_ACTIVITY).filter(F.col("date").isin(touched))
            kept = stored.join(changed.select("user_id", "date"), ["user_id", "date"], "left_anti")
            merged = kept.unionByName(changed.select(*stored.columns))
            store.replace_partitions(STREAM_DAILY_ACTIVITY, merged, "date", touched)
        else:
            store.write(STREAM_DAILY_ACTIVITY, changed.select("user_id", "posts", "date"),
                        partition_by=("date",))
        affected = _days_around(touched, 0, days)
        needed = _days_around(touched, days, days)
        daily = store.read(STREAM_DAILY_ACTIVITY).filter(F.col("date").isin(needed))
        medians = (
            activity.trailing_totals_from_daily(daily, days)
            .filter(F.col("date").isin(affected))
            .groupBy("date")
            .agg(F.median("total").alias("median_posts"))
            .select(F.round("median_posts", 2).alias("median_posts"), "date")
        )
        present = [r[0] for r in medians.select("date").distinct().collect()]
        if present:
            store.replace_partitions(STREAM_ACTIVITY_MEDIAN, medians, "date", present, ("date",))

    run_until_caught_up(
        daily_counts, batch, checkpoint_location(store, STREAM_ACTIVITY_MEDIAN), "update"
    )
    return store.read(STREAM_ACTIVITY_MEDIAN).select("date", "median_posts")
