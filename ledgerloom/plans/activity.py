"""Daily median of trailing activity.

For every user and date with activity rows, the trailing total is the sum of
the user's daily activity counts over the 31 days ending on that date (date
minus 30 days through the date).  Per date, the median is taken across the
users present that day, including users whose rows that day all have a NULL
activity (count 0).  Rows without a date or user are ignored.

Plan: a partial aggregate to one row per (user, date), so a user's window
partition holds at most one row per calendar day however active the user is;
a range window over the day number (no self-join); an exact ``median`` per
date, whose buffer holds one counter per distinct total rather than one entry
per user.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.store import TableStore

TRAILING_DAYS = 30
DEFAULT_TRIM = 0.25
USER_ACTIVITY = "user_activity"
RANKED_ACTIVITY = "ranked_activity"


def posts_from_events(events: DataFrame) -> DataFrame:
    """Activity rows from the event log: calendar date of ``ts``, user, activity."""
    return events.select(
        F.to_date("ts").alias("date"),
        F.col("user_id").alias("user_id"),
        F.col("event_type").alias("activity"),
    )


def daily_posts(posts: DataFrame) -> DataFrame:
    """One row per present (user, date) with the day's non-NULL activity count."""
    return (
        posts.filter(F.col("date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.count("activity").alias("posts"))
    )


def trailing_totals(posts: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Per present (user, date): the user's activity count over [date - days, date]."""
    return trailing_totals_from_daily(daily_posts(posts), days)


def _trailing_sum(days: int) -> Column:
    window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, 0)
    )
    return F.sum("posts").over(window)


def trailing_totals_from_daily(daily: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Trailing totals from daily counts (columns user_id, date, posts)."""
    return daily.select("user_id", "date", _trailing_sum(days).alias("total"))


def export_user_activity(
    posts: DataFrame, store: TableStore, days: int = TRAILING_DAYS, files: int | None = None
) -> DataFrame:
    """Write every user's daily and trailing activity as one series ordered by user and
    date, and return it.

    The rows are dealt into ranges of users before each range is sorted and written, so
    the files follow one another and their statistics let a read of one user skip the
    rest. ``files`` fixes how many there are; by default Spark goes by size."""
    series = daily_posts(posts).select(
        "user_id", "date", "posts", _trailing_sum(days).alias("total_past_30")
    )
    keys = ("user_id", "date")
    dealt = series.repartitionByRange(*([files] if files else []), *keys)
    return store.read(USER_ACTIVITY, store.write(USER_ACTIVITY, dealt.sortWithinPartitions(*keys)))


def middle_users_by_date(
    posts: DataFrame,
    store: TableStore,
    trim: float = DEFAULT_TRIM,
    days: int = TRAILING_DAYS,
    pieces: int | None = None,
) -> DataFrame:
    """Per date, the users left once the share ``trim`` with the lowest trailing totals and
    as many with the highest are taken out, each with its rank among all users of the date.

    The totals are dealt into sorted pieces and written, so that every later step sees the
    same pieces. A user's rank is its place in the piece plus the users of the date in the
    pieces before it; a date with very many users is ranked by several tasks."""
    if not 0 <= trim < 0.5:
        raise ValueError("trim must be at least 0 and below 0.5")
    order = ("date", "total", "user_id")
    dealt = trailing_totals(posts, days).repartitionByRange(*([pieces] if pieces else []), *order)
    ranged = store.read(RANKED_ACTIVITY, store.write(RANKED_ACTIVITY, dealt.withColumn("piece", F.spark_partition_id())))
    by_date = Window.partitionBy("date")
    earlier = by_date.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("date", "piece").agg(F.count("*").alias("_n")).select(
        "date", "piece",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(by_date).alias("users"),
    )
    place = F.row_number().over(Window.partitionBy("date", "piece").orderBy("total", "user_id"))
    ranked = ranged.withColumn("_place", place).join(sizes, ["date", "piece"])
    left_out = F.floor(F.lit(Decimal(str(trim))) * F.col("users"))
    rank = F.col("_before") + F.col("_place")
    return ranked.filter((rank > left_out) & (rank <= F.col("users") - left_out)).select(
        "date", "user_id", "total", rank.alias("rank"), "users"
    )


def trailing_activity_median(posts: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Per date: median across present users of their trailing totals, 2 places."""
    return (
        trailing_totals(posts, days)
        .groupBy("date")
        .agg(F.median("total").alias("median_posts"))
        .select("date", F.round(F.col("median_posts"), 2).alias("median_posts"))
        # Newest date first; one row per date, so this final sort is small.
        .orderBy(F.col("date").desc())
    )


def approx_trailing_median(
    posts: DataFrame, days: int = TRAILING_DAYS, accuracy: int = 10_000
) -> DataFrame:
    """Per date: exact user count and an approximate median of trailing totals
    (rank error about ``1 / accuracy`` of the users), from a mergeable sketch."""
    return (
        trailing_totals(posts, days)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.percentile_approx("total", 0.5, accuracy).cast("double").alias("median_estimate"),
        )
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views named after the source tables, with the jobs' default parameters.  The
# tests run it on the same Parquet files and compare; it is written in another
# shape than the DataFrame plan (subqueries, self-joins) so a shared mistake is unlikely.

_DAILY_POSTS = """
posts AS (SELECT CAST(ts AS DATE) AS date, user_id, event_type AS activity FROM events),
daily AS (
    SELECT date, user_id, count(activity) AS posts FROM posts
    WHERE date IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT a.date, a.user_id, sum(b.posts) AS total
    FROM daily a JOIN daily b
      ON a.user_id = b.user_id AND b.date BETWEEN a.date - INTERVAL 30 DAY AND a.date
    GROUP BY a.date, a.user_id
)"""


TRAILING_ACTIVITY_MEDIAN_SQL = "WITH" + _DAILY_POSTS + """
SELECT date, round(median(total), 2) AS median_posts FROM totals GROUP BY date"""



USER_ACTIVITY_SQL = "WITH" + _DAILY_POSTS + """
SELECT user_id, date, posts, total AS total_past_30 FROM daily JOIN totals USING (user_id, date)"""


MIDDLE_USERS_BY_DATE_SQL = "WITH" + _DAILY_POSTS + """
SELECT date, user_id, total, row_number() OVER (PARTITION BY date ORDER BY total, user_id) AS rank,
    count(*) OVER (PARTITION BY date) AS users
FROM totals QUALIFY rank > users // 4 AND rank <= users - users // 4"""
