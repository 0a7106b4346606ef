"""Fleet miles and dollars per mile.

Monthly miles come from fleet mileage records (logged plus estimated unlogged
miles; a record missing either adds nothing to the combined figure).  Dollars
per mile divides every non-mileage bucket's monthly dollars in the unified
table by that month's miles of the same scenario, where miles are either the
fleet records (scenario ``Actuals``) or the ``Miles`` rows of the unified table
(archived or planned).  The two mile sources are not added together: a month
with both gives two rows per bucket.

Plan: the unified table is read once and collapses to one row per month and bucket
before its shuffle; a month's planned miles are then found among these few rows, and the
fleet's monthly miles join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.functions.numeric import exact_sum, rounded_ratio, round_money
from ledgerloom.schemas import SCALED_SUM

ACTUALS = "Actuals"


def _both(a, b):
    return F.when(a.isNotNull() & b.isNotNull(), a + b)


def miles_by_month(fleet_mileage: DataFrame) -> DataFrame:
    """Per month end of ``start_date``: records, vehicles and exact mile sums."""
    logged, unlogged = F.col("logged_miles"), F.col("est_unlogged_miles")
    return fleet_mileage.groupBy(F.last_day("start_date").alias("period")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        exact_sum(logged).alias("logged_miles"),
        exact_sum(unlogged).alias("unlogged_miles"),
        exact_sum(_both(logged, unlogged)).alias("miles"),
    )


def actual_miles(fleet_mileage: DataFrame) -> DataFrame:
    """Fleet-record miles per month, rounded to cents, as scenario ``Actuals``."""
    both = _both(F.col("logged_miles"), F.col("est_unlogged_miles"))
    return fleet_mileage.groupBy(F.last_day("start_date").alias("period")).agg(
        F.lit(ACTUALS).alias("scenario"), round_money(exact_sum(both)).alias("miles")
    )


def _unified_sum(col: str = "amount"):
    return F.sum(F.col(col).cast(SCALED_SUM))


def dollars_per_mile(
    unified: DataFrame, fleet_mileage: DataFrame, scenario: str = ACTUALS
) -> DataFrame:
    """Monthly dollars per mile of each non-mileage bucket for one scenario."""
    period = F.last_day("accounting_period_end_date").alias("period")
    monthly = (
        unified.filter((F.col("scenario") == F.lit(scenario)) & F.col("accounting_period_end_date").isNotNull())
        .groupBy(period, "scenario", "bucket1")
        .agg(_unified_sum().alias("total"))
    )
    is_miles = F.col("bucket1") == F.lit(rules.MILES_BUCKET)
    planned = F.when(is_miles, F.struct(round_money(F.col("total")).alias("miles")))
    dollars = monthly.withColumn("planned", F.max(planned).over(Window.partitionBy("period"))).filter(~is_miles)
    fleet = actual_miles(fleet_mileage).select(
        F.col("period").alias("f_period"), F.col("scenario").alias("f_scenario"), F.struct("miles").alias("driven")
    )
    joined = (
        dollars.join(fleet, (F.col("period") == F.col("f_period")) & (F.col("scenario") == F.col("f_scenario")), "left")
        .withColumn("source", F.explode(F.array_compact(F.array("driven", "planned"))))
        .withColumns({"amount": round_money(F.col("total") * F.lit(1000)), "miles": F.col("source.miles")})
    )
    return joined.select(
        "period",
        "scenario",
        "bucket1",
        F.col("amount").cast("double").alias("amount"),
        F.col("miles").cast("double").alias("miles"),
        rounded_ratio(F.col("amount"), F.col("miles")).cast("double").alias("dollar_per_mile"),
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views named after the source tables, with the jobs' default parameters.  The
# tests run it on the same Parquet files and compare; it is written in another
# shape than the DataFrame plan (subqueries, self-joins) so a shared mistake is unlikely.

MILES_BY_MONTH_SQL = """
SELECT last_day(start_date) AS period, count(*) AS records, count(DISTINCT vehicle_id) AS vehicles,
    CAST(sum(logged_miles) AS DECIMAL(38, 4)) AS logged_miles,
    CAST(sum(est_unlogged_miles) AS DECIMAL(38, 4)) AS unlogged_miles,
    CAST(sum(logged_miles + est_unlogged_miles) AS DECIMAL(38, 4)) AS miles
FROM fleet_mileage GROUP BY ALL"""
