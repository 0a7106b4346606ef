"""Reports on the unified table and on actuals.

Every report is one or two partial aggregates over the unified (or actuals)
rows, so the shuffle carries one row per group and map task.  Sums of unified
amounts are exact (see ``functions.numeric.scaled_sum``); NULL group keys form
groups of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.plans.consolidate import SUMMARY_ROWS_SQL
from ledgerloom.schemas import SCALED_SUM

ACTUALS = "Actuals"
DEFAULT_PLAN = "Budget 24v1"
DEFAULT_TOP_K = 10
SPEND_LINES = ("2. OPEX", "3. CAPEX")


def _exact(col: str = "amount"):
    return F.sum(F.col(col).cast(SCALED_SUM))


def _lines_and_amount(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), _exact().cast("double").alias("amount")
    )


def disposal_lines(unified: DataFrame) -> DataFrame:
    """Rows reclassified as non-cash disposals, per scenario, month and account."""
    return _lines_and_amount(
        unified.filter(F.col("bucket1") == F.lit(rules.DISPOSAL_BUCKET)),
        ["scenario", "accounting_period_end_date", "child"],
    )


def capex_by_project(unified: DataFrame) -> DataFrame:
    """Capital spend per scenario, month, project group and sub-category."""
    return _lines_and_amount(
        unified.filter(F.col("category") == F.lit("Capex")),
        ["scenario", "accounting_period_end_date", "project_group", "sub_category"],
    )


def department_spend_by_month(unified: DataFrame) -> DataFrame:
    """Operating spend per scenario, month, division and department."""
    return _lines_and_amount(
        unified.filter(F.col("p_l_location") == F.lit("2. OPEX")),
        ["scenario", "accounting_period_end_date", "division", "department_child_1"],
    )


def monthly_pl_by_line(unified: DataFrame) -> DataFrame:
    """Amounts per scenario, month, P&L line and category."""
    return unified.groupBy(
        "scenario", "accounting_period_end_date", "p_l_location", "category"
    ).agg(_exact().cast("double").alias("amount"), F.count(F.lit(1)).alias("lines"))


def scenario_variance(unified: DataFrame, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Actuals against one plan scenario per month and bucket."""
    zero = F.lit(0).cast(SCALED_SUM)
    amount = F.col("amount").cast(SCALED_SUM)
    sides = unified.filter(F.col("scenario").isin(ACTUALS, plan))
    agg = sides.groupBy("accounting_period_end_date", "bucket1").agg(
        F.coalesce(F.sum(F.when(F.col("scenario") == F.lit(ACTUALS), amount)), zero)
        .alias("actual"),
        F.coalesce(F.sum(F.when(F.col("scenario") == F.lit(plan), amount)), zero)
        .alias("plan_amount"),
    )
    return agg.select(
        "accounting_period_end_date",
        "bucket1",
        F.col("actual").cast("double").alias("actual"),
        F.col("plan_amount").cast("double").alias("plan_amount"),
        (F.col("actual") - F.col("plan_amount")).cast("double").alias("variance"),
    )


def ytd_by_bucket(unified: DataFrame) -> DataFrame:
    """Monthly and year-to-date amounts per scenario and bucket.

    The running total is a window over at most twelve monthly rows per
    (scenario, bucket, year) partition."""
    monthly = (
        unified.filter(F.col("accounting_period_end_date").isNotNull())
        .groupBy("scenario", "bucket1", "accounting_period_end_date")
        .agg(F.coalesce(_exact(), F.lit(0).cast(SCALED_SUM)).alias("month_amount"))
    )
    running = (
        Window.partitionBy("scenario", "bucket1", F.year("accounting_period_end_date"))
        .orderBy("accounting_period_end_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "scenario",
        "bucket1",
        "accounting_period_end_date",
        F.col("month_amount").cast("double").alias("month_amount"),
        F.sum("month_amount").over(running).cast("double").alias("ytd_amount"),
    )


def top_vendors_by_spend(unified: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per calendar year, the ``k`` vendors with the largest actual opex + capex.

    ``row_number() <= k`` lets Spark keep only k rows per year before the
    shuffle (window group limit)."""
    spend = (
        unified.filter(
            (F.col("scenario") == F.lit(ACTUALS))
            & F.col("p_l_location").isin(*SPEND_LINES)
            & F.col("vendor").isNotNull()
            & F.col("accounting_period_end_date").isNotNull()
        )
        .groupBy(F.year("accounting_period_end_date").alias("year"), "vendor")
        .agg(_exact().alias("spend"))
    )
    order = Window.partitionBy("year").orderBy(
        F.col("spend").desc_nulls_last(), F.col("vendor").asc()
    )
    return (
        spend.select("year", "vendor", "spend", F.row_number().over(order).alias("rank"))
        .filter(F.col("rank") <= k)
        .select(
            F.col("year").cast("int"), F.col("rank").cast("int"), "vendor",
            F.col("spend").cast("double").alias("spend"),
        )
    )


def reconcile_summary_totals(unified: DataFrame, summary: DataFrame) -> DataFrame:
    """Per scenario, unified rows and totals next to the summary's totals.

    The two sides are aggregated separately and stacked, so no outer join is
    needed and NULL scenarios line up as one group."""
    zero = F.lit(0).cast(SCALED_SUM)
    u = unified.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("unified_rows"),
        F.coalesce(_exact(), zero).alias("unified_amount"),
        zero.alias("summary_amount"),
    )
    s = summary.groupBy("scenario").agg(
        F.lit(0).cast("bigint").alias("unified_rows"),
        zero.alias("unified_amount"),
        F.coalesce(_exact(), zero).alias("summary_amount"),
    )
    both = u.unionByName(s).groupBy("scenario").agg(
        F.sum("unified_rows").cast("bigint").alias("unified_rows"),
        F.sum("unified_amount").alias("unified_amount"),
        F.sum("summary_amount").alias("summary_amount"),
    )
    return both.select(
        "scenario",
        "unified_rows",
        F.col("unified_amount").cast("double").alias("unified_amount"),
        F.col("summary_amount").cast("double").alias("summary_amount"),
        (F.col("summary_amount") - F.col("unified_amount")).cast("double").alias("difference"),
    )


def approx_vendor_count(unified: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per year and bucket of actual spend: a HyperLogLog++ estimate of distinct
    vendors (mergeable partial sketches, no per-vendor shuffle) and exact lines."""
    rows = unified.filter(
        (F.col("scenario") == F.lit(ACTUALS))
        & F.col("vendor").isNotNull()
        & F.col("accounting_period_end_date").isNotNull()
    )
    return rows.groupBy(
        F.year("accounting_period_end_date").cast("int").alias("year"), "bucket1"
    ).agg(
        F.approx_count_distinct("vendor", relative_sd).cast("double").alias("vendors_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def amount_median_by_bucket(actuals: DataFrame) -> DataFrame:
    """Exact median, least and greatest actual line amount per bucket.

    A quantile sketch brackets the middle hundredths of each bucket. Only amounts
    inside the bracket are ranked, above the number of those below it, so no task
    holds or sorts a whole bucket."""
    amounts = actuals.filter(F.col("amount").isNotNull()).select("bucket1", "amount")
    buckets = amounts.groupBy(F.col("bucket1").alias("bucket")).agg(
        F.count("amount").alias("n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.percentile_approx("amount", [0.49, 0.51], 10_000).alias("bracket"),
    )
    keys = ["bucket", "n", "min_amount", "max_amount"]
    inside = F.when(F.col("amount") >= F.col("bracket")[0], F.col("amount"))
    counts = (
        amounts.join(buckets, F.col("bucket1").eqNullSafe(F.col("bucket")))
        .filter(F.col("amount") <= F.col("bracket")[1])
        .groupBy(*keys, inside.alias("value"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # The amounts below the bracket share one NULL value, which sorts first.
    upto = F.sum("lines").over(Window.partitionBy("bucket").orderBy("value"))

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    lower, upper = F.ceil(F.col("n") / 2), F.floor(F.col("n") / 2) + 1
    return (
        counts.withColumn("upto", upto)
        .groupBy(*keys)
        .agg(((at_rank(lower) + at_rank(upper)) / 2).alias("median"))
        .select(F.col("bucket").alias("bucket1"), "n", "median", "min_amount", "max_amount")
    )


def month_end_report(
    unified: DataFrame, month: dt.date, label: str, plan: str = DEFAULT_PLAN
) -> DataFrame:
    """The management report of a closed ``month`` (its last day) per P&L line, category
    and bucket: the month against plan and prior year, the year to date, and the full-year
    outlook, which is the year to date plus the rest of the forecast called ``label``."""
    period, scenario = F.last_day("accounting_period_end_date"), F.col("scenario")
    to_date = period.between(dt.date(month.year, 1, 31), month)
    is_actual, is_plan = scenario == F.lit(ACTUALS), scenario == F.lit(plan)
    ahead = (scenario == F.lit(label)) & (period > month) & (period <= dt.date(month.year, 12, 31))
    parts = {
        "actual": is_actual & (period == F.lit(month)),
        "plan_amount": is_plan & (period == F.lit(month)),
        "prior_year_actual": is_actual & (period == F.last_day(F.add_months(F.lit(month), -12))),
        "ytd_actual": is_actual & to_date,
        "ytd_plan": is_plan & to_date,
        "outlook": (is_actual & to_date) | ahead,
    }
    in_any = F.lit(False)
    for part in parts.values():
        in_any = in_any | part
    amount, zero = F.col("amount").cast(SCALED_SUM), F.lit(0).cast(SCALED_SUM)
    return (
        unified.filter(in_any)
        .groupBy("p_l_location", "category", "bucket1")
        .agg(*[
            F.coalesce(F.sum(F.when(part, amount)), zero).cast("double").alias(name)
            for name, part in parts.items()
        ])
    )


def plan_forecast_accuracy(plans: DataFrame, actuals: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every plan scenario against the actuals that closed later, per bucket and month
    from ``cutoff`` to the end of its year. A scenario without a plan for a bucket that has
    actuals counts as having planned 0."""
    def open_months(rows: DataFrame) -> DataFrame:
        return rows.filter(
            F.col("accounting_period_end_date").between(cutoff, dt.date(cutoff.year, 12, 31))
        )

    plans, keys = open_months(plans), ["bucket1", "accounting_period_end_date"]
    names = [r[0] for r in plans.select("scenario").distinct().collect()]
    everyone = F.array(*[F.lit(n).cast("string") for n in names]).cast("array<string>")
    # Actuals shrink to a row per bucket and month before each scenario gets a copy.
    actual = open_months(actuals).groupBy(*keys).agg(_exact().alias("actual"))
    zero = F.lit(0).cast(SCALED_SUM)
    both = plans.groupBy("scenario", *keys).agg(_exact().alias("forecast")).unionByName(
        actual.withColumn("scenario", F.explode(everyone)), allowMissingColumns=True
    )
    error = F.col("forecast") - F.col("actual")
    return (
        both.groupBy("scenario", *keys)
        .agg(*[F.coalesce(F.max(side), zero).alias(side) for side in ("forecast", "actual")])
        .select(
            "scenario", *keys,
            F.col("forecast").cast("double").alias("forecast"),
            F.col("actual").cast("double").alias("actual"),
            error.cast("double").alias("error"),
            F.when(
                F.col("actual") != 0, F.abs(error).cast("double") / F.abs("actual").cast("double")
            ).alias("abs_pct_error"),
        )
    )


def approx_amount_quantiles(actuals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of actual amounts per bucket
    (a mergeable quantile sketch; rank error about ``1 / accuracy`` of n)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        actuals.filter(F.col("amount").isNotNull())
        .groupBy("bucket1")
        .agg(F.count("amount").alias("n"), q.alias("_q"))
        .select(
            "bucket1", "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views of the ``unified`` and ``actuals`` tables, with the jobs' default
# parameters.  The tests run it on the tables that the close wrote and compare; it is
# written in another shape than the DataFrame plan, so a shared mistake is unlikely.

DISPOSAL_LINES_SQL = """
SELECT scenario, accounting_period_end_date, child, count(*) AS lines, sum(amount) AS amount
FROM unified WHERE bucket1 = 'Disposals (Non-Cash)' GROUP BY ALL"""


CAPEX_BY_PROJECT_SQL = """
SELECT scenario, accounting_period_end_date, project_group, sub_category, count(*) AS lines,
    sum(amount) AS amount
FROM unified WHERE category = 'Capex' GROUP BY ALL"""


DEPARTMENT_SPEND_BY_MONTH_SQL = """
SELECT scenario, accounting_period_end_date, division, department_child_1, count(*) AS lines,
    sum(amount) AS amount
FROM unified WHERE p_l_location = '2. OPEX' GROUP BY ALL"""


MONTHLY_PL_BY_LINE_SQL = """
SELECT scenario, accounting_period_end_date, p_l_location, category, sum(amount) AS amount,
    count(*) AS lines
FROM unified GROUP BY ALL"""


SCENARIO_VARIANCE_SQL = """
SELECT accounting_period_end_date, bucket1, actual, plan_amount, actual - plan_amount AS variance
FROM (
    SELECT accounting_period_end_date, bucket1,
        COALESCE(sum(amount) FILTER (WHERE scenario = 'Actuals'), 0) AS actual,
        COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget 24v1'), 0) AS plan_amount
    FROM unified WHERE scenario IN ('Actuals', 'Budget 24v1') GROUP BY ALL
)"""


YTD_BY_BUCKET_SQL = """
WITH monthly AS (
    SELECT scenario, bucket1, accounting_period_end_date, COALESCE(sum(amount), 0) AS month_amount
    FROM unified WHERE accounting_period_end_date IS NOT NULL GROUP BY ALL
)
SELECT a.scenario, a.bucket1, a.accounting_period_end_date, a.month_amount,
    sum(b.month_amount) AS ytd_amount
FROM monthly a JOIN monthly b
  ON a.scenario IS NOT DISTINCT FROM b.scenario AND a.bucket1 IS NOT DISTINCT FROM b.bucket1
 AND year(a.accounting_period_end_date) = year(b.accounting_period_end_date)
 AND b.accounting_period_end_date <= a.accounting_period_end_date
GROUP BY a.scenario, a.bucket1, a.accounting_period_end_date, a.month_amount"""


TOP_VENDORS_BY_SPEND_SQL = """
WITH spend AS (
    SELECT CAST(year(accounting_period_end_date) AS INTEGER) AS year, vendor,
        sum(amount) AS spend
    FROM unified
    WHERE scenario = 'Actuals' AND p_l_location IN ('2. OPEX', '3. CAPEX')
      AND vendor IS NOT NULL AND accounting_period_end_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, rank, vendor, spend FROM (
    SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST,
                                                        vendor) AS INTEGER) AS rank,
        vendor, spend
    FROM spend
) WHERE rank <= 10"""


RECONCILE_SUMMARY_TOTALS_SQL = f"""
WITH summary AS ({SUMMARY_ROWS_SQL}),
u AS (SELECT scenario, count(*) AS n,
      COALESCE(sum(CAST(amount AS DECIMAL(38, 7))), 0) AS a FROM unified GROUP BY ALL),
s AS (SELECT scenario, COALESCE(sum(CAST(amount AS DECIMAL(38, 7))), 0) AS a
      FROM summary GROUP BY ALL)
SELECT COALESCE(u.scenario, s.scenario) AS scenario, COALESCE(u.n, 0) AS unified_rows,
    CAST(COALESCE(u.a, 0) AS DOUBLE) AS unified_amount,
    CAST(COALESCE(s.a, 0) AS DOUBLE) AS summary_amount,
    CAST(COALESCE(s.a, 0) - COALESCE(u.a, 0) AS DOUBLE) AS difference
FROM u FULL OUTER JOIN s ON u.scenario IS NOT DISTINCT FROM s.scenario"""


AMOUNT_MEDIAN_BY_BUCKET_SQL = """
SELECT bucket1, count(amount) AS n, median(amount) AS median, min(amount) AS min_amount,
    max(amount) AS max_amount
FROM actuals WHERE amount IS NOT NULL GROUP BY ALL"""
