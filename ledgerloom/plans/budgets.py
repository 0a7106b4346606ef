"""Reports that bring the source systems together: budgets against actual spend and open
purchase orders, vendors across all three, workplace costs by division, and the live
forecast rolled through a year.

Each side is aggregated to its report keys first and the small results are stacked and
summed, so no rows are multiplied by a join and keys found on one side only stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import rounded_portion
from ledgerloom.plans import close
from ledgerloom.plans.forecasts import DEFAULT_YEAR, LIVE
from ledgerloom.plans.purchasing import _PO_DECODED
from ledgerloom.plans.reporting import ACTUALS, DEFAULT_PLAN, SPEND_LINES
from ledgerloom.schemas import LEDGER_LAYOUT, MONEY_SUM, SCALED_SUM, names
from ledgerloom.sources.store import TableStore

PERIOD = "accounting_period_end_date"
WORKPLACE = "Workplace"
DEFAULT_THROUGH = 7


def in_year(year: int) -> Column:
    return (F.col(PERIOD) >= F.lit(dt.date(year, 1, 1))) & (F.col(PERIOD) <= F.lit(dt.date(year, 12, 31)))


def committed_usd() -> Column:
    """What is still to be billed on a line of the PO report, in USD. Lines billed beyond
    their total commit nothing."""
    portion = rounded_portion(F.col("total_usd"), F.col("remaining"), F.col("total_lcl"))
    return F.when((F.col("remaining") > 0) & (F.col("total_lcl") > 0), portion).otherwise(0).cast(MONEY_SUM)


def _stacked_sums(keys: list[str], measures: list[str], *parts: tuple[DataFrame, dict[str, Column]]) -> DataFrame:
    """Exact sums by ``keys`` over rows of several tables; a table adds to the measures it
    is given columns for."""
    zero = F.lit(0).cast(SCALED_SUM)
    every = None
    for rows, values in parts:
        sums = rows.groupBy(*keys).agg(
            *[(F.sum(F.coalesce(values[m].cast(SCALED_SUM), zero)) if m in values else zero).alias(m) for m in measures]
        )
        every = sums if every is None else every.unionByName(sums)
    return every.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def budget_availability(
    restated: DataFrame, actuals: DataFrame, report: DataFrame, year: int = DEFAULT_YEAR, plan: str = DEFAULT_PLAN
) -> DataFrame:
    """What is left of each department's yearly budget per account: the plan, less actual
    spend, less what open purchase orders have still to bill."""
    measures = ["plan_amount", "actual", "committed"]
    sums = _stacked_sums(
        ["department_child_1", "account_id"], measures,
        (restated.filter((F.col("scenario") == plan) & in_year(year)), {"plan_amount": F.col("amount")}),
        (actuals.filter(in_year(year)), {"actual": F.col("amount")}),
        (report.withColumn("account_id", F.col("account_id").cast("string")), {"committed": committed_usd()}),
    )
    available = F.col("plan_amount") - F.col("actual") - F.col("committed")
    return sums.select(
        "department_child_1", "account_id",
        *[F.col(m).cast("double").alias(m) for m in measures], available.cast("double").alias("available"),
    )


def vendor_overview(
    unified: DataFrame, report: DataFrame, year: int = DEFAULT_YEAR, plan: str = DEFAULT_PLAN
) -> DataFrame:
    """Each vendor's actual and planned spend of a year and its purchase orders, whatever
    the case and outer blanks of its name, with the number of spellings."""
    spend = unified.filter(
        in_year(year) & F.col("p_l_location").isin(*SPEND_LINES) & F.col("scenario").isin(ACTUALS, plan)
    )
    amount = F.col("amount").cast(SCALED_SUM) * 1000
    measures = ["actual", "plan_amount", "ordered", "committed"]
    # One row per spelling, so that counting spellings later is counting rows.
    sums = _stacked_sums(
        ["written"], measures,
        (spend.withColumn("written", F.col("vendor")),
         {"actual": F.when(F.col("scenario") == ACTUALS, amount), "plan_amount": F.when(F.col("scenario") == plan, amount)}),
        (report.withColumn("written", F.col("supplier_display_name")), {"ordered": F.col("total_usd"), "committed": committed_usd()}),
    )
    return (
        sums.withColumn("vendor", F.lower(F.trim("written")))
        .filter("vendor != ''")
        .groupBy("vendor")
        .agg(F.count("*").alias("spellings"), *[F.sum(m).cast("double").alias(m) for m in measures])
    )


def allocate_workplace_costs(unified: DataFrame, headcount: DataFrame) -> DataFrame:
    """Each month's actual workplace costs at a site, split over the divisions with people
    there by headcount. A site without people keeps its cost in one row."""
    costs = (
        unified.filter((F.col("scenario") == ACTUALS) & (F.col("bucket1") == WORKPLACE))
        .groupBy(PERIOD, "standard_location")
        .agg(F.coalesce(F.sum(F.col("amount").cast(SCALED_SUM)), F.lit(0)).cast("double").alias("cost"))
    )
    divisions = headcount.filter("headcount > 0").groupBy(F.col("standard_location").alias("_site")).agg(
        F.sum("headcount").alias("_heads"), F.collect_list(F.struct("division", "headcount")).alias("_divisions")
    )
    share = F.col("cost") * F.col("headcount") / F.col("_heads")
    return (
        costs.join(divisions, F.col("standard_location") == F.col("_site"), "left")
        .select("*", F.inline_outer("_divisions"))
        .select(
            PERIOD, "standard_location", "division",
            F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"), F.coalesce(share, "cost").alias("amount"),
        )
    )


def cycle_label(year: int, month: int | Column) -> Column:
    """A forecast cycle by its closed and open months, such as ``2024 3+9``."""
    month = F.lit(month) if isinstance(month, int) else month
    return F.concat(F.lit(f"{year} "), month.cast("string"), F.lit("+"), (12 - month).cast("string"))


def forecast_cycles(actuals: DataFrame, restated: DataFrame, year: int, through: int) -> DataFrame:
    """The rows of each monthly cycle under its label: actuals of its closed months and
    live forecast rows of the others. Each row is read once for all its cycles."""
    month = F.month(PERIOD)
    closed = actuals.filter(in_year(year) & (month <= through)).withColumn("_cycle", F.explode(F.sequence(month, F.lit(through))))
    live = restated.filter(in_year(year) & (F.col("scenario") == LIVE) & (month > 1)).withColumn(
        "_cycle", F.explode(F.sequence(F.lit(1), F.least(month - 1, F.lit(through))))
    )
    return closed.unionByName(live).withColumn("scenario", cycle_label(year, F.col("_cycle"))).drop("_cycle")


def roll_forecast_year(
    actuals: DataFrame, restated: DataFrame, store: TableStore, year: int = DEFAULT_YEAR, through: int = DEFAULT_THROUGH
) -> DataFrame:
    """Archive the forecast as it stood after each closed month of ``year`` as a scenario of
    the forecast master, replacing earlier runs' cycles only, and report per cycle and
    bucket the closed and open amounts, the full-year outlook and its change."""
    if not store.exists(close.FORECAST_MASTER):
        store.write(close.FORECAST_MASTER, restated, properties={"stage": "restated"})
    labels = [f"{year} {m}+{12 - m}" for m in range(1, through + 1)]
    cycles = forecast_cycles(actuals, restated, year, through).select(*names(LEDGER_LAYOUT))
    store.replace_partitions(close.FORECAST_MASTER, cycles, "scenario", labels)

    # The last cycle holds the actuals of every closed month, so the ledger is not read again.
    month = F.month(PERIOD)
    last = store.read(close.FORECAST_MASTER).filter((F.col("scenario") == labels[-1]) & (month <= through))
    months = _stacked_sums(
        ["bucket1", "month"], ["actual", "live"],
        (last.withColumn("month", month), {"actual": F.col("amount")}),
        (restated.filter(in_year(year) & (F.col("scenario") == LIVE)).withColumn("month", month), {"live": F.col("amount")}),
    )
    cycle, zero = F.col("cycle"), F.lit(0)
    closed = F.sum(F.when(F.col("month") <= cycle, F.col("actual")).otherwise(zero))
    still_open = F.sum(F.when(F.col("month") > cycle, F.col("live")).otherwise(zero))
    change = F.sum(F.when(F.col("month") == cycle, F.col("actual") - F.col("live")).otherwise(zero))
    return (
        months.withColumn("cycle", F.explode(F.sequence(F.lit(1), F.lit(through))))
        .groupBy("cycle", "bucket1")
        .agg(closed.alias("closed"), still_open.alias("open"), change.alias("change"))
        .select(
            cycle_label(year, cycle).alias("scenario"), "bucket1", F.col("closed").cast("double").alias("closed"),
            F.col("open").cast("double").alias("open"), (F.col("closed") + F.col("open")).cast("double").alias("outlook"),
            F.col("change").cast("double").alias("change"),
        )
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over the source
# tables and views of the ``actuals``, ``forecasts`` (restated) and ``unified`` tables.

_COMMITTED = """
units AS (
    SELECT *, CAST(abs(total_usd) * 10000 AS HUGEINT) AS a, CAST(remaining * 10000 AS HUGEINT) AS p,
        CAST(total_lcl * 10000 AS HUGEINT) AS w
    FROM report
),
committed AS (
    SELECT *, CASE WHEN p > 0 AND w > 0
        THEN sign(total_usd) * ((2 * a * p + 100 * w) // (200 * w)) / 100.0 ELSE 0 END AS committed
    FROM units
)"""


BUDGET_AVAILABILITY_SQL = "WITH" + _PO_DECODED + "," + _COMMITTED + """,
parts AS (
    SELECT department_child_1, account_id, amount AS plan_amount, 0 AS actual, 0 AS committed
    FROM forecasts WHERE scenario = 'Budget 24v1' AND year(accounting_period_end_date) = 2024
    UNION ALL
    SELECT department_child_1, account_id, 0, amount, 0 FROM actuals
    WHERE year(accounting_period_end_date) = 2024
    UNION ALL
    SELECT department_child_1, CAST(account_id AS VARCHAR), 0, 0, committed FROM committed
)
SELECT department_child_1, account_id, COALESCE(sum(plan_amount), 0) AS plan_amount,
    COALESCE(sum(actual), 0) AS actual, COALESCE(sum(committed), 0) AS committed,
    COALESCE(sum(plan_amount), 0) - COALESCE(sum(actual), 0) - COALESCE(sum(committed), 0) AS available
FROM parts GROUP BY ALL"""


VENDOR_OVERVIEW_SQL = "WITH" + _PO_DECODED + "," + _COMMITTED + """,
parts AS (
    SELECT vendor AS written, CASE WHEN scenario = 'Actuals' THEN 1000 * amount END AS actual,
        CASE WHEN scenario <> 'Actuals' THEN 1000 * amount END AS plan_amount, 0 AS ordered, 0 AS committed
    FROM unified
    WHERE year(accounting_period_end_date) = 2024 AND p_l_location IN ('2. OPEX', '3. CAPEX')
        AND scenario IN ('Actuals', 'Budget 24v1')
    UNION ALL
    SELECT supplier_display_name, 0, 0, total_usd, committed FROM committed
)
SELECT lower(replace(trim(written), 'İ', 'i' || chr(775))) AS vendor, count(DISTINCT written) AS spellings,
    COALESCE(sum(actual), 0) AS actual, COALESCE(sum(plan_amount), 0) AS plan_amount,
    COALESCE(sum(ordered), 0) AS ordered, COALESCE(sum(committed), 0) AS committed
FROM parts WHERE trim(written) <> '' GROUP BY 1"""


ALLOCATE_WORKPLACE_COSTS_SQL = """
WITH heads AS (
    SELECT l.simplified_location AS site, c.division, count(w.employeeid) AS headcount
    FROM workers w JOIN buildings b ON w.locationid = b.building_code
    JOIN locations l USING (location_id) JOIN cost_centers c ON w.costcenterid = c.department_id
    WHERE left(w.employeeid, 1) <> 'C' GROUP BY ALL
),
costs AS (
    SELECT accounting_period_end_date, standard_location, COALESCE(sum(amount), 0) AS cost
    FROM unified WHERE scenario = 'Actuals' AND bucket1 = 'Workplace' GROUP BY ALL
)
SELECT accounting_period_end_date, standard_location, division, COALESCE(headcount, 0) AS headcount,
    COALESCE(cost * headcount / (SELECT sum(headcount) FROM heads WHERE site = standard_location), cost) AS amount
FROM costs LEFT JOIN heads ON site = standard_location"""


ROLL_FORECAST_YEAR_SQL = """
WITH months AS (
    SELECT bucket1, month(accounting_period_end_date) AS month, amount AS actual, 0 AS live FROM actuals
    WHERE year(accounting_period_end_date) = 2024 AND month(accounting_period_end_date) <= 7
    UNION ALL
    SELECT bucket1, month(accounting_period_end_date), 0, amount FROM forecasts
    WHERE year(accounting_period_end_date) = 2024 AND scenario = 'Live'
),
cycles AS (
    SELECT cycle, bucket1, COALESCE(sum(actual) FILTER (WHERE month <= cycle), 0) AS closed,
        COALESCE(sum(live) FILTER (WHERE month > cycle), 0) AS open,
        COALESCE(sum(live), 0) AS planned
    FROM months, range(1, 8) r(cycle) GROUP BY ALL
)
SELECT concat('2024 ', cycle, '+', 12 - cycle) AS scenario, bucket1, closed, open, closed + open AS outlook,
    closed + open - COALESCE(lag(closed + open) OVER (PARTITION BY bucket1 ORDER BY cycle), planned) AS change
FROM cycles"""
