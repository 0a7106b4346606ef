"""Headcount by division and standard location, and the roster rows it leaves out.

Workers are placed through their building (left join, then an inner join to
the building's location, so an unknown building drops the worker) and their
cost centre (inner join).  Contractors (ids starting with an upper-case ``C``)
and rows without an id are not counted; every matching seed row counts, so a
repeated seed key counts a worker twice.  There is no status filter.

Plan: the roster streams through three broadcast joins (seeds proven small)
into one partially aggregated count; nothing else shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import maybe_broadcast
from ledgerloom.sources.seeds import Seeds

CONTRACTOR_PREFIX = "C"


def placed_workers(workers: DataFrame, seeds: Seeds) -> DataFrame:
    """Workers with their building's location and their cost centre's division."""
    b = seeds.lookup(
        "buildings",
        F.col("building_code").alias("b_building_code"),
        F.col("location_id").alias("b_location_id"),
    )
    loc = seeds.lookup(
        "locations",
        F.col("location_id").alias("l_location_id"),
        F.col("simplified_location").alias("standard_location"),
    )
    c = seeds.lookup(
        "cost_centers",
        F.col("department_id").alias("c_department_id"),
        F.col("division").alias("division"),
    )
    return (
        workers.join(b, F.col("locationid") == F.col("b_building_code"), "left")
        .join(loc, F.col("b_location_id") == F.col("l_location_id"), "inner")
        .join(c, F.col("costcenterid") == F.col("c_department_id"), "inner")
    )


def headcount_by_location(
    workers: DataFrame, seeds: Seeds, exclude_prefix: str = CONTRACTOR_PREFIX
) -> DataFrame:
    """Non-contractor headcount per (division, standard location)."""
    counted = placed_workers(workers, seeds).filter(
        F.left(F.col("employeeid"), F.lit(len(exclude_prefix))) != F.lit(exclude_prefix)
    )
    return counted.groupBy("division", "standard_location").agg(
        F.count(F.col("employeeid")).alias("headcount")
    )


def headcount_exceptions(
    workers: DataFrame, seeds: Seeds, exclude_prefix: str = CONTRACTOR_PREFIX
) -> DataFrame:
    """Roster rows the headcount leaves out, counted by their first reason.

    Each roster row is classified once: the building and location tests are
    reduced to per-building flags first, so a repeated building code cannot
    multiply rows here."""
    buildings = seeds.buildings.select(
        F.col("building_code").alias("_code"), F.col("location_id").alias("_loc_id")
    )
    known_locations = seeds.locations.select(F.col("location_id").alias("_known")).distinct()
    building_flags = (
        buildings.join(
            maybe_broadcast(known_locations, seeds.small.get("locations", False)),
            F.col("_loc_id") == F.col("_known"),
            "left",
        )
        .groupBy("_code")
        .agg(F.bool_or(F.col("_known").isNotNull()).alias("_placed"))
    )
    centers = seeds.cost_centers.select(F.col("department_id").alias("_center")).distinct()
    flagged = workers.join(
        maybe_broadcast(building_flags, seeds.small.get("buildings", False)),
        F.col("locationid") == F.col("_code"),
        "left",
    ).join(
        maybe_broadcast(centers, seeds.small.get("cost_centers", False)),
        F.col("costcenterid") == F.col("_center"),
        "left",
    )
    reason = (
        F.when(F.col("employeeid").isNull(), F.lit("null_id"))
        .when(F.left(F.col("employeeid"), F.lit(len(exclude_prefix))) == F.lit(exclude_prefix),
              F.lit("contractor"))
        .when(F.col("_code").isNull(), F.lit("unknown_building"))
        .when(~F.col("_placed"), F.lit("unknown_location"))
        .when(F.col("_center").isNull(), F.lit("unknown_cost_center"))
    )
    return (
        flagged.select(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("workers"))
    )


# What the jobs in this module return, stated a second time in DuckDB SQL over
# views named after the source tables, with the jobs' default parameters.  The
# tests run it on the same Parquet files and compare; it is written in another
# shape than the DataFrame plan (subqueries, self-joins) so a shared mistake is unlikely.

HEADCOUNT_BY_LOCATION_SQL = """
SELECT c.division, l.simplified_location AS standard_location, count(w.employeeid) AS headcount
FROM workers w
LEFT JOIN buildings b ON w.locationid = b.building_code
JOIN locations l ON b.location_id = l.location_id
JOIN cost_centers c ON w.costcenterid = c.department_id
WHERE left(w.employeeid, 1) <> 'C'
GROUP BY ALL"""


HEADCOUNT_EXCEPTIONS_SQL = """
SELECT reason, count(*) AS workers FROM (
    SELECT CASE
        WHEN employeeid IS NULL THEN 'null_id'
        WHEN left(employeeid, 1) = 'C' THEN 'contractor'
        WHEN locationid IS NULL
             OR NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_code = w.locationid)
            THEN 'unknown_building'
        WHEN NOT EXISTS (SELECT 1 FROM buildings b JOIN locations l ON b.location_id = l.location_id
                         WHERE b.building_code = w.locationid)
            THEN 'unknown_location'
        WHEN costcenterid IS NULL
             OR NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.department_id = w.costcenterid)
            THEN 'unknown_cost_center'
        END AS reason
    FROM workers w
) WHERE reason IS NOT NULL GROUP BY ALL"""
