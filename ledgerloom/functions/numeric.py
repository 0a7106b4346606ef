"""Exact money arithmetic on decimal Columns.

Rounding is to a fixed number of places with halves away from zero.  Ratios
of rounded amounts are rounded with integer arithmetic so that the result does
not depend on how many digits the engine keeps for an intermediate quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY_SUM, SCALED_SUM


def round_money(x: Column, places: int = 2) -> Column:
    """Round a decimal to ``places`` digits, halves away from zero."""
    return F.round(x, places)


def _floor_div(x: Column, y: Column) -> Column:
    """Floor of ``x / y`` for non-negative integral decimals, computed exactly."""
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``places`` digits, halves away from
    zero; NULL when the denominator is zero or NULL.

    Both inputs must be decimals with at most two places (rounded money or
    miles); they are scaled to integers so the rounding step is exact.
    """
    n = (numerator * F.lit(100)).cast("decimal(38,0)")
    d = (denominator * F.lit(100)).cast("decimal(38,0)")
    scale = F.lit(10**places).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    magnitude = _floor_div(F.lit(2) * an * scale + ad, F.lit(2) * ad)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed / scale).cast(f"decimal(38,{places})")


def rounded_portion(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` rounded to cents, halves away from zero, computed with
    integers. All are money of up to four places and ``whole`` is positive."""
    a, p, w = ((F.abs(x) * F.lit(10_000)).cast("decimal(18,0)") for x in (amount, part, whole))
    cents = _floor_div((F.lit(2) * a * p + w * F.lit(100)).cast("decimal(38,0)"), F.lit(200) * w)
    sign = F.when((amount < 0) != (part < 0), -1).otherwise(1)
    return (cents * sign / F.lit(100)).cast("decimal(38,2)")


def exact_sum(amount: Column) -> Column:
    """Exact sum of a money column (decimal(38,4))."""
    return F.sum(amount.cast(MONEY_SUM)).cast(MONEY_SUM)


def scaled_sum(amount: Column) -> Column:
    """Exact sum of consolidated amounts, returned as double.

    Consolidated amounts are source money (four places) divided by 1000, so
    they carry at most seven decimal places; read back from a double column
    they convert to ``decimal(38,7)`` without loss, and the decimal sum is
    exact before the single final conversion to double.
    """
    return F.sum(amount.cast(SCALED_SUM)).cast("double")


def to_thousands(amount: Column) -> Column:
    """Money expressed in thousands, computed in decimal and returned as double."""
    return (amount.cast("decimal(19,4)") * F.lit(0.001).cast("decimal(4,3)")).cast("double")
