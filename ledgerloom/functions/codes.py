"""Parsing of keys embedded in text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_segment(code: Column, index: int, sep: str = "-") -> Column:
    """The ``index``-th (1-based) ``sep``-separated field of a code ('' when absent)."""
    return F.split_part(code, F.lit(sep), F.lit(index))


def as_int(text: Column) -> Column:
    """Text read as an integer; NULL when it is not one, so lookups on it never match."""
    return text.try_cast("int")


def label_prefix(label: Column, width: int = 4) -> Column:
    """The first ``width`` characters of an account label such as ``6400 - Consulting``."""
    return F.left(label, F.lit(width))


def account_code_fields(code: Column) -> dict[str, Column]:
    """Integer segments of a PO account code ``<entity>-<department>-<location>-<account>``.

    The first segment is not used; a segment that is not an integer is NULL.
    """
    return {
        "department_id": as_int(code_segment(code, 2)),
        "location_id": as_int(code_segment(code, 3)),
        "account_id": as_int(code_segment(code, 4)),
    }


def is_malformed_account_code(code: Column) -> Column:
    """NULL code, not exactly four fields, or a non-integer field 2, 3 or 4. Never NULL."""
    fields = account_code_fields(code)
    well_formed = (
        code.isNotNull()
        & (F.size(F.split(code, "-", -1)) == 4)
        & fields["department_id"].isNotNull()
        & fields["location_id"].isNotNull()
        & fields["account_id"].isNotNull()
    )
    return ~F.coalesce(well_formed, F.lit(False))
