"""Lookup joins whose broadcast is backed by a row-count proof.

A lookup side is broadcast only after a bounded count has shown it holds at
most ``max_rows`` rows; otherwise the join is left to the planner, which
shuffles both sides (adaptive execution splits skewed partitions).  Proofs are
remembered per source file and its modification time, so a session pays the
count once per lookup table version.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task.  The seed tables hold tens of rows;
# at this bound a broadcast stays in the low megabytes.
DEFAULT_BROADCAST_ROWS = 200_000
# A key that holds more than this share of the rows is joined before the others.
FREQUENT_SHARE = 0.005

_PROOFS: dict[tuple, int] = {}


def _file_key(path: str | None) -> tuple | None:
    if not path:
        return None
    try:
        st = os.stat(path)
    except OSError:
        return None
    return (os.path.realpath(path), st.st_mtime_ns, st.st_size)


def bounded_counts(tables: Mapping[str, DataFrame], max_rows: int) -> dict[str, int]:
    """Row counts of several tables, each capped at ``max_rows + 1``, in one job."""
    parts = [
        df.limit(max_rows + 1).select(F.lit(name).alias("_table"))
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["_table"]: r["count"] for r in union.groupBy("_table").count().collect()}
    return {name: found.get(name, 0) for name in tables}


def prove_small(
    tables: Mapping[str, DataFrame],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    paths: Mapping[str, str] | None = None,
) -> dict[str, bool]:
    """Which of ``tables`` hold at most ``max_rows`` rows."""
    paths = paths or {}
    result: dict[str, bool] = {}
    todo: dict[str, DataFrame] = {}
    for name, df in tables.items():
        key = _file_key(paths.get(name))
        key = key + (max_rows,) if key is not None else None
        if key is not None and key in _PROOFS:
            result[name] = _PROOFS[key] <= max_rows
        else:
            todo[name] = df
    if todo:
        counts = bounded_counts(todo, max_rows)
        for name, n in counts.items():
            key = _file_key(paths.get(name))
            if key is not None:
                _PROOFS[key + (max_rows,)] = n
            result[name] = n <= max_rows
    return result


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast only for a side proven small."""
    return F.broadcast(df) if small else df


def spread_null_keys(key: Column, row_id: Column, spread: int = 4096) -> Column:
    """A join key whose NULLs are replaced by a deterministic salt.

    In a shuffled left join every NULL key would hash to one task, and NULL is
    often the commonest value (most ledger lines carry no PO).  The salt starts
    with a NUL character, so it equals no real key, and it is derived from the
    row, so a recomputed task sends each row to the same partition."""
    return F.coalesce(
        key,
        F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("string")),
    )


def frequent_values(rows: DataFrame, column: str, share: float = FREQUENT_SHARE) -> list:
    """The values of ``column`` that more than ``share`` of all rows hold; there are fewer
    than ``1 / share``. Rows are counted before they are shuffled."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).count()
    return [r[0] for r in counts.filter(F.col("count") > share * rows.count()).collect()]


def lookup_frequent_first(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, frequent: Sequence
) -> DataFrame:
    """``rows`` left-joined to ``lookup``, shuffling only rows whose key is neither NULL nor frequent.

    Lookup rows of the ``frequent`` keys are few and go to every task, so the rows of these
    keys stay where they are. The result equals a plain left join, repeated lookup rows
    included."""
    first = lookup.filter(F.col(lookup_key).isin(*frequent))
    if not frequent or not prove_small({"first": first})["first"]:
        frequent, first = (), lookup.limit(0)
    stays = F.col(key).isNull() | F.col(key).isin(*frequent)
    matches = F.col(key) == F.col(lookup_key)
    return rows.filter(stays).join(F.broadcast(first), matches, "left").unionByName(
        rows.filter(~stays).join(lookup, matches, "left")
    )
