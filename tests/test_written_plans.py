"""Which rows are shuffled on their way into the stored tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgerloom.plans import close, publishing
from ledgerloom.sources.inputs import SourceSet
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.ledger import stream_actuals

CLOSES = {
    "whole": lambda src, store: close.period_close(src, store),
    "of a month": lambda src, store: close.period_close(src, store, close.CloseParams.for_month(dt.date(2024, 8, 31))),
    "published": lambda src, store: (close.period_close(src, store), publishing.publish_close_tables(store)),
    "resumed": lambda src, store: close.resume_period_close(src, store),
    "restated": lambda src, store: close.restate_history(src, store),
}


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange .*", plan)


def _parts(plan: str) -> list[str]:
    """The plans of the first union's parts, without what is broadcast to their joins."""
    steps = [(re.search(r"[A-Z]", line).start(), line) for line in plan.splitlines()]
    at = next(i for i, (_, line) in enumerate(steps) if re.search(r"[-:] Union", line))
    parts: list[list[str]] = []
    hidden = None
    for depth, line in steps[at + 1 :]:
        if depth <= steps[at][0]:
            break
        if depth == steps[at][0] + 3:
            parts.append([])
        if hidden is not None and depth > hidden:
            continue
        hidden = depth if "BroadcastExchange" in line else None
        parts[-1].append(line)
    return ["\n".join(part) for part in parts]


@pytest.fixture
def plans(monkeypatch) -> dict[str, list[str]]:
    """The plans of all versions written, by table."""
    found: dict[str, list[str]] = {}
    write = DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        found.setdefault(path.split("/")[-2], []).append(_plan(writer._df))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return found


@pytest.mark.parametrize("run", CLOSES.values(), ids=CLOSES.keys())
def test_a_close_moves_wide_rows_only_to_gather_actuals(spark, sf_dir, tmp_path, plans, run):
    run(SourceSet(spark, sf_dir), TableStore(spark, str(tmp_path)))
    for name in (close.FORECAST_MASTER, close.UNIFIED):
        assert plans[name] and not any(_shuffles(plan) for plan in plans[name]), name
    (actuals,) = plans[close.ACTUALS]
    # Lines that arrived once are made into actuals where they were read: above their scan
    # only small tables move.
    once, others = _parts(actuals)
    assert "BroadcastHashJoin" in once and not _shuffles(once)
    # Whole rows of the other lines are gathered once, by line, to find those in force. The
    # other two shuffles move the greatest version of each line.
    shuffles = _shuffles(others)
    assert len(shuffles) == 3 and all(re.search(r"line_id|_latest_key", s) for s in shuffles)
    # Unified rows alone with their dimensions are in the summary as they are.
    alone, summed = _parts(plans[close.SUMMARY][0])
    assert not _shuffles(alone) and len(_shuffles(summed)) == 1


def test_changed_periods_compares_digests_of_whole_rows(spark, monkeypatch):
    months = [dt.date(2024, m, 1) for m in range(1, 7)]
    schema = f"{close.PERIOD} date, a string, b string, amount double"
    same, moved, repeated, gone, new, zero = months
    before = [(same, "x", None, 1.5), (same, "y", "z", None), (moved, "x", None, 1.0), (repeated, "x", "y", 1.0),
              (gone, "x", "y", 1.0), (zero, "x", "y", 0.0)]
    after = [(same, "y", "z", None), (same, "x", None, 1.5), (moved, None, "x", 1.0), (repeated, "x", "y", 1.0),
             (repeated, "x", "y", 1.0), (new, "x", "y", 1.0), (zero, "x", "y", -0.0)]
    tables = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    collected, collect = [], type(tables[0]).collect
    monkeypatch.setattr(type(tables[0]), "collect", lambda df: collected.append(_plan(df)) or collect(df))
    assert close.changed_periods(*tables) == [moved, repeated, gone, new]
    assert all(close.PERIOD in s and "amount" not in s for plan in collected for s in _shuffles(plan))
