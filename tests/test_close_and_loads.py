"""Writing, resuming and refreshing the close's tables; loads and upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import close
from ledgerloom.plans import actuals as actuals_plan
from ledgerloom.plans import forecasts as forecasts_plan
from ledgerloom.sources.inputs import SourceSet
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import SchemaMismatch, read_source

from .compare import assert_same_rows


def test_resumed_close_equals_one_clean_close(spark, sf_dir, tmp_path):
    src = SourceSet(spark, sf_dir)
    clean = close.period_close(src, TableStore(spark, str(tmp_path / "clean"))).collect()

    store = TableStore(spark, str(tmp_path / "resumed"))
    with pytest.raises(close.CloseInterrupted):
        close.period_close(src, store, stop_after="actualized")
    # A crash while writing the next table leaves an unpublished version folder.
    spark.range(5).write.parquet(os.path.join(store.table_dir(close.UNIFIED), "v-partial"))
    resumed = close.resume_period_close(src, store)
    again = close.resume_period_close(src, store)
    assert_same_rows(resumed.collect(), clean)
    assert_same_rows(again.collect(), clean)

    master = store.read(close.FORECAST_MASTER)
    restated = forecasts_plan.restate_scenarios(src.scenario_import, src.seeds)
    closed = forecasts_plan.closed_month_actuals(store.read(close.ACTUALS), 2024, 1)
    assert master.count() == restated.count() + closed.count()
    assert master.filter(F.col("scenario") == "Live").count() == 0


def test_refresh_of_a_closed_month_leaves_the_table_unchanged(spark, sf_dir, tmp_path):
    src = SourceSet(spark, sf_dir)
    store = TableStore(spark, str(tmp_path / "store"))
    built = actuals_plan.build_actuals(src.ledger_lines, src.seeds, src.po_headers)
    store.write(close.ACTUALS, built, close.ACTUALS_PARTITIONS)
    before = store.read(close.ACTUALS).collect()
    import datetime as dt
    after = close.refresh_actuals_month(src, store, dt.date(2024, 7, 31))
    assert_same_rows(after.collect(), before)


def test_load_rejects_a_delivery_with_the_wrong_types(spark, tmp_path):
    folder = str(tmp_path)
    # A made-up delivery whose amount arrives as a double instead of decimal(19,4).
    spark.createDataFrame([(1, 2.5)], "line_id bigint, amount double").write.parquet(
        os.path.join(folder, "ledger_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "ledger_lines", enforce=True)


def test_single_pass_consolidation_equals_the_composed_steps(spark, odd_dir):
    from ledgerloom.plans import consolidate
    src = SourceSet(spark, odd_dir)
    acts = actuals_plan.build_actuals(src.ledger_lines, src.seeds, src.po_headers)
    restated = forecasts_plan.restate_scenarios(src.scenario_import, src.seeds)
    composed = consolidate.consolidate_financials(
        acts, forecasts_plan.actualize_forecast(restated, acts, 2024, 1, "2024 1+11"),
        src.ops_archive)
    fused = consolidate.consolidate_close(acts, restated, src.ops_archive, 2024, 1, "2024 1+11")
    assert_same_rows(fused.collect(), composed.collect())
