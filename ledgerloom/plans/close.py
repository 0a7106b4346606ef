"""The period close as a restartable sequence of table writes.

``period_close`` builds actuals, restates the forecast master, actualizes it,
consolidates and summarizes, writing each table through the ``TableStore``
(atomic replacement).  A close manifest records, after each step, the exact
table version the step committed.  ``resume_period_close`` reads the manifest
of a close with the same parameters and inputs and runs only the steps that
have no recorded version; a step that died mid-write left an unpublished
version folder, which is ignored and written again.

Actualization always starts from the *restated* master version recorded in
the manifest, never from whatever the master holds now, so the closed-month
actuals are appended exactly once however often the step is repeated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import rules
from ledgerloom.plans import actuals as actuals_plan
from ledgerloom.plans import consolidate as consolidate_plan
from ledgerloom.plans import forecasts as forecasts_plan
from ledgerloom.schemas import SCALED_SUM
from ledgerloom.sources.files import inputs_state, read_text, replace_text
from ledgerloom.sources.inputs import SourceSet
from ledgerloom.sources.store import TableStore

ACTUALS = "actuals"
FORECAST_MASTER = "forecast_master"
UNIFIED = "unified"
SUMMARY = "summary"

PERIOD = "accounting_period_end_date"
# All tables are written where their rows are made. Actuals have one scenario, so each task
# writes to one folder; folders by period would need whole rows shuffled once more. The
# other tables' sources bring their own scenarios, which Parquet's statistics tell apart.
ACTUALS_PARTITIONS = ("scenario",)


@dataclass(frozen=True)
class CloseParams:
    cutoff: dt.date = actuals_plan.DEFAULT_CUTOFF
    renames: Mapping[str, str] = field(default_factory=lambda: dict(rules.DEFAULT_RENAMES))
    year: int = forecasts_plan.DEFAULT_YEAR
    through_month: int = forecasts_plan.DEFAULT_THROUGH_MONTH
    label: str = forecasts_plan.DEFAULT_LABEL

    @classmethod
    def for_month(cls, month: dt.date) -> CloseParams:
        """The close of ``month`` (its last day): actuals through it, forecast from then on."""
        return cls(
            cutoff=month + dt.timedelta(days=1),
            year=month.year,
            through_month=month.month,
            label=f"{month.year} {month.month}+{12 - month.month}",
        )

    def as_json(self) -> dict:
        return {
            "cutoff": self.cutoff.isoformat(),
            "renames": dict(sorted(self.renames.items())),
            "year": self.year,
            "through_month": self.through_month,
            "label": self.label,
        }


class CloseInterrupted(RuntimeError):
    """Raised when a close is asked to stop after a step (used to rehearse restarts)."""


class CloseManifest:
    """Which steps of one close finished, and the table versions they committed."""

    def __init__(self, store: TableStore, kind: str, params: CloseParams, source_dir: str):
        # A close whose inputs have changed since is another close.
        self.ident = {
            "kind": kind, "params": params.as_json(), "sources": source_dir,
            "inputs": inputs_state(store.spark, source_dir),
        }
        key = hashlib.sha1(json.dumps(self.ident, sort_keys=True).encode()).hexdigest()[:16]
        self.spark = store.spark
        self.path = f"{store.root}/closes/{kind}-{key}.json"
        self.steps: dict[str, dict] = {}

    def load(self) -> CloseManifest:
        text = read_text(self.spark, self.path)
        self.steps = json.loads(text)["steps"] if text else {}
        return self

    def record(self, step: str, pointer: dict) -> None:
        self.steps[step] = pointer
        replace_text(self.spark, self.path, json.dumps({"close": self.ident, "steps": self.steps}))

    def reset(self) -> None:
        self.steps = {}
        self.record("started", {"at": dt.datetime.now(dt.timezone.utc).isoformat()})


def _run_steps(
    sources: SourceSet,
    store: TableStore,
    params: CloseParams,
    manifest: CloseManifest,
    actualize: bool,
    stop_after: str | None,
) -> DataFrame:
    seeds = sources.seeds

    def step(
        name: str, table: str, build, partition_by=(), properties=None, publish=True, gathered=False
    ) -> dict:
        if name not in manifest.steps:
            pointer = store.write(table, build(), partition_by, properties, publish, gathered)
            manifest.record(name, pointer)
        if stop_after == name:
            raise CloseInterrupted(f"close stopped after step {name}")
        return manifest.steps[name]

    actuals_ptr = step(
        "actuals",
        ACTUALS,
        lambda: actuals_plan.build_actuals(
            sources.ledger_lines, seeds, sources.po_headers, params.cutoff,
            po_headers_small=sources.is_small("po_headers"),
        ),
        ACTUALS_PARTITIONS,
        gathered=True,
    )
    restated_ptr = step(
        "restated",
        FORECAST_MASTER,
        lambda: forecasts_plan.restate_scenarios(sources.scenario_import, seeds, params.renames),
        properties={"stage": "restated"},
        # Readers get the master once the actuals are folded in.
        publish=not actualize,
    )
    master_ptr = restated_ptr
    if actualize:
        master_ptr = step(
            "actualized",
            FORECAST_MASTER,
            lambda: forecasts_plan.actualize_forecast(
                store.read(FORECAST_MASTER, restated_ptr),
                store.read(ACTUALS, actuals_ptr),
                params.year, params.through_month, params.label,
            ),
            properties={"stage": "actualized", "base_version": restated_ptr["version"],
                        **params.as_json()},
        )
    unified_ptr = step(
        "unified",
        UNIFIED,
        lambda: consolidate_plan.consolidate_financials(
            store.read(ACTUALS, actuals_ptr),
            store.read(FORECAST_MASTER, master_ptr),
            sources.ops_archive,
        ),
    )
    summary_ptr = step(
        "summary",
        SUMMARY,
        lambda: consolidate_plan.summarize_financials(store.read(UNIFIED, unified_ptr), is_stored=True),
    )
    # A resumed close may find a table's pointer moved by another writer;
    # publish the versions this close committed so the tables end as one run.
    for table, ptr in ((ACTUALS, actuals_ptr), (FORECAST_MASTER, master_ptr),
                       (UNIFIED, unified_ptr), (SUMMARY, summary_ptr)):
        current = store.current(table)
        if current is None or current["version"] != ptr["version"]:
            store.publish(table, ptr)
    return store.read(SUMMARY, summary_ptr)


def period_close(
    sources: SourceSet,
    store: TableStore,
    params: CloseParams | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the whole close from raw sources and return the summary table."""
    params = params or CloseParams()
    manifest = CloseManifest(store, "period_close", params, sources.source_dir)
    manifest.reset()
    return _run_steps(sources, store, params, manifest, True, stop_after)


def resume_period_close(
    sources: SourceSet,
    store: TableStore,
    params: CloseParams | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Finish a close with the same parameters and inputs that stopped part-way;
    steps with a committed version are skipped, the rest run again."""
    params = params or CloseParams()
    manifest = CloseManifest(store, "period_close", params, sources.source_dir).load()
    return _run_steps(sources, store, params, manifest, True, stop_after)


def restate_history(
    sources: SourceSet, store: TableStore, params: CloseParams | None = None
) -> DataFrame:
    """Rebuild actuals, the forecast master (restated only, ``Live`` rows stay
    ``Live``) and the consolidated tables after a seed or rule change."""
    params = params or CloseParams()
    manifest = CloseManifest(store, "restate_history", params, sources.source_dir)
    manifest.reset()
    return _run_steps(sources, store, params, manifest, False, None)


def refresh_actuals_month(
    sources: SourceSet, store: TableStore, period: dt.date, cutoff: dt.date | None = None
) -> DataFrame:
    """Rebuild one accounting period of the stored actuals table from the current
    ledger; other periods are not rewritten.  Builds the table
    first (with ``cutoff``) if the store has none."""
    if not store.exists(ACTUALS):
        store.write(
            ACTUALS,
            actuals_plan.build_actuals(
                sources.ledger_lines, sources.seeds, sources.po_headers,
                cutoff or actuals_plan.DEFAULT_CUTOFF,
                po_headers_small=sources.is_small("po_headers"),
            ),
            ACTUALS_PARTITIONS,
            gathered=True,
        )
    fresh = actuals_plan.actuals_for_period(
        sources.ledger_lines, sources.seeds, sources.po_headers, period,
        po_headers_small=sources.is_small("po_headers"),
    )
    # The period's rows are published as a layer over the table: readers see
    # the old or the new period, never a mix, and other periods are untouched.
    store.replace_partitions(ACTUALS, fresh, "accounting_period_end_date", [period])
    return store.read(ACTUALS)


def changed_periods(before: DataFrame, after: DataFrame) -> list[dt.date]:
    """Periods whose rows differ, in any value or in how often a row occurs.

    A period's rows are told by their number and the exact sums of two 64-bit hashes of each,
    so only one row per task and period is shuffled. A hash skips NULLs; marks keep their place."""
    cells = [cell for name in before.columns for cell in (F.col(name).isNull(), F.col(name))]
    digests = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")) for seed in (1, 2)]

    def told(rows: DataFrame) -> dict[dt.date, tuple]:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in before.schema])
        return {period: tuple(rest) for period, *rest in rows.groupBy(PERIOD).agg(F.count("*"), *digests).collect()}

    old, new = told(before), told(after)
    return sorted(period for period in old.keys() | new.keys() if old.get(period) != new.get(period))


def update_close(
    sources: SourceSet, store: TableStore, since: dt.datetime, params: CloseParams | None = None
) -> DataFrame:
    """Bring a finished close up to date with the ledger rows modified after ``since``.

    Only periods that hold a version of a late line are rebuilt, and only those whose rows
    then differ are written. The four tables are published once all are ready. Returns the
    unified table's rows and amount per period and whether the update changed it."""
    params = params or CloseParams()
    ledger = sources.ledger_lines
    late = ledger.filter(F.col("last_modified") > F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
    versions = ledger.filter(F.col(PERIOD) < F.lit(params.cutoff)).join(
        late.select("line_id").distinct(), "line_id", "left_semi"
    )
    periods = [r[0] for r in versions.select(PERIOD).distinct().collect()]
    updated: dict[str, dict] = {}
    changed: dict[str, list[dt.date]] = {}

    def touched(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col(PERIOD).isin(periods))

    def bring_up(table: str, fresh: DataFrame) -> DataFrame:
        changed[table] = changed_periods(touched(store.read(table)), fresh)
        if changed[table]:
            updated[table] = store.replace_partitions(
                table, fresh, PERIOD, changed[table], publish=False, gathered=True
            )
        return touched(store.read(table, updated.get(table)))

    before = store.read(UNIFIED)
    if periods:
        rebuilt = store.write("late_actuals", touched(actuals_plan.build_actuals(
            ledger, sources.seeds, sources.po_headers, params.cutoff,
            po_headers_small=sources.is_small("po_headers"),
        )), publish=False)
        actuals = bring_up(ACTUALS, store.read("late_actuals", rebuilt))
        restated = forecasts_plan.restate_scenarios(sources.scenario_import, sources.seeds, params.renames)
        master = bring_up(FORECAST_MASTER, forecasts_plan.actualize_forecast(
            touched(restated), actuals, params.year, params.through_month, params.label
        ))
        unified = bring_up(UNIFIED, consolidate_plan.consolidate_financials(
            actuals, master, touched(sources.ops_archive)
        ))
        summed = store.write("late_summary", consolidate_plan.summarize_financials(unified, is_stored=True), publish=False)
        bring_up(SUMMARY, store.read("late_summary", summed))
        for table, pointer in updated.items():
            store.publish(table, pointer)

    zero = F.lit(0).cast(SCALED_SUM)
    after = store.read(UNIFIED).select(PERIOD, F.col("amount").cast(SCALED_SUM).alias("amount"), F.lit(1).alias("n"))
    gone = before.select(PERIOD).distinct().select(PERIOD, zero.alias("amount"), F.lit(0).alias("n"))
    is_changed = F.coalesce(F.col(PERIOD).isin(changed.get(UNIFIED, [])), F.lit(False))
    return (
        after.unionByName(gone)
        .groupBy(PERIOD)
        .agg(F.sum("n").alias("rows"), F.coalesce(F.sum("amount"), zero).cast("double").alias("amount"))
        .withColumn("changed", is_changed)
    )
