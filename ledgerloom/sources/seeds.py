"""The five hand-kept lookup ("seed") tables as one bundle.

Seeds are joined to every fact table of the close.  They are small and fixed,
but nothing enforces that, so the bundle proves each one small with a bounded
count before any join broadcasts it.  No key is unique in a seed either: a join
keeps every matching seed row, exactly as the close has always done.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.lookups import DEFAULT_BROADCAST_ROWS, maybe_broadcast, prove_small
from ledgerloom.sources.tables import read_source, source_path

SEED_TABLES = ("gl_accounts", "cost_centers", "locations", "projects", "buildings")


@dataclass(frozen=True)
class Seeds:
    gl_accounts: DataFrame
    cost_centers: DataFrame
    locations: DataFrame
    projects: DataFrame
    buildings: DataFrame
    small: dict = field(default_factory=dict)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        source_dir: str,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        tables: tuple[str, ...] = SEED_TABLES,
    ) -> Seeds:
        """Read the seeds from ``source_dir`` and prove which are small enough to broadcast."""
        frames = {name: read_source(spark, source_dir, name) for name in SEED_TABLES}
        wanted = {name: frames[name] for name in tables}
        small = prove_small(
            wanted, max_broadcast_rows, {n: source_path(source_dir, n) for n in tables}
        )
        return cls(**frames, small=small)

    @classmethod
    def from_frames(cls, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, **frames) -> Seeds:
        """Bundle seed DataFrames built elsewhere (for example in tests)."""
        small = prove_small(frames, max_broadcast_rows)
        return cls(**frames, small=small)

    def lookup(self, name: str, *columns) -> DataFrame:
        """Columns of seed ``name``, hinted for broadcast when it was proven small."""
        df = getattr(self, name)
        if columns:
            df = df.select(*columns)
        return maybe_broadcast(df, self.small.get(name, False))
