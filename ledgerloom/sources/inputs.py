"""A folder of source tables, read on demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.lookups import DEFAULT_BROADCAST_ROWS, prove_small
from ledgerloom.sources.seeds import Seeds
from ledgerloom.sources.tables import read_source, source_path


class SourceSet:
    """The source tables of one folder, each read once with its declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.max_broadcast_rows = max_broadcast_rows
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def replace(self, name: str, rows: DataFrame) -> SourceSet:
        """The same source tables, but for ``rows`` in place of table ``name``."""
        other = SourceSet(self.spark, self.source_dir, self.max_broadcast_rows)
        other._frames = self._frames | {name: rows}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def seeds(self) -> Seeds:
        return Seeds.load(self.spark, self.source_dir, self.max_broadcast_rows)

    def is_small(self, name: str) -> bool:
        """Whether source ``name`` is proven to fit the broadcast bound."""
        return prove_small(
            {name: self.table(name)},
            self.max_broadcast_rows,
            {name: source_path(self.source_dir, name)},
        )[name]
