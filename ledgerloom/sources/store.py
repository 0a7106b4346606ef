"""Output tables of the close, each replaced atomically.

A table is a folder of versions, ``<root>/<name>/table_version=<v>/``, written by
Spark's Parquet writer, and a small pointer file that names the versions in force.
The pointer is swapped in one step, so readers see the old table or the new one,
and a write that died before the swap leaves only a folder that no reader looks at.

A partial update is a new version that supplies some values of a column. The pointer
notes which values of older versions it hides, and drops a version once all it
supplied is hidden, so refreshing one month many times writes and keeps only that
month. All versions in force are read as one table partitioned by version, where the
hidden values are pruned.

``root`` must be a folder that every executor and the Spark driver can reach. Older
versions are kept; this module never deletes data.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.files import read_text, replace_text

POINTER = "current.json"
VERSION = "table_version"
STORE_CONF = "ledgerloom.warehouse"


def default_root(spark: SparkSession) -> str:
    """The store root the session names: ``ledgerloom.warehouse`` if set, else a
    ``ledgerloom`` folder inside Spark's warehouse folder."""
    root = spark.conf.get(STORE_CONF, None)
    return root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerloom"


class TableStore:
    """Named tables under one root folder with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> dict | None:
        """The committed pointer of table ``name``, or None if it was never written."""
        text = read_text(self.spark, f"{self.table_dir(name)}/{POINTER}")
        return None if text is None else json.loads(text)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def publish(self, name: str, pointer: dict) -> None:
        """Make ``pointer`` the committed version of ``name``."""
        replace_text(self.spark, f"{self.table_dir(name)}/{POINTER}", json.dumps(pointer))

    def _write_version(
        self, name: str, df: DataFrame, partition_by: Sequence[str], gathered: bool = False
    ) -> str:
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        folders = []
        for column in partition_by:
            if isinstance(df.schema[column].dataType, T.StringType):
                # A folder name cannot tell an empty text from NULL, so text stays in
                # the files and a marked copy names the folder.
                df = df.withColumn(f"{column}_folder", F.concat(F.lit("="), F.col(column)))
                column = f"{column}_folder"
            folders.append(column)
        if folders and not gathered:
            # Gathers each folder's rows, or every task would write a file to each.
            df = df.hint("rebalance", *folders)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(*folders) if folders else writer).parquet(
            f"{self.table_dir(name)}/{VERSION}={version}"
        )
        return version

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: dict | None = None,
        publish: bool = True,
        gathered: bool = False,
    ) -> dict:
        """Write ``df`` as a new version of ``name`` and, if asked to, publish it.
        ``gathered`` says that the rows of each partition already lie in few tasks."""
        version = self._write_version(name, df, partition_by, gathered)
        pointer = {
            "version": version,
            "layers": [{"version": version, "supplies": None, "hidden": {}}],
            "schema": df.schema.json(),
            "partition_by": list(partition_by),
            "properties": properties or {},
        }
        if publish:
            self.publish(name, pointer)
        return pointer

    def replace_partitions(
        self,
        name: str,
        fresh: DataFrame,
        column: str,
        values: list | None = None,
        partition_by: Sequence[str] = (),
        publish: bool = True,
        gathered: bool = False,
    ) -> dict:
        """Make the rows of ``name`` whose ``column`` is in ``values`` (NULL included
        when listed) exactly those of ``fresh``; other rows stay and are not
        rewritten.

        ``values`` defaults to those present in ``fresh``, a small set; a listed value
        without fresh rows ends up with no rows. ``partition_by`` counts only if the
        table is new."""
        pointer = self.current(name)
        if pointer is None:
            pointer = self.write(name, fresh.limit(0), partition_by, publish=False)
        if values is None:
            values = [r[0] for r in fresh.select(column).distinct().collect()]
        supplied = [None if v is None else str(v) for v in values]
        schema = T.StructType.fromJson(json.loads(pointer["schema"]))
        version = self._write_version(
            name,
            fresh.select(*schema.names).filter(_member(column, supplied, schema)),
            pointer["partition_by"],
            gathered,
        )
        layers = []
        for layer in pointer["layers"]:
            hidden = layer["hidden"] | {
                column: list(dict.fromkeys([*layer["hidden"].get(column, []), *supplied]))
            }
            own = layer["supplies"]
            if own is None or own["column"] != column or set(own["values"]) - set(hidden[column]):
                layers.append(layer | {"hidden": hidden})
        layers.append(
            {"version": version, "supplies": {"column": column, "values": supplied}, "hidden": {}}
        )
        pointer = pointer | {"version": version, "layers": layers}
        if publish:
            self.publish(name, pointer)
        return pointer

    def read(self, name: str, pointer: dict | None = None) -> DataFrame:
        """The committed version of ``name`` (or the version ``pointer`` names)."""
        pointer = pointer or self.current(name)
        if pointer is None:
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        schema = T.StructType.fromJson(json.loads(pointer["schema"]))
        folder = self.table_dir(name)
        rows = self.spark.read.schema(schema).option("basePath", folder).parquet(
            *(f"{folder}/{VERSION}={layer['version']}" for layer in pointer["layers"])
        )
        for layer in pointer["layers"]:
            for column, values in layer["hidden"].items():
                hidden = (F.col(VERSION) == layer["version"]) & _member(column, values, schema)
                rows = rows.filter(~hidden)
        return rows.select(*schema.names)


def _member(column: str, values: list[str | None], schema: T.StructType) -> Column:
    """Membership of ``column`` in ``values``, written as text; never NULL."""
    known = [F.lit(v).cast(schema[column].dataType) for v in values if v is not None]
    test = F.coalesce(F.col(column).isin(*known), F.lit(False)) if known else F.lit(False)
    return test | F.col(column).isNull() if None in values else test
