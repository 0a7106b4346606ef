"""Reading the source tables with their declared schemas.

A source is one Parquet table (a file or a folder of files) named after the
table inside a source folder: ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A delivered table does not carry the declared columns and types."""


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def _describe(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless ``found`` has exactly the declared column names and types."""
    got, want = _describe(found), _describe(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise SchemaMismatch(
            f"{name}: delivered schema does not conform "
            f"(missing={missing}, unexpected={extra}, retyped={retyped})"
        )


def read_source(
    spark: SparkSession, source_dir: str, name: str, enforce: bool = False
) -> DataFrame:
    """Read source table ``name`` with its declared schema.

    With ``enforce`` the files' own schema (read from the Parquet footers, no
    data scan) must equal the declared one, so a non-conforming delivery is
    rejected whole before any row is loaded.
    """
    declared = SOURCE_SCHEMAS[name]
    path = source_path(source_dir, name)
    if enforce:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
