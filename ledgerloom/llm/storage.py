"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession) -> str:
    """A fresh folder path below the session's checkpoint folder, which every
    executor can reach. Without one, a local session gets a folder of its own on this
    machine; on a cluster the executors would not find each other's files there."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors reach")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="ledgerloom-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """``table`` written as Parquet in the shared folder and read back, so that
    later steps neither recompute it nor depend on an executor's disk."""
    folder = new_folder(table.sparkSession)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
