"""Small text files beside the data, in any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path as Hadoop's file system API takes it, and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if there is none."""
    target, files = _open(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file and move it to ``path`` in one step, so that readers see
    the old content or the new."""
    target, files = _open(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    stream = files.create(draft, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark._sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = files.makeQualified(target)
    context = hadoop.FileContext.getFileContext(qualified.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), qualified, options)


def inputs_state(spark: SparkSession, folder: str) -> str:
    """A value that changes when a data file below ``folder`` is added, removed or
    rewritten. Only names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    row = files.selectExpr(
        "count(*) AS n", "bit_xor(xxhash64(path, length, modificationTime)) AS state"
    ).first()
    return f"{row.n}-{row.state}"
