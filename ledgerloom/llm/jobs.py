"""The text operators as jobs on a folder of source tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import bpe, decontamination, exact_dedup, lexical_search, line_dedup, quality, shingle_join, simhash, warc
from ledgerloom.llm.storage import new_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts to keep."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, write the archive as WARC files and report what those hold."""
    folder = new_folder(spark)
    warc.write_archive(_table(spark, source_dir, "pages"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    warc.write_warc_files(warc.read_archive(spark, folder), f"{folder}/warc")
    return warc.record_report(warc.read_warc_files(spark, f"{folder}/warc"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are close."""
    return simhash.near_documents(_table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier document's."""
    return line_dedup.line_report(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    return decontamination.contamination_report(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.token_report(_table(spark, source_dir, "documents"), bpe.tokenizer_file())


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match the words of each benchmark item best."""
    return lexical_search.ranked_documents(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingle_join.similar_documents(_table(spark, source_dir, "documents"))
