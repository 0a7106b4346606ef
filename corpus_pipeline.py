"""From raw documents to token ids, in five stages.

Each stage reads what the one before it kept and publishes its own result as a table, so
a run that breaks off can start again at the last finished stage.

Empty tables pass through all stages. Other columns than ``doc_id``, ``text`` and
``n_chars`` may have any name and stay as they are until the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, decontamination, line_dedup, quality, simhash
from ledgerloom.llm.storage import new_folder, stored
from ledgerloom.sources.store import TableStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects. Rows that share an id go
    together if one of them is rejected; rows without an id stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = quality.quality_scores(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that repeat an earlier document's. No document goes. Rows that share
    an id count as one document, and those without an id stay whole."""
    shorter = line_dedup.without_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, whatever ids the rows have. Rows are
    numbered once and written, so that every step means the same row by a number."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("text"), F.struct("*").alias("doc")))
    others = simhash.near_documents(numbered, "row").where("doc_id != component_id")
    return numbered.join(others.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contamination(docs.select("text", F.struct("*").alias("doc")), benchmark)
    return found.where("found.n_hit = 0").select("doc.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document; none for a null text."""
    ids = bpe.encoder(bpe.tokenizer_file())("text")
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages on the documents of a folder, each published before the next reads it.

    ``folder`` is where the stages' tables go, by default a new one. A run given the folder
    of one that broke off takes over the stages which that one finished."""
    store = TableStore(spark, folder or new_folder(spark))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        table = f"stage_{number}"
        if not store.exists(table):
            store.write(table, stage(spark, docs, sf_dir))
        docs = store.read(table)
    return docs
