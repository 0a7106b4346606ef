"""Exact duplicate removal that keeps very frequent texts out of the shuffle.

A Misra-Gries summary per task finds the digests that may be frequent. Their
exact winners and counts fit in a small table of proven size, which is
broadcast, so the rows of a text that makes up a third of the corpus are
decided where they lie. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def _frequent_in_task(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """A Misra-Gries summary of one task's digests: at most ``counters`` of them,
    each counted at most ``rows / (counters + 1)`` too low."""
    weights = pd.Series(dtype="float64")
    for batch in batches:
        weights = weights.add(batch["digest"].value_counts(), fill_value=0)
        if len(weights) > counters:
            spare = weights.nlargest(counters + 1).iloc[-1]
            weights = weights[weights > spare] - spare
    yield pd.DataFrame({"digest": weights.index, "weight": weights.astype("int64").to_numpy()})


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """At most ``counters + 1`` digests, among them each that makes up at least
    ``2 / (counters + 1)`` of the rows."""
    summaries = rows.select("digest").mapInPandas(
        partial(_frequent_in_task, counters=counters), "digest binary, weight long"
    )
    least = rows.count() / (counters + 1)
    weights = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    return weights.where(F.col("weight") >= F.greatest(F.lit(least), F.lit(1))).select("digest")


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1023
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are duplicates when identical; a null text counts as empty. The row
    with the largest id stays, and a null id is below all others. If a row is
    repeated with its id, exactly one of the repeats is ``kept``. Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = F.broadcast(stored(_winners(rows.join(frequent, "digest", "left_semi"))))
    others = rows.join(winners, "digest", "left_anti")
    decided = rows.join(winners, "digest").unionByName(others.join(_winners(others), "digest"))
    return decided.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
