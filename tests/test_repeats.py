"""Rows alone with their key stay where they are (all rows here are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import repeats
from ledgerloom.plans.consolidate import summarize_financials
from ledgerloom.schemas import SUMMARY_KEYS


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_rows_are_split_by_whether_their_key_repeats(spark, monkeypatch, words):
    monkeypatch.setattr(repeats, "WORDS", words)
    rows = [(None, None, 0), (None, None, 1), ("a", None, 2), ("b", "c", 3), ("b", "c", 3)]
    rows += [(f"k{i}", "x", i) for i in range(300)] + [(f"k{i}", "x", -i) for i in range(0, 300, 100)]
    table = spark.createDataFrame(rows, "a string, b string, n int")
    once, others = repeats.split_repeated(table, "a", "b")
    assert once.columns == others.columns == table.columns
    assert once.unionByName(others).exceptAll(table).isEmpty() and once.count() + others.count() == len(rows)
    assert once.groupBy("a", "b").count().filter("count > 1").isEmpty()
    assert once.join(others, once.a.eqNullSafe(others.a) & once.b.eqNullSafe(others.b)).isEmpty()
    # Few marks are shared by chance, unless there are few words.
    assert once.count() > (200 if words == 1 else 290)


def test_lone_rows_are_not_moved(spark):
    table = spark.range(0, 4000, 1, 4).withColumn("part", F.spark_partition_id())
    once, others = repeats.split_repeated(table, "id")
    assert once.filter(F.col("part") == F.spark_partition_id()).count() == 4000 and others.isEmpty()


def test_a_stored_table_has_the_same_summary(spark):
    # Dimensions that repeat, are alone or NULL, with amounts that are NULL or end in a seventh place.
    keys = [F.when(F.col("id") % 7 > i % 7, F.col("id") % 50).cast("string").alias(k) for i, k in enumerate(SUMMARY_KEYS)]
    keys[1] = F.when(F.col("id") > 100, F.col("id")).cast("string").alias(SUMMARY_KEYS[1])
    amount = F.when(F.col("id") % 5 > 0, F.col("id") * 0.1234567).alias("amount")
    unified = spark.range(400).select(*keys, amount)
    plain, stored = summarize_financials(unified), summarize_financials(unified, is_stored=True)
    assert stored.schema == plain.schema and 300 < plain.count() < 400
    assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()
