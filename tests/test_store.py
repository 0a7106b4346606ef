"""The table store: atomic versions, replaced partitions, texts and no deletions."""

from __future__ import annotations

import os

from ledgerloom.sources.store import VERSION, TableStore


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_replaced_partitions_and_old_versions(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    schema = "k int, v string"
    first = store.write("t", spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], schema),
                        ("k",))
    store.replace_partitions("t", spark.createDataFrame([(1, "a2"), (1, "a3")], schema), "k")
    assert _rows(store.read("t")) == {(1, "a2"), (1, "a3"), (2, "b"), (None, "n")}
    # A listed value without fresh rows empties its partition; NULL is a value too.
    store.replace_partitions("t", spark.createDataFrame([], schema), "k", [2, None])
    assert _rows(store.read("t")) == {(1, "a2"), (1, "a3")}
    # The first version is still readable from its pointer: nothing was deleted.
    assert _rows(store.read("t", first)) == {(1, "a"), (2, "b"), (None, "n")}


def test_many_refreshes_write_only_what_they_refresh(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    schema = "k int, v int"
    store.write("t", spark.createDataFrame([(i, 0) for i in range(4)], schema), ("k",))
    for step in range(1, 21):
        pointer = store.replace_partitions("t", spark.createDataFrame([(2, step)], schema), "k")
        folders = os.listdir(tmp_path / "t" / f"{VERSION}={pointer['version']}")
        assert [f for f in folders if f.startswith("k=")] == ["k=2"]
    assert len(pointer["layers"]) == 2
    assert _rows(store.read("t")) == {(0, 0), (1, 0), (2, 20), (3, 0)}


def test_text_partitions_keep_empty_and_odd_values(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = {("", 1), (None, 2), ("a/b=c %", 3), (" ", 4), ("__HIVE_DEFAULT_PARTITION__", 5)}
    table = spark.createDataFrame(list(rows), "scenario string, v int")
    store.write("t", table, ("scenario",))
    assert _rows(store.read("t")) == rows
    store.replace_partitions("t", table.limit(0), "scenario", [""])
    assert _rows(store.read("t")) == rows - {("", 1)}
