"""The corpus pipeline on odd rows, and its restart."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, row int"


def folder_of(spark, tmp_path, texts):
    rows = [(i, t, "en", "s", len(t or ""), "x", 1) for i, t in texts]
    spark.createDataFrame(rows, DOCS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    item = [(1, "one two three four five six seven eight nine ten eleven")]
    spark.createDataFrame(item, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def made_up(words):
    return " ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(words))


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    random.seed(5)
    same, other = made_up(40), made_up(40)
    leak = made_up(9) + " one two three four five six seven eight nine ten " + made_up(9)
    texts = [(None, same), (None, same), (7, other), (7, other), (8, leak), (9, None), (10, ""), (11, made_up(30))]
    folder = folder_of(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    distinct = corpus_pipeline.distinct_documents(spark, docs, folder)
    assert distinct.columns == docs.columns
    kept = [r.text for r in distinct.collect()]
    assert sorted(t or "" for t in kept) == sorted(["", same, other, leak, texts[-1][1]])
    unseen = corpus_pipeline.unseen_documents(spark, docs, folder)
    assert unseen.columns == docs.columns and unseen.count() == 7 and not unseen.where("doc_id = 8").count()


def test_a_broken_run_goes_on_at_its_last_stage(spark, tmp_path, monkeypatch):
    random.seed(6)
    line = made_up(12)
    texts = [(i, f"{made_up(20)}\n{line}\n{made_up(5)}") for i in range(6)]
    folder = folder_of(spark, tmp_path, texts)
    whole = sorted(map(tuple, corpus_pipeline.run(spark, folder).collect()))
    assert len(whole) == 6
    stages = list(corpus_pipeline.STAGES)
    work, runs = f"{tmp_path}/work", []

    def counted(number, stage):
        def stage_run(*args):
            runs.append(number)
            if len(runs) == 4:
                raise OSError("lost")
            return stage(*args)

        return stage_run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counted(n, s)) for n, (name, s) in enumerate(stages, 1)])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, folder, work)
    assert sorted(map(tuple, corpus_pipeline.run(spark, folder, work).collect())) == whole
    assert runs == [1, 2, 3, 4, 4, 5]


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [])).collect() == []
