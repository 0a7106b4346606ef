"""Benchmark search, token ids and document quality."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import decontamination
from ledgerloom.llm.bpe import WordBpe, encoder, round_trip, tokenizer_file
from ledgerloom.llm.decontamination import contamination
from ledgerloom.llm.quality import quality_scores
from ledgerloom.llm.storage import stored


def test_contamination_equals_brute_force(spark):
    random.seed(1)
    vocabulary = ["a", "be", "see", "7", "é", "dé"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([0, 1, 3, 4, 6])))) for i in range(12)]
    items += [(3, "be be be be"), (None, "see see 7 see"), (99, None), (98, "...")]
    texts = [None, "", "--"] + [", ".join(random.choices(vocabulary, k=random.randint(1, 40))).upper() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, doc_id string")
    windows = [(i, w[s : s + 4]) for i, t in items for w in [(t or "").strip(".").split()] if w for s in range(max(1, len(w) - 3))]
    for block_chars in (10**6, 60):
        found = contamination(docs, benchmark, window_words=4, block_chars=block_chars)
        rows = {r.doc_id: r.found for r in found.collect()}
        for d, text in enumerate(texts):
            # Only A to Z are lower-cased, so a capital É differs from é.
            words = "".join(c.lower() if c.isascii() else c for c in (text or "").strip("-")).replace(",", " ").split()
            hit, ids = set(), set()
            for i, window in windows:
                for s in range(len(words) - len(window) + 1):
                    if words[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        ids.add(i)
            assert (rows[d].n_words, rows[d].n_hit) == (len(words), len(hit))
            assert rows[d]["items"] == sorted(str(i) for i in ids - {None})


def test_nothing_is_hit_without_a_benchmark(spark):
    docs = spark.createDataFrame([("a b c",)], "text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, empty).select("found.n_hit").first()[0] == 0


def test_one_block_of_the_benchmark_is_held_at_a_time(spark, monkeypatch):
    built = []
    monkeypatch.setattr(decontamination, "search_tables", lambda *_: built.append(1))
    written = []

    def store(table):
        written.append(table.columns)
        return stored(table)

    monkeypatch.setattr(decontamination, "stored", store)
    docs = spark.createDataFrame([(1, "x a b c d y"), (None, "e f g h"), (None, "x y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d"), (2, "e f g h"), (3, "i j k l")], "item_id long, text string")
    found = contamination(docs, benchmark, window_words=4, block_chars=7)
    assert not built and written[:3] == [["digest", "hit", "items"]] * 3
    assert sorted((r.text, r.found.n_hit) for r in found.collect()) == [("e f g h", 4), ("x a b c d y", 4), ("x y", 0)]


def test_token_ids_equal_the_library(spark):
    path = tokenizer_file()
    library, own = Tokenizer.from_file(path), WordBpe(path)
    random.seed(2)
    texts = [
        "It's WE'LL don't 12,345.67 ΑΣ Σ İ ǅ", "<|endoftext|>a<|startoftext|> <|end", "", " \n\t", "a" * 500, "e\u0301 \u00e9 \x1c\x85\xa0 x",
        "😀😀 ﬁn 漢字かな", *("".join(random.choices("aeinthrs' .é", k=200)) for _ in range(200)),
    ]
    for text in texts:
        encoded = library.encode(text, add_special_tokens=False)
        assert own.encode(text).tolist() == encoded.ids
        assert own.decode(own.encode(text)) == library.decode(encoded.ids, skip_special_tokens=False)
    assert own.words_from(own.encode("Das schöne Haus 😀")) == "das schöne haus 😀 "
    docs = spark.createDataFrame([(t,) for t in [None, *texts]], "text string")
    coded = docs.select(encoder(path)("text").alias("ids"), round_trip(path)("text").alias("both")).collect()
    assert [r.ids for r in coded] == [[], *(own.encode(t).tolist() for t in texts)] == [r.both.ids for r in coded]


def test_quality_on_held_out_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in scored) / len(scored)
    assert right > 0.95 > max(sum(r.quality for r in scored), sum(1 - r.quality for r in scored)) / len(scored)


def test_quality_without_labels_accepts_all(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "some words", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 3 and all(r.predicted == 1 and 0.7 <= r.score <= 1 for r in rows)
