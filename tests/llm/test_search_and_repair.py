"""Ranked search, shingle similarity and conversation repair against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from ledgerloom.llm.chat_repair import Turn, cheapest_repair, repair_report
from ledgerloom.llm.lexical_search import ranked_documents
from ledgerloom.llm.shingle_join import segment_keys, shingles, similar_documents
from tests.llm.test_duplicates import connected, docs_of


def best_by_hand(texts, query, most):
    words = [re.findall(r"[a-z0-9é]+", (text or "").replace("A", "a")) for text in texts]
    n_docs, total = sum(map(bool, words)), sum(map(len, words))
    scores = {}
    for doc, own in enumerate(words):
        score = 0
        for term in {w for w in re.findall(r"[a-z0-9é]+", query)}:
            holding = sum(term in w for w in words)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
            norm = 50 + 50 * len(own) * n_docs // total
            score += weight * (10**9 * own.count(term) // (1000 * own.count(term) + 20 * norm))
        if score:
            scores[doc] = score
    return sorted(scores.items(), key=lambda found: (-found[1], found[0]))[:most]


@pytest.mark.parametrize("block_chars", [10**6, 20])
def test_ranking_equals_scoring_every_document(spark, block_chars):
    random.seed(1)
    words = ["a", "be", "see", "dé", "7", "xyz", *(f"w{i}" for i in range(40))]
    texts = [" ".join(random.choices(words, k=random.choice([1, 2, 5, 5, 30, 300]))) for _ in range(150)]
    texts += [None, "", "-- .", "A a", *["be see"] * 20]
    queries = [(1, "a be"), (1, "see see"), (2, "w1 w2 w3 7"), (3, None), (4, "unknown"), (None, "dé xyz")]
    items = spark.createDataFrame([(*q, 0) for q in queries], "item_id int, text string, doc_id int")
    got = {}
    for row in ranked_documents(docs_of(spark, texts), items, most=10, block_chars=block_chars).orderBy("rank").collect():
        got.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(got[row.item_id])
    asked = {1: "a be see", 2: "w1 w2 w3 7", None: "dé xyz"}
    assert got == {item: best_by_hand(texts, query, 10) for item, query in asked.items()}


def test_search_in_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs_of(spark, []), items).collect() == []
    assert ranked_documents(docs_of(spark, ["a"]), items.limit(0)).collect() == []


def test_similar_sets_share_a_key():
    generator = np.random.default_rng(2)
    for size in [4, 5, 6, 8, 9, 15, 40, 200, 1000] * 30:
        own = np.sort(generator.integers(0, 2**64, size, "uint64"))
        gone, new = generator.integers(0, size // 8 + 2, 2)
        other = np.sort(np.append(own[gone:], generator.integers(0, 2**64, new, "uint64")))
        common = size - gone
        if gone + new and 100 * common >= 80 * (size + new):
            assert np.intersect1d(segment_keys(own), segment_keys(other)).size


def test_similar_documents_equal_brute_force(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "One two", "one\ttwo", "one", "é é é é é é", "a b c d e f g h", "a b c d e f g h i"]
    for size in (12, 60, 400):
        base = random.choices(words, k=size)
        for _ in range(25):
            near = list(base)
            for _ in range(random.randint(0, size // 40 + 1)):
                near[random.randrange(size)] = random.choice(words)
            texts.append(" ".join(near + random.choices(words, k=random.choice([0, 0, size // 20]))))
    passage = " ".join(random.choices(words, k=60))
    texts += [passage + " " + " ".join(random.choices(words, k=90)) for _ in range(20)]
    sets = {i: set(shingles((t or "").encode()).tolist()) for i, t in enumerate(texts, 5)}
    assert len(sets[8]) == 1 and sets[8] == sets[9] != sets[10] and len(sets[11]) == 1 and len(sets[12]) == 4
    roots = connected(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs_of(spark, texts, 5).repartition(3)).collect()}
    assert got == {i: (len(sets[i]), roots[i]) for i in sets}
    assert similar_documents(docs_of(spark, [])).collect() == []


def every_repair(turns, at=0, initials="", cost=0, audit="", inserted=0):
    if cost > 3 * len(turns):
        return
    if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from every_repair(turns, at, initials + role, cost + 2, audit + "I", inserted + 1)
    if at < len(turns):
        turn = turns[at]
        yield from every_repair(turns, at + 1, initials, cost + 3, audit + "D")
        if turn.fault not in ("blank", "duplicate"):
            cost += turn.fault == "truncated"
            yield from every_repair(turns, at + 1, initials + turn.initial, cost, audit + "K")
            for role in "ua":
                yield from every_repair(turns, at + 1, initials + role, cost + 2, audit + "R")


def test_cheapest_repair_equals_trying_all():
    random.seed(4)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    for _ in range(300):
        turns = [Turn(random.choice("suuaat "), random.choice(faults)) for _ in range(random.randint(0, 4))]
        assert cheapest_repair(turns) == min(every_repair(turns))


def test_repair_of_hand_made_conversations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "user", "Two"), (2, 5, "assistant", None),
        (3, None, "assistant", "Yes."), (None, 1, "user", "No."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id int, turn int, role string, text string, digest string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id int")
    got = {r.conv_id: r for r in repair_report(table, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    counts = {i: tuple(r)[1:8] for i, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 9, "KDRD"), 3: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert got[1].repaired_sha256 == digest("system:Be kind.\nuser:Hi!\nassistant:Hello. ")
    assert got[2].repaired_sha256 == digest("user:One?\nassistant:Two")
    assert got[3].repaired_sha256 == digest("user:\nassistant:Yes.")
    assert got[9].repaired_sha256 == digest("")
    assert repair_report(table.limit(0)).collect() == []
