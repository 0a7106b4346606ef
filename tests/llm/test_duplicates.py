"""Exact, near and line duplicates against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm import line_dedup
from ledgerloom.llm.exact_dedup import exact_duplicates, frequent_digests
from ledgerloom.llm.line_dedup import LinePairs, repeated_lines, within_edits, without_repeated_lines
from ledgerloom.llm.links import classes, near_links
from ledgerloom.llm.simhash import fingerprint, fingerprint_keys, near_documents

DOCS = "doc_id long, text string, source string, item string, row string"


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "s", "x", "y") for i, t in enumerate(texts, first)], DOCS)


def connected(items, near):
    roots = {i: i for i in items}
    for a, b in combinations(items, 2):
        if near(a, b):
            old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
            roots = {i: new if r == old else r for i, r in roots.items()}
    return roots


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["a", "b", None, "", "a", "A", "a ", "é" * 9000] + ["hot"] * 40
    got = {r.doc_id: r for r in exact_duplicates(docs_of(spark, texts), counters=3).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5 and sorted(r.keep_id or 0 for r in got if r.kept) == [0, 1]
    assert exact_duplicates(docs_of(spark, [])).collect() == []


def test_frequent_digests_are_few_and_complete(spark):
    random.seed(3)
    keys = ["hot"] * 300 + ["warm"] * 200 + [str(random.random()) for _ in range(500)]
    random.shuffle(keys)
    rows = spark.createDataFrame([(k.encode(),) for k in keys], "digest binary").repartition(5)
    found = {bytes(r.digest) for r in frequent_digests(rows, 19).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 20


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tsat on THE mat the cat sat Ünder it"
    words = "the cat sat on the mat the cat sat Ünder it".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == expected
    assert fingerprint("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(" \n") == fingerprint(None) == 0


def test_close_fingerprints_share_a_key():
    random.seed(4)
    prints = [random.getrandbits(64) for _ in range(500)]
    moved = [p ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 3))) for p in prints]
    keys = []
    for side in (prints, moved):
        found, owners = fingerprint_keys(np.array(side, "uint64").view("int64"))
        keys.append([set(found[owners == i]) for i in range(len(side))])
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_near_documents_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    base = [random.choice(words) for _ in range(900)]
    texts = [None, "", " ", "one", "one"] + [" ".join(base)]
    for _ in range(40):
        near = list(base)
        near[random.randrange(900)] = random.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(random.sample(words, 30)) for _ in range(20)]
    docs = docs_of(spark, texts, first=10).repartition(4)
    prints = {i: fingerprint(t) % 2**64 for i, t in enumerate(texts, 10)}
    roots = connected(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_documents(docs).collect()}
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert len(set(roots.values())) < len(texts) - 10
    assert near_documents(docs_of(spark, [])).collect() == []


def test_links_of_split_groups_and_long_chains(spark):
    def near(values, at, others):
        return np.abs(np.array(values)[others] - values[at]) == 1

    rows = spark.range(300).selectExpr("1L as key", "id as item")
    links = near_links(rows, near, block=50)
    assert links.count() < 300 * 12
    assert {(r.item, r.root) for r in classes(links).collect()} == {(i, 0) for i in range(1, 300)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_equals_the_full_table():
    random.seed(6)
    for _ in range(3000):
        a = "".join(random.choices("ab", k=random.randint(0, 12)))
        b = "".join(c for c in a if random.random() > 0.1) + random.choice(["", "a", "bb"])
        assert [within_edits(a, b, m) for m in (1, 2, 3)] == [distance(a, b) <= m for m in (1, 2, 3)]


def test_many_pairs_at_once_equal_single_ones():
    random.seed(8)
    for size, letters in [(0, "ab"), (3, "ab"), (12, "ab"), (60, "abc é"), (300, "abcdef😀"), (1200, "abcdefgh")] * 12:
        line = "".join(random.choices(letters, k=size))
        others = []
        for _ in range(40):
            other = list(line)
            for _ in range(random.randint(0, size // 30 + 4)):
                at = random.randint(0, len(other))
                other[at : at + random.randint(0, 2)] = random.choices(letters + "x", k=random.randint(0, 2))
            others.append("".join(other))
        most = np.array([random.randint(1, max(3, size // 40)) for _ in others])
        keep = [i for i, other in enumerate(others) if abs(len(other) - size) <= most[i]]
        others, most = [others[i] for i in keep], most[keep]
        if others:
            lines = [line, *others]
            left, right = np.array([(i % 3, i) for i in range(1, len(lines))]).T
            keep = np.abs(np.array([len(lines[i]) - len(lines[j]) for i, j in zip(left, right, strict=True)])) <= most
            left, right, most = left[keep], right[keep], most[keep]
            if len(left):
                assert LinePairs(lines).within(left, right, most).tolist() == [
                    within_edits(lines[i], lines[j], int(m)) for i, j, m in zip(left, right, most, strict=True)
                ]


def test_repeated_lines_equal_brute_force(spark):
    random.seed(7)
    lines = ["".join(random.choices("abcdefgh 😀", k=random.randint(18, 40))) for _ in range(12)]

    def changed(line):
        place = random.randrange(len(line))
        return random.choice([line, line[:place] + "#" + line[place:], line[:place] + line[place + 1 :], line[:place] + "##" + line[place + 3 :]])

    texts = ["\n".join([*(changed(random.choice(lines)) for _ in range(4)), "short", ""]) for _ in range(40)] + [None, ""]
    places = {(d, n): line for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line}

    def near(a, b):
        a, b = places[a], places[b]
        return a == b or min(len(a), len(b)) >= 20 and distance(a, b) <= 2

    firsts = connected(sorted(places), near)
    expected = {}
    for place, first in firsts.items():
        if place != first:
            expected.setdefault(place[0], []).append((place[1], first[0]))
    docs = docs_of(spark, texts).repartition(3)
    got = {r.doc_id: [tuple(x) for x in r.repeats] for r in repeated_lines(docs).collect()}
    assert got == {d: sorted(found) for d, found in expected.items()}
    clean = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert clean[40].text is None and clean[0].row == "y" and len(clean) == len(texts)
    for d, text in enumerate(texts[:40]):
        gone = {n for n, _ in expected.get(d, []) if len(places[d, n]) >= 20}
        assert clean[d].text == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)


def test_long_lines_may_differ_by_more_edits(spark):
    random.seed(7)
    words = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(500)]
    texts, expected = [], {}
    for size in (119, 120, 121, 160, 333, 800, 1200, 5000):
        line = " ".join(random.choices(words, k=size))[:size]
        most = max(2, size // 40)
        # Evenly spread replacements leave the shortest unchanged runs.
        places = [(i + 1) * size // (most + 2) for i in range(most + 1)]
        near, far = list(line), list(line)
        for place in places[:most]:
            near[place] = "#"
        for place in places:
            far[place] = "%"
        half = size // 2
        longer = line[:half] + "+" * most + line[half:]
        first = len(texts)
        texts += [line, "".join(near), "".join(far), longer]
        expected |= {first + 1: first, first + 3: first}
    one_word = " ".join(random.choices(words, k=130))
    expected[len(texts) + 1] = len(texts)
    texts += [one_word, one_word.replace(one_word.split()[60], "replacement", 1)]
    got = {r.doc_id: r.repeats[0].first_doc_id for r in repeated_lines(docs_of(spark, texts)).collect()}
    assert got == expected


def meetings(lines):
    """How many rows the sets of lines that meet have."""
    texts = pa.RecordBatch.from_arrays([pa.array(lines)], ["text"])
    keys = pa.Table.from_batches(line_dedup._segments(iter([texts]), 2, 20)).sort_by([("key", "ascending"), ("item", "ascending")])
    return sum(len(found) for found in line_dedup._meetings(iter(keys.combine_chunks().to_batches())))


def test_long_lines_meet_only_where_more_than_a_phrase_agrees():
    random.seed(10)

    def noise(size):
        return "".join(random.choices("abcdefghijklmnop", k=size))

    lines = [noise(200) + "under these terms " + noise(200) for _ in range(40)]
    assert meetings(lines) == 0
    for line in lines:
        for gap in (41, 60, 400):
            near = "".join("#" if at % gap == gap - 1 else char for at, char in enumerate(line))
            assert meetings([line, near]) > 0
            assert meetings([line, near.replace("#", "")]) > 0


def test_lines_of_documents_without_id_stay(spark):
    line = "the same long line in all of them"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line)], "doc_id long, text string")
    assert [r.text for r in without_repeated_lines(docs).collect()] == [line] * 3
    assert repeated_lines(docs_of(spark, [])).collect() == []
