"""Benchmark passages in documents, found by Wu-Manber search over words.

All windows of the benchmark that have the same number of words are searched for
together. The last two words below the search position tell how far it may jump;
only where they end some window is a short list of windows compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

WINDOW_WORDS = 10
BLOCK_CHARS = 4_000_000
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_ASCII = bytes(b if b in _LETTERS else 32 for b in bytes(range(128)).lower())
_WORD_BYTES = _ASCII + bytes(range(128, 256))
_HITS = pa.schema([("digest", pa.binary()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
Words = list[bytes]


def words_of(text: str | None) -> Words:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows(NamedTuple):
    """The search tables for all windows of one length."""

    length: int
    block: int
    jumps: dict[tuple[bytes, ...], int]
    endings: dict[tuple[bytes, ...], list[tuple[int, int]]]


def search_tables(items: list[Words], window_words: int = WINDOW_WORDS) -> list[Windows]:
    """Tables by window length. An item with fewer words than a window is one
    window by itself; an item without words has none."""
    tables: dict[int, Windows] = {}
    for number, words in enumerate(items):
        if not words:
            continue
        length = min(window_words, len(words))
        block = min(2, length)
        table = tables.setdefault(length, Windows(length, block, {}, {}))
        for start in range(len(words) - length + 1):
            for end in range(block, length + 1):
                tail = tuple(words[start + end - block : start + end])
                table.jumps[tail] = min(table.jumps.get(tail, length), length - end)
            table.endings.setdefault(tail, []).append((number, start))
    return list(tables.values())


def occurrences(words: Words, items: list[Words], table: Windows) -> Iterator[tuple[int, int]]:
    """The start of each occurrence of a window, and the number of its item."""
    length, block, jumps, endings = table
    furthest, end = length - block + 1, length
    while end <= len(words):
        tail = tuple(words[end - block : end])
        jump = jumps.get(tail, furthest)
        if not jump:
            here = words[end - length : end]
            for number, start in endings[tail]:
                if items[number][start : start + length] == here:
                    yield end - length, number
        end += jump or 1


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple], window_words: int) -> Iterator[pa.RecordBatch]:
    """The texts that hold windows of these items: the words hit and the ids."""
    ids = [None if i is None else str(i) for i, _ in items]
    texts = [words_of(text) for _, text in items]
    tables = search_tables(texts, window_words)
    for batch in batches:
        rows = []
        for digest, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words, hit, found = words_of(text), set(), set()
            for table in tables:
                for start, number in occurrences(words, texts, table):
                    hit.update(range(start, start + table.length))
                    found.add(ids[number])
            if hit:
                rows.append({"digest": digest, "hit": sorted(hit), "items": sorted(found - {None})})
        yield pa.RecordBatch.from_pylist(rows, _HITS)


def _word_count():
    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        return pd.Series([len(words_of(text)) for text in column], dtype="int64")

    return count


def _union(arrays: str) -> Column:
    """The distinct elements of all arrays of a group. Equal arrays count once."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_text_col: str = "text",
    id_col: str = "item_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a column ``found``, what of the benchmark occurs in each text:
    a struct of ``n_words``, ``n_hit`` (words inside an occurring window) and
    ``items`` (ids as sorted strings).

    The benchmark is searched for in blocks of about ``block_chars`` characters.
    The hits of a block are written before the next one is read, so neither the
    driver nor a task holds more than one block. Null texts have no words. Items
    without an id count as hits but are not listed; an empty benchmark hits nothing.
    """
    items = benchmark.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    digest = F.unhex(F.md5(doc_text_col))
    texts = docs.select(digest.alias("digest"), F.col(doc_text_col).alias("text")).where("text is not null")
    hits = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        search = partial(_search, items=[tuple(row) for row in rows], window_words=window_words)
        hits.append(stored(texts.mapInArrow(search, "digest binary, hit array<int>, items array<string>")))
    found = reduce(DataFrame.union, hits).groupBy(F.col("digest").alias("__digest")).agg(
        F.size(_union("hit")).cast("long").alias("__n_hit"), F.sort_array(_union("items")).alias("__items")
    )
    joined = docs.join(stored(found), digest == F.col("__digest"), "left")
    return joined.select(
        *(docs[name] for name in docs.columns),
        F.struct(
            _word_count()(doc_text_col).alias("n_words"),
            F.coalesce("__n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("__items", F.array().cast("array<string>")).alias("items"),
        ).alias("found"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and whose."""
    found = contamination(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.items").alias("item_ids"),
    )
