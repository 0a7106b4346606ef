"""Shared steps of the similarity joins: find items that share a key, link the
near ones, and join links into classes.

None of them lists all pairs of a group: a group yields only as many links as
connect its near items, so a class of n items costs fewer than n links per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

Near = Callable[[list, int, np.ndarray], np.ndarray]
MOST_TOGETHER = 64


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers, each mapped to another one that looks random."""
    out = numbers.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ out >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and item, one per pair, if the key has another item.
    The newest row waits until its successor is known."""
    key = item = np.empty(0, "int64")
    met = False
    for batch in batches:
        key = np.concatenate([key, batch.column(0).to_numpy()])
        item = np.concatenate([item, batch.column(1).to_numpy()])
        if not len(key):
            continue
        new = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))
        key, item = key[new], item[new]
        same = key[1:] == key[:-1]
        before, after = np.append(met, same), np.append(same, False)
        chosen = (before | after)[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[:-1][chosen]), pa.array(item[:-1][chosen])], ["key", "item"]
        )
        key, item, met = key[-1:], item[-1:], before[-1]
    if met:
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(item)], ["key", "item"])


def sharing_keys(rows: DataFrame) -> DataFrame:
    """The distinct ``(key, item)`` rows, both long, whose key has several items."""
    dealt = rows.repartition("key").sortWithinPartitions("key", "item")
    return dealt.mapInArrow(_with_partner, "key long, item long")


def _forest(values: list, near: Near) -> Iterator[tuple[int, int]]:
    """Index pairs that connect what ``near``, a symmetric relation, links directly or
    through others. Each round compares the values reached last with those left, taking one
    by one the side that has fewer. If ``near`` can compare ``many`` at once, it gets more of
    them together for as long as few are found."""
    many = getattr(near, "many", None)
    left = np.arange(len(values))
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            before, joined = left, np.zeros(len(values), bool)
            outward = len(reached) <= len(left)
            some, others = (reached, left) if outward else (left, reached)
            start, size = 0, 1
            while start < len(some) and len(others):
                block = some[start : start + size]
                start += size
                found = many(values, block, others) if many else near(values, block[0], others)[None]
                hits = found.any(axis=0 if outward else 1)
                if outward:
                    yield from zip(block[found.argmax(axis=0)[hits]], others[hits], strict=True)
                    joined[others[hits]] = True
                    others = others[~hits]
                else:
                    yield from zip(others[found.argmax(axis=1)[hits]], block[hits], strict=True)
                    joined[block[hits]] = True
                if many:
                    size = min(2 * size, MOST_TOGETHER) if not outward or 8 * hits.sum() <= len(others) else 1
            left = before[~joined[before]]
            reached = before[joined[before]]


def _links_in_blocks(batches: Iterator[pa.RecordBatch], near: Near) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for _, block in groupby(rows, key=lambda row: row[:3]):
        values = {name: value for *_, name, value in block}
        names = list(values)
        if pairs := list(_forest(list(values.values()), near)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[p[side]] for p in pairs]) for side in (0, 1)], ["a", "b"]
            )


def near_links(
    rows: DataFrame, near: Near, values: DataFrame | None = None, weight: str = "1", block: int = 2000
) -> DataFrame:
    """Links ``(a, b)`` that connect all near items which share a key.

    ``rows`` has ``key`` and ``item``. ``values`` gives the ``name`` and the ``value``
    of each item, by default the item itself. ``near(values, i, others)`` tells which
    of the other indexes are near value ``i``; links hold names.

    A key whose rows weigh more than ``block`` is dealt into blocks, and each pair of
    its blocks is compared by a task of its own, so no task holds more than about two
    blocks of a key. Only ids are counted and dealt; values join them once.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.sum(F.expr(weight)) / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    mine, other = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        rows.join(sizes.where("n > 1"), "key")
        .select("key", "item", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", F.least("mine", other).alias("low"), F.greatest("mine", other).alias("high"), "item")
    )
    if values is None:
        dealt = dealt.select("key", "low", "high", F.col("item").alias("name"), F.col("item").alias("value"))
    else:
        dealt = dealt.join(values, "item").select("key", "low", "high", "name", "value")
    kind = dealt.schema["name"].dataType.simpleString()
    return (
        dealt.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(partial(_links_in_blocks, near=near), f"a {kind}, b {kind}")
    )


def _towards_least(links: DataFrame) -> DataFrame:
    """One round of the alternating star method on links with ``a > b``: larger
    neighbours of a node, then smaller ones, move to its least neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return small.select("a", F.col("m").alias("b")).union(small.where("b > m").select("b", "m")).distinct()


def classes(links: DataFrame) -> DataFrame:
    """The connected components of ``links``: ``item`` and ``root``, the least
    item of its class, for each linked item but the roots themselves."""
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        links = stored(_towards_least(links))
    return links.select(F.col("a").alias("item"), F.col("b").alias("root"))
