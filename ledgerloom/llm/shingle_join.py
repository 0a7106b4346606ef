"""Near-duplicates by the Jaccard similarity of word shingles, found by parity sketches.

A parity sketch flips one bit per shingle, so shingles that two texts share cancel out
and the bits that still differ are at most as many as the shingles that do. Texts of
about the same size use the same long sketch, cut into more segments than similar texts
can differ in. At least one segment then agrees, and it is the key under which they
meet. Short sketches of the whole sets rule out most other meetings; the sets of those
that are left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.links import classes, mixed, near_links
from ledgerloom.llm.storage import stored

SHINGLE_WORDS = 5
PERCENT = 80
ROWS_PER_BATCH = 200_000
BLOCK_SHINGLES = 4_000_000


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes. A text with fewer
    words than a shingle is one by itself; a text without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, "uint64")
    width = min(width, len(words))
    codes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype("uint64")
    n = len(words) - width + 1
    hashes = np.full(n, width, "uint64")
    for at in range(width):
        hashes = mixed(hashes + codes[at : at + n])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _identity(hashes: np.ndarray) -> int:
    """A signed 64-bit number that stands for a set of shingles."""
    return int(mixed(hashes.sum(keepdims=True) + np.uint64(len(hashes))).view("int64")[0])


def most_differing(sizes, percent: int):
    """How many shingles two similar sets may not share, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The two bands in which a set looks for similar ones, each as the number of its
    first size and its segments: its own band, for sets up to its size, and the next
    one. A band is so wide that a set similar to one in it is there or in the one below.
    Bands where only equal sets are similar are left out."""
    start = 1
    while (following := max(start + 1, -(-100 * start // percent))) <= size:
        start = following
    bands = []
    for start in (start, following):
        following = max(start + 1, -(-100 * start // percent))
        differing = most_differing(2 * (following - 1), percent)
        if differing:
            # Spare segments make it unlikely that all which agree are empty.
            bands.append((start, differing, differing + differing // 6 + 6))
    return bands


def segment_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The keys of a set of shingles. Any two similar, unequal sets have one in common.

    A segment is so long that its flipped bits are kept as a hash of their places.
    Empty segments give keys only if so many are empty that all agreeing ones may be."""
    keys = []
    for band, differing, segments in size_bands(len(hashes), percent):
        segment = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        flipped = np.bitwise_xor.reduceat(mixed(hashes), starts)
        places = segment[starts]
        if len(starts) <= differing:
            empty = np.setdiff1d(np.arange(segments, dtype="uint64"), places)
            places, flipped = np.append(places, empty), np.append(flipped, np.zeros(len(empty), "uint64"))
        keys.append(mixed(flipped + mixed(places + np.uint64(band << 32))))
    return np.concatenate(keys) if keys else np.empty(0, "uint64")


def _sketch(hashes: np.ndarray) -> bytes:
    """The size of a set and a short parity sketch of at least one bit per shingle."""
    bits = 1 << max(6, len(hashes).bit_length())
    flipped = np.bincount((hashes & np.uint64(bits - 1)).view("int64"), minlength=bits) & 1
    return len(hashes).to_bytes(8, "little") + np.packbits(flipped.astype("uint8")).tobytes()


def _described(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, sizes, sketches = [], [], []
        for text in batch.column(2):
            found = shingles(text.as_py(), width)
            items.append(_identity(found))
            sizes.append(len(found))
            sketches.append(_sketch(found))
        columns = [*batch.columns[:2], pa.array(items, "int64"), pa.array(sizes, "int64"), pa.array(sketches, "binary")]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "item", "n_shingles", "sketch"])


def _keyed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``key`` and ``item`` of each set, once per task however often it occurs."""
    seen: set[int] = set()
    keys: list[np.ndarray] = []
    items: list[int] = []

    def rows() -> pa.RecordBatch:
        owners = np.repeat(np.array(items, "int64"), [len(k) for k in keys])
        both = [pa.array(np.concatenate([*keys, np.empty(0, "uint64")]).view("int64")), pa.array(owners)]
        keys.clear()
        items.clear()
        return pa.RecordBatch.from_arrays(both, ["key", "item"])

    waiting = 0
    for batch in batches:
        for text in batch.column(0):
            found = shingles(text.as_py(), width)
            item = _identity(found)
            if len(found) and item not in seen:
                seen.add(item)
                keys.append(segment_keys(found, percent))
                items.append(item)
                waiting += len(keys[-1])
            if waiting > ROWS_PER_BATCH:
                yield rows()
                waiting = 0
    yield rows()


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of items that share a key, each named by its least item, from rows
    sorted by key and item. Only the last row of a batch is remembered."""
    last_key, name, before = None, 0, 0
    for batch in batches:
        key, item = (column.to_numpy() for column in batch.columns)
        if not len(key):
            continue
        new = np.append(key[0] != last_key, key[1:] != key[:-1])
        names = np.append(name, item[new])[np.cumsum(new)]
        previous = np.append(before, item[:-1])
        other = item != names
        # The first other item of a set brings the one that names it along.
        opening = other & (previous == names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(names[other], names[opening])), pa.array(np.append(item[other], names[opening]))],
            ["key", "item"],
        )
        last_key, name, before = key[-1], names[-1], item[-1]


class _CloseSketches:
    """Tells which sketches differ in few enough bits for their sets to be similar."""

    def __init__(self, percent: int):
        self.percent = percent
        self.values: list[bytes] | None = None

    def __call__(self, values: list[bytes], at: int, others: np.ndarray) -> np.ndarray:
        if values is not self.values:
            self.values = values
            self.sizes = np.array([int.from_bytes(value[:8], "little") for value in values])
            self.length = min(map(len, values)) - 8
            # A longer sketch folds into a shorter one, as places are counted modulo its length.
            folded = (np.frombuffer(value, "uint8", offset=8).reshape(-1, self.length) for value in values)
            self.bits = np.array([np.bitwise_xor.reduce(rows).view("uint64") for rows in folded])
        differing = np.bitwise_count(self.bits[others] ^ self.bits[at]).sum(axis=1)
        return differing <= most_differing(self.sizes[others] + self.sizes[at], self.percent)


def _similar(values: list[bytes], at: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which sets share enough of their shingles with one of them."""
    own = np.frombuffer(values[at], "uint64")
    sets = [np.frombuffer(values[i], "uint64") for i in others]
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    held = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    common = np.add.reduceat(held.astype("int64"), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (sizes + len(own) - common)


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py(), width) for text in batch.column(0)]
        names = pa.array([_identity(s) for s in sets], "int64")
        yield pa.RecordBatch.from_arrays([names, names, pa.array([s.tobytes() for s in sets], "binary")], ["item", "name", "value"])


def _groups(links: DataFrame) -> DataFrame:
    """``key`` and ``item`` for all members of each class of ``links``."""
    return classes(links).select(F.col("root").alias("key"), F.explode(F.array("item", "root")).alias("item")).distinct()


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of the text)
    and ``component_id``, the least id reachable over pairs of documents that share at
    least ``percent`` of all their shingles.

    Texts with the same shingles are similar. Null and wordless texts have none and are
    similar to nothing, not even to each other. Null ids never name a component unless it
    has no other. Repeated rows give repeated results, other columns are ignored, and no
    rows give no rows. Sets are told apart by 64-bit hashes.
    """
    text = F.col(text_col).cast("binary")
    text_key = F.xxhash64(text)
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text_key.alias("text_key"), text.alias("text")).mapInArrow(
            partial(_described, width=shingle_words),
            f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, item long, n_shingles long, sketch binary",
        )
    )
    keys = docs.select(text.alias("text")).mapInArrow(
        partial(_keyed, width=shingle_words, percent=percent), "key long, item long"
    )
    dealt = keys.repartition("key").sortWithinPartitions("key", "item")
    met = stored(dealt.mapInArrow(_meetings, "key long, item long").distinct())
    sketches = rows.join(met.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.first("sketch").alias("value"))
    close = stored(_groups(near_links(met, _CloseSketches(percent), sketches.withColumn("name", F.col("item")))))

    sizes = rows.select("item", "n_shingles", "text_key").join(close.select("item").distinct(), "item")
    wanted = stored(sizes.groupBy("item").agg(F.first("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key")))
    texts = docs.select(text.alias("text"), text_key.alias("text_key")).join(wanted.select("text_key"), "text_key", "left_semi")
    sets = texts.dropDuplicates(["text_key"]).select("text").mapInArrow(
        partial(_whole_sets, width=shingle_words), "item long, name long, value binary"
    )
    linked = classes(
        near_links(close.join(wanted, "item"), partial(_similar, percent=percent), sets, "n_shingles", BLOCK_SHINGLES)
    )
    placed = rows.select("doc_id", "item", "n_shingles").join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    return placed.join(stored(least.where("n > 1")), "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
