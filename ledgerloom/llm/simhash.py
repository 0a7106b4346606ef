"""SimHash near-duplicates, found through a Golay code.

Two 64-bit fingerprints that differ in at most three bits agree in one of four
16-bit blocks, and of the other 48 bits one half holds at most one difference.
The perfect Golay code maps each 23-bit word to the one codeword within three
bits. A word's keys are the codewords of itself and of its 23 neighbours, one or
six in all, so words one bit apart always share a key. An agreeing block plus
such a key selects the candidates; their whole fingerprints are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.links import classes, near_links, sharing_keys
from ledgerloom.llm.storage import stored

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1).astype("int64")
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides x^23 - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1)
    starts = np.append(0, ends)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)])
    places = np.frombuffer(hashes, "uint8").reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(starts)).tobytes(), signed=True)


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each 23-bit word modulo the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


def _errors() -> np.ndarray:
    """By remainder, the one pattern of up to three bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    errors = np.zeros(2048, "int64")
    errors[_remainders(patterns)] = patterns
    return errors


def code_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word a row of 24 codeword numbers, with repeats: those
    that the word and its neighbours decode to."""
    flips = np.append(0, 1 << np.arange(23))
    rest = _remainders(words)[:, None] ^ _remainders(flips)
    return (words[:, None] ^ flips ^ _errors()[rest]) >> 11


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the positions of their fingerprints. Any two fingerprints at most
    three bits apart have a key in common."""
    keys, owners = [], []
    blocks = [(prints >> shift) & 0xFFFF for shift in (0, 16, 32, 48)]
    for exact in range(4):
        x, y, z = (b for i, b in enumerate(blocks) if i != exact)
        for half, word in enumerate((x | (y & 0x7F) << 16, z | (y >> 9) << 16)):
            codes = np.sort(code_keys(word), axis=1)
            new = np.append(np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1], axis=1)
            table = ((2 * exact + half) << 16 | blocks[exact])[:, None] << 12
            keys.append((table | codes)[new])
            owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 2000):
            keys, owners = fingerprint_keys(part := prints[at : at + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners])], ["key", "item"])


def _few_bits(values: list, at: int, others: np.ndarray) -> np.ndarray:
    prints = np.array(values, "int64").view("uint64")
    return np.bitwise_count(prints[others] ^ prints[at]) <= MAX_BITS


def near_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the least id reachable over links of at most three
    differing bits.

    Null and wordless texts have fingerprint zero and are linked like any other.
    Null ids never name a component unless it has no other. Repeated rows give
    repeated results, other columns are ignored, and no rows give no rows.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), _fingerprints(shingle_words)(text_col).alias("item")))
    keys = rows.select("item").distinct().mapInArrow(_keyed, "key long, item long")
    shared = stored(sharing_keys(keys))
    linked = classes(near_links(shared, _few_bits))
    placed = rows.join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("item"), 16, "0")).alias("fingerprint"), "component_id"
    )
