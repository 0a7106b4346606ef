"""Rows that are alone with their key, told from the others without shuffling them.

Only a hash of each key is shuffled and counted.  Hashes that occur several times are marked
in a table of bits that goes to every task, so rows without a mark are known to be alone
where they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each word marks 64 hashes, and the table never holds more words than this. Keys that share
# a mark by chance are treated as repeated, which costs a shuffle but changes no result.
WORDS = 1 << 19


def split_repeated(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` no other row has, and all others with few
    of the former among them. Rows with equal keys, NULLs included, are in the same part.

    ``rows`` is read three times, so it should be a stored table."""
    word = F.pmod("_hash", F.lit(WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("_hash", 58).cast("int"))
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_hash").count().filter("count > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = hashed.join(F.broadcast(marks), word == F.col("_word"), "left")
    others = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.filter(~others).select(*rows.columns), marked.filter(others).select(*rows.columns)
