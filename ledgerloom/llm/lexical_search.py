"""Ranked search by words over documents grouped by length.

The score of a document depends on its length only through a whole number, its
normaliser. Documents with the same normaliser form a stratum, in which a word that
occurs equally often in two documents adds the same to both scores, so this impact is
worked out once per count. Postings are sorted by count, and the first one of each word
bounds what any document of the stratum can score. A query visits the strata from the
highest bound down and stops when no bound reaches its worst result so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.decontamination import words_of
from ledgerloom.llm.storage import stored

RESULTS = 50
BLOCK_CHARS = 4_000_000
STRATUM_DOCS = 1_000_000
POSTINGS_AT_ONCE = 4_000_000
# How strongly a document's length counts, in percent, and how soon repeats of a word
# stop counting, in hundredths.
LENGTH_PERCENT = 50
SATURATION = 20


def _counted(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The length of each text in words, and how often the searched terms occur."""
    for batch in batches:
        lengths, found, counts = [], [], []
        for text in batch.column(1):
            words = words_of(text.as_py())
            held = Counter(filter(terms.__contains__, words))
            lengths.append(len(words))
            found.append([terms[word] for word in held])
            counts.append(list(held.values()))
        columns = [batch.column(0), pa.array(lengths, "int64"), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Results:
    """The best documents of one query so far, best first, equal scores by id."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids = np.empty(0, "int64"), np.empty(0, "int64")

    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        best = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[best], ids[best]


class Strata:
    """An index of some documents: postings by stratum, then term, then falling count."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        self.ids = ids
        norm, doc = np.repeat(norms, sizes), np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-counts, terms, norm))
        norm, terms, counts, self.doc = norm[order], terms[order], counts[order], doc[order]
        new = np.append(True, norm[1:] != norm[:-1])[: len(norm)]
        run = new | np.append(True, terms[1:] != terms[:-1])[: len(norm)]
        step = np.flatnonzero(run | np.append(True, counts[1:] != counts[:-1])[: len(norm)])
        impacts = weights[terms[step]] * (1_000_000_000 * counts[step] // (1000 * counts[step] + SATURATION * norm[step]))
        self.impacts = np.repeat(impacts, np.diff(np.append(step, len(norm))))
        self.starts = np.flatnonzero(run)
        self.ends = np.append(self.starts[1:], len(norm))
        self.stratum = (np.cumsum(new) - 1)[self.starts]
        self.by_term = np.argsort(terms[self.starts], kind="stable")
        self.terms = terms[self.starts][self.by_term]

    def search(self, terms: np.ndarray, results: Results) -> None:
        """Adds what ``terms`` find here to ``results``."""
        runs = self.by_term[_spans(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right"))]
        runs.sort()
        stratum = self.stratum[runs]
        first = np.flatnonzero(np.append(True, stratum[1:] != stratum[:-1])[: len(runs)])
        if not len(first):
            return
        bounds = np.add.reduceat(self.impacts[self.starts[runs]], first)
        last = np.append(first[1:], len(runs))
        for at in np.argsort(-bounds, kind="stable"):
            if bounds[at] < results.least():
                break
            visited = runs[first[at] : last[at]]
            places = _spans(self.starts[visited], self.ends[visited])
            docs = self.doc[places]
            low = docs.min()
            scores = np.zeros(docs.max() - low + 1, "int64")
            np.add.at(scores, docs - low, self.impacts[places])
            results.add(scores, self.ids[low : low + len(scores)])


def _search(batches: Iterator[pa.RecordBatch], queries: list[tuple], weights: np.ndarray, most: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The best documents of a task's strata for each query. The rows come sorted by
    normaliser; a bounded number of postings is indexed at a time."""
    results = [Results(most) for _ in queries]

    def visit(parts: list[tuple]) -> None:
        index = Strata(*(np.concatenate(column) for column in zip(*parts, strict=True)), weights)
        for (_, terms), found in zip(queries, results, strict=True):
            index.search(terms, found)

    waiting: list[tuple] = []
    for batch in batches:
        ids, norms, terms, counts = batch.columns
        waiting.append((ids.to_numpy(), norms.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy().astype("int64")))
        if sum(len(part[3]) for part in waiting) > POSTINGS_AT_ONCE:
            visit(waiting)
            waiting = []
    if waiting:
        visit(waiting)
    for (item, _), found in zip(queries, results, strict=True):
        items = pa.array([item] * len(found.ids), id_type)
        yield pa.RecordBatch.from_arrays([items, pa.array(found.ids), pa.array(found.scores)], ["item_id", "doc_id", "score"])


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id_col: str = "doc_id",
    doc_text_col: str = "text",
    id_col: str = "item_id",
    text_col: str = "text",
    most: int = RESULTS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``most`` best documents of each query: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, a positive whole number; equal scores go by id.

    A query is the set of words of all rows with its id. Null texts have no words, and
    queries or documents without words find nothing and are not found. Documents without
    an id count in the statistics but are not returned, repeated ones are ranked each by
    itself, and other columns are ignored. Document ids are whole numbers.

    Queries are searched for in blocks of about ``block_chars`` characters, so neither
    the driver nor a task holds more than one block. Each block reads all documents.
    """
    id_type = queries.schema[id_col].dataType
    items = queries.select(F.col(id_col).alias("item_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    texts = docs.select(F.col(doc_id_col).cast("long").alias("doc_id"), F.col(doc_text_col).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = []
    for block in range(blocks):
        wanted: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(row.item_id, set()).update(words_of(row.text))
        terms = {word: number for number, word in enumerate(sorted(set().union(*wanted.values())))}
        counted = stored(
            texts.mapInArrow(partial(_counted, terms=terms), "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")
        )
        n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.full(len(terms), 0, "int64")
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        asked = [(item, np.array(sorted(terms[word] for word in words), "int64")) for item, words in wanted.items() if words]
        norm = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {n_docs}L) div {n_words}L").alias("norm")
        part = F.pmod(F.xxhash64("doc_id"), F.lit(1 + n_docs // STRATUM_DOCS))
        strata = (
            counted.where("doc_id is not null and size(terms) > 0")
            .select("doc_id", norm, "terms", "counts")
            .repartition(tasks, "norm", part)
            .sortWithinPartitions("norm")
        )
        search = partial(_search, queries=asked, weights=weights, most=most, id_type=to_arrow_type(id_type))
        found.append(stored(strata.mapInArrow(search, f"item_id {id_type.simpleString()}, doc_id long, score long")))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
