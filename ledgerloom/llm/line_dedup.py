"""Removal of lines that repeat across documents, exactly or within a few edits.

Longer lines may differ by more edits. A short line is cut into one segment more
than the edits allowed, so a line within reach contains at least one segment
unchanged. Each line looks up the places where the segments of lines of its own
or a slightly smaller length could lie. Long lines within reach share a run of
characters that no edit touches; of every run that long, both pick the same
substring, the one with the least hash. The run also reaches some characters beyond
the substring on one side at least, so lines meet only if those agree too. Lines that
meet are compared by a bit-parallel edit distance that follows only the diagonals
within reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.links import classes, mixed, near_links
from ledgerloom.llm.storage import stored

MAX_EDITS = 2
CHARS_PER_EDIT = 40
GRAM = 16
# How many characters beyond a substring long lines within reach share on one side at least.
CONTEXT = 7
# The low bits of a key hold the contexts on both sides, those of an item its place.
LOW_BITS = 24
SIDE_BITS = 12
PLACE_BITS = 7
SIZE_STEP = 1.03
SEEDED_CHARS = 1 << 17
MIN_CHARS = 20
SEED = 42
BROADCAST_ROWS = 1_000_000
ROWS_PER_BATCH = 200_000
# Up to how many characters times diagonals two lines are compared on all diagonals at once.
MOST_CELLS = 1 << 21
# From how many pairs on it pays to compare them all at once.
TOGETHER = 32


def _shared(a: str, b: str) -> int:
    """The length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "uint32")


def _reaches_end(a: str, b: str, most: int) -> bool:
    """``within_edits`` for ``a`` at least as long as ``b``: how far into ``b`` each diagonal
    leads with one edit more at a time. Equal characters are found for all diagonals at once."""
    size, end = len(b), len(a) - len(b)
    # A path that strays further from both ends needs too many edits.
    origin = (most - end) // 2
    around = np.zeros(len(a) + 2 * origin, "uint32")
    around[origin : origin + len(a)] = _codes(a) + np.uint32(1)
    equal = np.lib.stride_tricks.sliding_window_view(around, size) == _codes(b) + np.uint32(1)
    stops = np.full((len(equal), size + 1), size, "int32")
    stops[:, :-1] = np.where(equal, np.int32(size), np.arange(size, dtype="int32"))
    stops = np.minimum.accumulate(stops[:, ::-1], axis=1)[:, ::-1]
    diagonals = np.arange(len(stops))
    # One more place on both sides stands for diagonals that are never reached.
    reached = np.full(len(stops) + 2, -2)
    reached[origin + 1] = stops[origin, 0]
    for edits in range(1, most + 1):
        if reached[origin + end + 1] == size:
            return True
        low, high = max(0, origin - edits), min(len(stops), origin + edits + 1)
        further = np.maximum(np.maximum(reached[low + 1 : high + 1], reached[low + 2 : high + 2]) + 1, reached[low:high])
        reached[low + 1 : high + 1] = stops[diagonals[low:high], np.minimum(further, size)]
    return bool(reached[origin + end + 1] == size)


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn one
    text into the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    if not b:
        return True
    if len(b) * (most + 1) <= MOST_CELLS:
        return _reaches_end(a, b, most)
    end = _shared(a[::-1], b[::-1])
    # An equal tail longer than the band keeps its lowest diagonal inside both texts.
    tail = "\0" * (most + 1)
    a, b = a[: len(a) - end] + tail, b[: len(b) - end] + tail
    places: dict[str, int] = {}
    for at, char in enumerate(a, most):
        places[char] = places.get(char, 0) | 1 << at
    band = (1 << 2 * most + 1) - 1
    lowest = 1 << 2 * most
    rises, falls, distance = band & -(1 << most), 0, most
    turn = len(a) - most
    for column, char in enumerate(b):
        equal = places.get(char, 0) >> column & band
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & band
        right_up = (falls | ~(diagonal | rises)) & band
        right_down = diagonal & rises
        if column < turn:
            distance += not diagonal & lowest
            if distance > most + len(b) - turn:
                return False
        else:
            row = lowest >> (column - turn + 1)
            distance += bool(right_up & row) - bool(right_down & row)
        rises = (right_down | ~(diagonal >> 1 | right_up)) & band
        falls = diagonal >> 1 & right_up
    return distance <= most


class LinePairs:
    """Compares many pairs of the given lines at once, as ``within_edits`` does one by one.
    The bands of all pairs move together, one 64-bit number per pair, which allows for up
    to 31 edits."""

    def __init__(self, lines: list[str]):
        self.sizes = np.array([len(line) for line in lines])
        chars = np.zeros((len(lines), self.sizes.max() + 32), "uint32")
        chars[np.arange(chars.shape[1]) < self.sizes[:, None]] = np.frombuffer("".join(lines).encode("utf-32-le"), "uint32")
        letters, codes = np.unique(chars, return_inverse=True)
        self.n_letters, self.codes = len(letters), codes.reshape(chars.shape)
        self.columns = np.ascontiguousarray(self.codes.T)

    def within(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each pair of line numbers, whether the lines are within its limit."""
        widest = int(most.max())
        some, owner = np.unique(left, return_inverse=True)
        own, rows = self.codes[some], np.arange(len(some))
        band, lowest, one = np.uint64((1 << 2 * widest + 1) - 1), np.uint64(1 << 2 * widest), np.uint64(1)
        # By line and letter, where the letter stands in the rows of the band.
        window = np.zeros((len(some), self.n_letters), "uint64")
        for row in range(widest):
            window[rows, own[:, row]] |= np.uint64(1 << row + widest + 1)
        pairs, near, first = np.arange(len(left)), np.zeros(len(left), bool), owner * self.n_letters
        # Both lines end in a tail that keeps the lowest diagonal inside.
        turn, end = self.sizes[left] + 1, self.sizes[right] + widest + 1
        rises = np.full(len(left), band & ~np.uint64((1 << widest) - 1))
        falls, distance = np.zeros(len(left), "uint64"), np.full(len(left), widest)
        first_turn, first_end = turn.min(), end.min()
        for column in range(end.max()):
            window >>= one
            if column + widest < own.shape[1]:
                window[rows, own[:, column + widest]] |= lowest
            equal = window.ravel()[first + self.columns[column][right]]
            diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & band
            right_up = (falls | ~(diagonal | rises)) & band
            right_down = diagonal & rises
            step = diagonal & lowest == 0
            if column >= first_turn:
                row = lowest >> np.maximum(column - turn + 1, 0).astype("uint64")
                step = np.where(column < turn, step, (right_up & row != 0).astype(int) - (right_down & row != 0))
            distance += step
            rises = (right_down | ~(diagonal >> one | right_up)) & band
            falls = diagonal >> one & right_up
            ended = column + 1 >= first_end
            if ended:
                done = end == column + 1
                near[pairs[done]] = distance[done] <= most[done]
            # Before the turn a distance never falls, after it by one per column at most.
            if column % 16 == 0 or ended:
                left_over = (end > column + 1) & (distance <= most + end - np.maximum(turn, column + 1))
                if not left_over.all():
                    pairs, first, right, most, turn, end, rises, falls, distance = (
                        values[left_over] for values in (pairs, first, right, most, turn, end, rises, falls, distance)
                    )
                if not len(pairs):
                    break
        return near


@cache
def _cuts(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Where a line of ``length`` may hold a segment of a line up to ``edits``
    shorter: start, end and a number for the other's length and segment."""
    cuts = []
    for shorter in range(min(edits, length - edits - 1) + 1):
        other, parts = length - shorter, edits + 1
        bounds = [other * i // parts for i in range(parts + 1)]
        for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
            # i edits at most lie before a segment that is the first to agree from
            # the left, and the rest of them after it.
            reach = range(
                max(0, start - i, start + shorter - (edits - i)),
                min(length - (end - start), start + i, start + shorter + (edits - i)) + 1,
            )
            cuts += [(at, at + end - start, other * parts + i) for at in reach]
    return cuts


def _window(length: int, edits: int) -> int:
    """How many successive substrings of ``GRAM`` characters lie in the run that a
    long line shares at least with any other long line within reach."""
    shortest = -(-length * CHARS_PER_EDIT // (CHARS_PER_EDIT + 1))
    most = max(edits + 1, shortest // CHARS_PER_EDIT)
    return -(-(CHARS_PER_EDIT - 1) * most // (most + 1)) - GRAM + 1


def _seeds(lines: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first substring with the least hash in each window of substrings: its hash, the
    number of its line, where in the line it starts and hashes of the ``CONTEXT`` characters
    before and after it. Those that reach beyond the line mean nothing."""
    hashes = np.frombuffer("".join(lines).encode("utf-32-le"), "uint32").astype("uint64") + np.uint64(1)
    factor, step = 0x9E3779B97F4A7C15, 1
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
        if step == 4:
            fours = hashes
    hashes = mixed(hashes)
    low = np.uint64((1 << LOW_BITS) - 1)
    # The place in the low bits makes the first of equal substrings the least.
    least = hashes & ~low | np.arange(len(hashes), dtype="uint64") & low
    step = 1
    while 2 * step <= window:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < window:
        least = np.minimum(least[: step - window], least[window - step :])
    sizes = np.array([len(line) for line in lines])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(len(lines)), sizes)[: len(least)]
    new = np.arange(len(least)) + window + GRAM - 1 <= ends[owners]
    new[1:] &= (least[1:] != least[:-1]) | ~new[:-1]
    first = np.flatnonzero(new)
    owners = owners[first]
    at = first + (least[first] - first.astype("uint64") & low).astype("int64")

    def context(start: np.ndarray) -> np.ndarray:
        pair = (fours[np.clip(start + i, 0, len(fours) - 1)] for i in (0, CONTEXT - 4))
        return mixed(mixed(next(pair)) + next(pair))

    return hashes[at], owners, at - (ends - sizes)[owners], context(at - CONTEXT), context(at + GRAM)


def _place(sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """In ``LOW_BITS``, the step of sizes of a long line and the cells of a place in it,
    for lines of this step and of the next. Edits move a place by one cell at most."""
    steps = np.floor(np.log(sizes) / np.log(SIZE_STEP)).astype("int64")
    packed = steps
    for step in (steps, steps + 1):
        packed = packed << PLACE_BITS | places // ((SIZE_STEP ** (step + 1) / CHARS_PER_EDIT).astype("int64") + 1)
    return packed


def _segments(batches: Iterator[pa.RecordBatch], edits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """``key`` and ``item`` of each line. Their low bits are 0 for short lines."""
    digest = xxhash.xxh64_intdigest
    long_from = CHARS_PER_EDIT * (edits + 1)
    high = np.uint64((1 << 64) - (1 << LOW_BITS))
    keys: list[int] = []
    items: list[int] = []
    counts: list[int] = []
    waiting: dict[int, list[str]] = {}
    n_waiting: dict[int, int] = {}

    def batch_of(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(keys.view("int64")), pa.array(owners.view("int64"))]
        return pa.RecordBatch.from_arrays(columns, ["key", "item"])

    def rows() -> pa.RecordBatch:
        batch = batch_of(np.array(keys, "uint64") & high, np.repeat(np.array(items, "uint64") & high, counts))
        for numbers in (keys, items, counts):
            numbers.clear()
        return batch

    def seeded(window: int) -> pa.RecordBatch:
        lines = waiting.pop(window)
        n_waiting.pop(window)
        hashes, owners, places, before, after = _seeds(lines, window)
        sizes = np.array([len(line) for line in lines])[owners]
        names = np.array([digest(line.encode(), SEED) for line in lines], "uint64")[owners]
        # Lines never agree beyond their ends: their names differ.
        before = np.where(places >= CONTEXT, before, names) >> np.uint64(64 - SIDE_BITS)
        after = np.where(places + GRAM + CONTEXT <= sizes, after, names) >> np.uint64(64 - SIDE_BITS)
        found = hashes & high | before << np.uint64(SIDE_BITS) | after
        named = names & high | _place(sizes, places).astype("uint64")
        # Periodic text repeats its substrings, mostly in the same cell.
        new = np.append(True, (found[1:] != found[:-1]) | (named[1:] != named[:-1]))[: len(found)]
        return batch_of(found[new], named[new])

    for batch in batches:
        seen = set()
        for text in batch.column(0):
            for line in (text.as_py() or "").split("\n"):
                if len(line) < min_chars or line in seen:
                    continue
                seen.add(line)
                if len(line) >= long_from:
                    window = _window(len(line), edits)
                    waiting.setdefault(window, []).append(line)
                    n_waiting[window] = n_waiting.get(window, 0) + len(line)
                    if n_waiting[window] > SEEDED_CHARS:
                        yield seeded(window)
                if len(line) < long_from + edits:
                    chars = line.encode("utf-32-le")
                    cuts = _cuts(len(line), edits)
                    keys += [digest(chars[4 * a : 4 * b], number) for a, b, number in cuts]
                    items.append(digest(line.encode(), SEED))
                    counts.append(len(cuts))
            if len(keys) > ROWS_PER_BATCH:
                yield rows()
        yield rows()
    for window in list(waiting):
        yield seeded(window)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur several times."""
    same = values[1:] == values[:-1]
    return (np.append(False, same) | np.append(same, False))[: len(values)]


def _sets(key: np.ndarray, item: np.ndarray) -> pa.RecordBatch:
    """The sets of items that share a key and a context on one side, at about the same place
    of lines of about the same size. A row joins its own cell of sizes and places and the
    next ones, so rows of neighbouring cells meet. A set is named by its least item, so that
    lines which meet under many keys are mostly compared once."""
    several = _repeated(key >> LOW_BITS)
    key, item = key[several], item[several]
    cells, items = [], []
    for side in (0, 1):
        if side:
            # Short lines have met by their keys alone.
            long = item & (1 << LOW_BITS) - 1 > 0
            key, item = key[long], item[long]
            key = key >> LOW_BITS << SIDE_BITS | key & (1 << SIDE_BITS) - 1
            order = np.argsort(key, kind="stable")
            key, item = key[order], item[order]
        text = key if side else key >> SIDE_BITS
        several = _repeated(text)
        text, name, place = mixed(mixed(text[several]) + np.uint64(side)), item[several] >> LOW_BITS, item[several]
        step = (place & (1 << LOW_BITS) - 1) >> 2 * PLACE_BITS
        own, next_own = (place >> bits & (1 << PLACE_BITS) - 1 for bits in (PLACE_BITS, 0))
        for size, at in ((step, own), (step, own + 1), (step + 1, next_own), (step + 1, next_own + 1)):
            cells.append(mixed(mixed(text + size.astype("uint64")) + at.astype("uint64")))
            items.append(name)
    cell, item = np.concatenate(cells), np.concatenate(items)
    order = np.lexsort((item, cell))
    cell, item = cell[order], item[order]
    new = np.append(True, (cell[1:] != cell[:-1]) | (item[1:] != item[:-1]))[: len(cell)]
    cell, item = cell[new], item[new]
    start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
    counts = np.diff(np.append(start, len(cell)))
    rows = np.repeat(counts > 1, counts)
    names, item = np.repeat(item[start], counts)[rows], item[rows]
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(item)], ["key", "item"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of rows sorted by key. The newest key waits until it is complete."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        key, item = (column.to_numpy() for column in batch.columns)
        if not len(key):
            continue
        new = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))
        key, item = key[new], item[new]
        last = np.searchsorted(key >> LOW_BITS, key[-1] >> LOW_BITS)
        if waiting and (last or waiting[-1][0][-1] >> LOW_BITS != key[0] >> LOW_BITS):
            waiting.append((key[:last], item[:last]))
            yield _sets(*(np.concatenate(column) for column in zip(*waiting, strict=True)))
            waiting = []
        elif last:
            yield _sets(key[:last], item[:last])
        waiting.append((key[last:], item[last:]))
    if waiting:
        yield _sets(*(np.concatenate(column) for column in zip(*waiting, strict=True)))


class _NearLines:
    """Tells which lines are near some of them. Sizes and counts of characters,
    taken once per list of lines, rule out most before their edits are counted."""

    def __init__(self, edits: int):
        self.edits = edits
        self.lines: list[str] | None = None

    def __call__(self, lines: list[str], at: int, others: np.ndarray) -> np.ndarray:
        return self.many(lines, np.array([at]), others)[0]

    def many(self, lines: list[str], some: np.ndarray, others: np.ndarray) -> np.ndarray:
        if lines is not self.lines:
            self.lines, self.pairs = lines, None
            self.sizes = np.array([len(line) for line in lines])
            chars = (np.frombuffer(line.encode("utf-32-le"), "uint32") & 63 for line in lines)
            self.counts = np.array([np.bincount(c, minlength=64) for c in chars], "int32")
        shorter = np.minimum(self.sizes[others], self.sizes[some][:, None])
        most = np.maximum(self.edits, shorter // CHARS_PER_EDIT)
        near = np.abs(self.sizes[others] - self.sizes[some][:, None]) <= most
        for row, at in enumerate(some):
            close = np.flatnonzero(near[row])
            # A replacement changes two counts by one, any other edit changes one.
            near[row, close] = np.abs(self.counts[others[close]] - self.counts[at]).sum(axis=1) <= 2 * most[row, close]
        row, column = np.nonzero(near)
        together = most[row, column] <= 31
        if together.sum() >= TOGETHER:
            if self.pairs is None:
                # Lines that may differ by more edits are never compared here.
                self.pairs = LinePairs([line if len(line) < 32 * (CHARS_PER_EDIT + 1) else "" for line in lines])
            i, j = row[together], column[together]
            near[i, j] = self.pairs.within(some[i], others[j], most[i, j])
            row, column = row[~together], column[~together]
        for i, j in zip(row, column, strict=True):
            near[i, j] = within_edits(lines[some[i]], lines[others[j]], int(most[i, j]))
        return near


def _lines(text_col: str, min_chars: int) -> tuple:
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    return lines, lambda line: F.length(line) >= min_chars


def line_classes(docs: DataFrame, text_col: str = "text", edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Classes of different lines that edits connect: ``item`` and ``root``, the
    MD5 digests of a line and of its class."""
    if min_chars <= edits:
        raise ValueError("a line must be longer than the number of edits")
    keys = docs.select(text_col).mapInArrow(
        partial(_segments, edits=edits, min_chars=min_chars), "key long, item long"
    )
    dealt = keys.repartition(F.shiftright("key", LOW_BITS)).sortWithinPartitions("key", "item")
    met = stored(dealt.mapInArrow(_meetings, "key long, item long").distinct())
    wanted = stored(met.select("item").distinct())
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    lines, long_enough = _lines(text_col, min_chars)
    texts = (
        docs.select(F.explode(lines).alias("value"))
        .where(long_enough(F.col("value")))
        .withColumn("item", F.shiftright(F.xxhash64("value"), LOW_BITS))
        .join(wanted, "item", "left_semi")
        # Dealt by item, as the rows that they join.
        .groupBy("item")
        .agg(F.collect_set("value").alias("values"))
        .select("item", F.explode("values").alias("value"))
        .withColumn("name", F.unhex(F.md5("value")))
    )
    return classes(near_links(met, _NearLines(edits), texts))


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    min_exact: int = 1,
) -> DataFrame:
    """The lines that repeat an earlier one: ``doc_id`` and ``repeats``, an array
    of ``line_no`` (from 0) and ``first_doc_id``, for documents that have any.

    Lines are near when at most ``edits`` edits apart, or one per ``CHARS_PER_EDIT``
    characters of the shorter line if that is more; classes join near lines
    directly or through others. Of each class the line with the smallest id, then
    line number, is the first. Lines under ``min_chars`` characters count as repeats only
    when equal, as a few edits turn them into other words, and lines under ``min_exact``
    or without characters never do. Documents without an id are left alone, and rows
    repeated with their id count as one document. A null text is empty, other columns are
    ignored, and no rows give no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    lines, long_enough = _lines("text", max(1, min_exact))
    places = stored(
        docs.select("doc_id", F.posexplode(lines).alias("line_no", "line"))
        .where(long_enough(F.col("line")))
        .select("doc_id", "line_no", F.unhex(F.md5("line")).alias("item"))
    )
    near = line_classes(docs, "text", edits, min_chars)
    placed = places.join(near, "item", "left").withColumn("root", F.coalesce("root", "item"))
    place = F.struct("doc_id", "line_no")
    firsts = placed.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        placed.join(firsts, "root")
        .where(place != F.col("first"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("line_no", F.col("first.doc_id").alias("first_doc_id")))).alias("repeats"))
    )


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exact: int = MIN_CHARS, **options
) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of the
    text. Every row and every other column stays as it is. Short lines stay too, unless
    ``min_exact`` says otherwise: a greeting or a bracket belongs to each of its texts."""
    found = repeated_lines(docs, id_col, text_col, min_exact=min_exact, **options).select(
        F.col("doc_id").alias("__id"), F.col("repeats.line_no").alias("__drop")
    )
    kept = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("__drop", at))
    text = F.when(F.col("__drop").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(found, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(text_col, text).select(*docs.columns)


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: ``n_lines``, ``n_repeated``, the numbers of the repeated
    lines and the ids of the documents that keep them."""
    lines, _ = _lines("text", MIN_CHARS)
    counts = docs.select("doc_id", F.size(lines).alias("n_lines"))
    return counts.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeats.line_no", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce("repeats.first_doc_id", F.array().cast("array<long>")).alias("first_doc_ids"),
    )
