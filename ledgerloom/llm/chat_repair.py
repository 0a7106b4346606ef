"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A conversation is in order when an optional system turn is followed by pairs of a user
and an assistant turn. The cheapest edits that bring it there are found by depth-first
branch-and-bound. First the least cost of finishing from each turn in each state is
worked out from the end; it bounds what a partial repair can still lead to. The search
then tries edits in alphabetical order and drops a branch that cannot beat the best
repair so far, or that reaches a turn and state no cheaper than an earlier branch did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF_COST = 1
# States: nothing yet, then after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEW_TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AFTER_KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
FINISHED = (START, ASSISTANT)
IN_ORDER = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
BATCH = 5000


class Turn(NamedTuple):
    """What the search needs to know of a turn: the first letter of its role and its
    fault, one of ``blank``, ``duplicate``, ``truncated`` and an empty text."""

    initial: str
    fault: str


def row_edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that deal with a turn: letter, cost and the state after it."""
    yield "D", EDIT_COSTS["D"], state
    if turn.fault in ("blank", "duplicate"):
        return
    extra = CUT_OFF_COST if turn.fault == "truncated" else 0
    if (state, turn.initial) in AFTER_KEPT:
        yield "K", EDIT_COSTS["K"] + extra, AFTER_KEPT[state, turn.initial]
    yield "R", EDIT_COSTS["R"] + extra, NEW_TURN[state]


def remaining_costs(turns: list[Turn]) -> list[list[int]]:
    """By turn and state, the least cost of all edits from there to the end."""
    insert = EDIT_COSTS["I"]
    after = [0, 2 * insert, insert, 0]
    costs = [after]
    for turn in reversed(turns):
        direct = [min(cost + after[then] for _, cost, then in row_edits(turn, state)) for state in range(4)]
        user = min(direct[USER], insert + direct[ASSISTANT])
        answered = min(direct[ASSISTANT], insert + direct[USER])
        after = [min(direct[START], insert + user), min(direct[SYSTEM], insert + user), user, answered]
        costs.append(after)
    return costs[::-1]


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits, the least letters among equals."""
    bounds = remaining_costs(turns)
    reached: list[dict[int, int]] = [{} for _ in bounds]
    best_cost, best_path = bounds[0][START] + 1, ""
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, letter, at, state, cost = stack.pop()
        if cost + bounds[at][state] >= best_cost or reached[at].get(state, cost + 1) <= cost:
            continue
        reached[at][state] = cost
        path[max(depth - 1, 0) :] = letter
        if at == len(turns) and state in FINISHED:
            best_cost, best_path = cost, "".join(path)
            continue
        edits = [("I", EDIT_COSTS["I"], NEW_TURN[state], at)]
        if at < len(turns):
            edits += [(*edit, at + 1) for edit in row_edits(turns[at], state)]
        for letter, more, then, place in sorted(edits, reverse=True):
            stack.append((depth + 1, letter, place, then, cost + more))
    return best_cost, best_path


def _per_conversation(rows: DataFrame, summarise: Callable[[Iterator[tuple]], Iterator[tuple]], columns: T.StructType) -> DataFrame:
    """What ``summarise`` makes of the rows of each task, which lie conversation by
    conversation."""
    schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part in batched(summarise(values), BATCH):
            arrays = [pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return rows.mapInArrow(run, columns)


def _audited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts of faults, and the cheapest repair, of each conversation. One letter and
    one fault per turn are held at a time, not its text."""
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        turns, numbers, last = [], 0, None
        first = None
        for _, number, initial, fault in group:
            turns.append(Turn(initial, fault))
            if number is not None and number != last:
                numbers, last = numbers + 1, number
                first = number if first is None else first
        gaps = last - first + 1 - numbers if numbers else 0
        faults = [sum(turn.fault == kind for turn in turns) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a.initial + b.initial not in IN_ORDER for a, b in zip(turns, turns[1:]))
        yield conv_id, gaps, *faults, illegal, *cheapest_repair(turns)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits of ``audit``."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = AFTER_KEPT[state, role[:1]] if letter == "K" else NEW_TURN[state]
        yield (role if letter == "K" else ROLES[state]), text


def _digested(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The digest of each repaired conversation, taken turn by turn. The row without a
    role that leads a conversation holds its edits."""
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        _, _, audit = next(group)
        digest, between = hashlib.sha256(), b""
        for role, text in repaired_turns(audit, ((role, text) for _, role, text in group)):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield conv_id, digest.hexdigest()


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``gaps`` in its turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated`` (the first that holds), neighbours in ``illegal``
    order, the ``cost`` and letters (``audit``) of the cheapest repair, and the SHA-256 of
    the repaired turns as ``role:text`` lines.

    Edits are D (delete), I (insert an empty user or assistant turn), K (keep) and R (set
    another role). Turns go by number, nulls first, then role and the digest of the text.
    A null role or text counts as one space. Repeated rows are duplicates. ``conv_ids``
    may name conversations (``conv_id``) that have no rows left; they get zeros and an
    empty repair. Other columns are ignored, and no rows give no rows.

    Texts pass through a task one by one and are never held together, so a conversation
    may be of any length; of each turn only two short marks are kept.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")
    ).withColumn("digest", F.unhex(F.md5("text")))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marks = rows.select(
        "conv_id", "turn", "role", "digest",
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")).alias("cut_off"),
    ).withColumn("again", earlier)
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut_off"), "truncated").otherwise("")
    )
    of_id = T.StructType([T.StructField("conv_id", conversations.schema["conv_id"].dataType)])
    found = T.StructType([*of_id, *(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("audit", T.StringType())])
    ordered = (
        marks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "digest", "again")
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    )
    audits = stored(_per_conversation(ordered, _audited, found))
    texts = (
        rows.unionByName(audits.select("conv_id", F.col("audit").alias("text")), allowMissingColumns=True)
        .withColumn("later", F.col("role").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "later", "turn", "role", "digest")
        .select("conv_id", "role", "text")
    )
    digests = _per_conversation(texts, _digested, T.StructType([*of_id, T.StructField("repaired_sha256", T.StringType())]))
    report = audits.join(digests.withColumnRenamed("conv_id", "__id"), F.col("conv_id").eqNullSafe(F.col("__id"))).drop("__id")
    if conv_ids is None:
        return report
    every = conv_ids.select(F.col("conv_id").alias("__id")).distinct()
    joined = every.join(report, F.col("conv_id").eqNullSafe(F.col("__id")), "left")
    return joined.select(
        F.col("__id").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
