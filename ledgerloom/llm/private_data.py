"""Personal data in texts: exact patterns, and spans that boosted trees accept.

The patterns fix what always counts. Beyond them, generators propose anything that
might be an address, a number to call or a card, overlapping as it comes, and
gradient-boosted trees judge the proposals by their format and context.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Matches begin where a run of fitting characters begins, or where the last match
# ended; possessive quantifiers keep long runs from being tried again and again.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Shorter runs of digits are no cards, wherever the match begins.
    "card": r"(?=[0-9](?:[\x20-]?[0-9]){15})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![^\s<(])[A-Za-z0-9._%+-]{1,64}\s?(?:@|[(\[]at[)\]])\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|[(\[]dot[)\]])\s?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![A-Za-z0-9.,-])\(?[0-9]{2,5}(?:[\x20()./-]{1,2}[0-9]{2,5}){1,5}(?![A-Za-z0-9-])",
    "card": r"(?<![A-Za-z0-9.,-])[0-9]{3,7}(?:[\x20./-]{1,3}[0-9]{3,7}){2,5}(?![A-Za-z0-9-])",
}
SPANS = "array<struct<kind:string,start:int,end:int,match:string,before:string>>"
_MARKS = {"email": "[@(\\[]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ("kind_no", "digits", "groups", "longest", "dots", "hyphens", "blanks", "brackets", "luhn", "hint", "denial")
_HINTS = r"(?i)(?:tel|phone|call|fax|mobile|ring|mail|contact|write|card|visa|account|pay)\W*(?:\w+\W+)?$"
_DENIALS = r"(?i)(?:isbn|order|version|date|part|item|page|no|ref|id|between|score|section)\W*(?:\w+\W+)?$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def value(digit: Column, place: Column) -> Column:
        number = F.ascii(digit) - 48
        return F.when(place % 2 == 0, number).otherwise(number * 2 - F.when(number > 4, 9).otherwise(0))

    places = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(F.transform(places, value), F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    size = F.length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(16, 19), luhn(_digits(match))).otherwise(False),
        "phone": size.between(8, 15),
    }[kind]


def _validator(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["match"])


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with ``kind``, ``start``, ``end``, ``match`` and the text ``before``
    (up to 40 characters). Pieces between the matches give their places.

    An array is copied when it grows, so the matches are gathered in about as many parts
    as each part has matches."""
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = f"struct(0 as at, cast(array() as {SPANS}) as spans)"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["between"])
        end = start + F.length(piece["found"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["found"].alias("match"), F.right(piece["between"], F.lit(40)).alias("before")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def gathered(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int") + 1

        def add_part(state: Column, part: Column) -> Column:
            begun = F.struct(state["at"].alias("at"), F.expr(empty)["spans"].alias("spans"))
            return F.aggregate(
                F.slice(pieces, part * size + 1, size),
                begun,
                add,
                lambda done: F.struct(done["at"].alias("at"), F.concat(state["parts"], F.array(done["spans"])).alias("parts")),
            )

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        return F.aggregate(F.sequence(F.lit(0), size), none, add_part, lambda state: F.flatten(state["parts"]))

    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    spans = F.transform(F.array(pieces), gathered)[0]
    return F.when(text.rlike(_MARKS[kind]), spans).otherwise(F.expr(empty)["spans"])


def pattern_spans(text: Column) -> Column:
    """The spans that count whatever the model says, by kind and start."""
    found = {kind: _matches(text, kind, pattern) for kind, pattern in PATTERNS.items()}
    return F.concat(*(F.filter(spans, _validator(kind)) for kind, spans in found.items()))


def proposed_spans(text: Column) -> Column:
    return F.concat(*(_matches(text, kind, pattern) for kind, pattern in PROPOSALS.items()))


def _described(spans: DataFrame) -> DataFrame:
    """Spans (``kind``, ``match``, ``before``) with the model's features."""
    match, before = F.col("match"), F.col("before")
    groups = F.split(match, "[^0-9]+")
    values = {
        "kind_no": sum(F.when(F.col("kind") == kind, i).otherwise(0) for i, kind in enumerate(KINDS)),
        "digits": F.length(_digits(match)),
        "groups": F.size(groups),
        "longest": F.array_max(F.transform(groups, F.length)),
        **{name: F.length(F.regexp_replace(match, f"[^{chars}]", "")) for name, chars in (("dots", "."), ("hyphens", "-"), ("blanks", " "), ("brackets", "()"))},
        "luhn": luhn(_digits(match)).cast("int"),
        "hint": before.rlike(_HINTS).cast("int"),
        "denial": before.rlike(_DENIALS).cast("int"),
    }
    described = spans.withColumns({name: value.cast("double") for name, value in values.items()})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def fit_spans(examples: DataFrame):
    """Boosted trees and, by kind, the probability from which on they are believed.

    ``examples`` is a small table of ``text``, ``start``, ``end`` and ``private``, 1 or 0,
    one proposed span each. A quarter of them, by hash, sets the thresholds: above
    every harmless span there, and 0.5 at least.
    """
    spans = examples.select("private", "start", "end", F.explode(proposed_spans(F.col("text"))).alias("span"))
    spans = spans.where("start < span.end and span.start < end").select(F.col("private").cast("double").alias("label"), "span.*")
    known = stored(_described(spans).withColumn("part", F.pmod(F.xxhash64("match", "before"), F.lit(4))))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, minInstancesPerNode=2).fit(known.where("part > 0"))
    judged = model.transform(known.where("part = 0")).withColumn("chance", vector_to_array("probability")[1])
    harmless = judged.groupBy("kind").agg(F.max(F.when(F.col("label") == 0, F.col("chance"))).alias("chance")).collect()
    return model, {row.kind: max(0.5, row.chance or 0) for row in harmless}


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def private_spans(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base``, the spans of the patterns, and ``added``,
    those of the model, each an array of ``kind``, ``start`` and ``end``.

    Places count code points, the end excluded. The model adds no span that overlaps
    one of the patterns, and of its own overlapping spans it keeps the likeliest. A null
    text is empty, other columns are ignored, and no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stored(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.transform(pattern_spans(text), lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("base"),
            proposed_spans(text).alias("proposed"),
        )
    )
    fresh = F.filter("proposed", lambda p: ~F.exists("base", lambda b: _overlap(p, b)))
    spans = found.select("row", F.explode(fresh).alias("span")).select("row", "span.*")
    model, least = fit_spans(examples)
    judged = model.transform(_described(spans)).withColumn("chance", vector_to_array("probability")[1])
    believed = F.coalesce(*(F.when(F.col("kind") == kind, F.lit(chance)) for kind, chance in least.items()), F.lit(0.5))
    span = F.struct("chance", "kind", "start", "end")
    rows = judged.where(F.col("chance") > believed).groupBy("row").agg(F.collect_list(span).alias("likely"))
    best = F.filter("likely", lambda s: ~F.exists("likely", lambda other: _overlap(s, other) & (other > s)))
    added = F.coalesce(F.transform(best, lambda s: F.struct(s["kind"], s["start"], s["end"])), F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))
    return found.join(rows, "row", "left").select("doc_id", "base", added.alias("added"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    ordered = F.flatten(F.array(*(F.array_sort(_of_kind(spans, kind)) for kind in KINDS)))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_report(spans: DataFrame) -> DataFrame:
    """Per document the number of pattern spans by kind, a digest of them and all spans."""
    counts = [F.size(_of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets. Of overlapping spans
    the one that starts first is replaced."""
    start = F.expr("struct(0 as at, '' as text)")

    def step(state: Column, span: Column) -> Column:
        plain = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["text"], plain, F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(span["end"].alias("at"), marked.alias("text")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
