"""Document quality by pairwise ranking.

A Bradley-Terry model learns one score per document from preference pairs: the
chance that a good document beats a bad one is the logistic function of the
difference of their scores, which are linear in features of the text. Documents
below the score quantile that matches the share of bad labels are rejected.
"""

from __future__ import annotations

import math
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.storage import stored

ACCEPTED = 0.7
SAMPLE = 10_000
PAIRINGS = 5
FEATURES = 10


def text_features(text: str | None) -> list[float]:
    """How long, varied and plainly written a text is. All 0 without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * FEATURES
    counts = np.bincount(np.frombuffer(text.encode(), "uint8"), minlength=256)
    size, n = counts.sum(), len(words)
    capitals, small, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    stops = counts[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    signs = counts[33:127].sum() - capitals - small - digits - stops
    return [
        math.log1p(n) / 10,
        min(size / n, 50) / 10,
        capitals / size,
        digits / size,
        stops / size,
        signs / size,
        min(1, 5 * signs / n),
        min(1, 2 * capitals / (capitals + small + 1)),
        len(set(words)) / n ** 0.8,
        sum(map(eq, words, words[1:])) / n,
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(text) for text in texts], dtype=object)


class Ranking(NamedTuple):
    """A fitted model: feature weights, and the score from which on documents are
    accepted."""

    weights: list[float]
    least: float

    def strength(self, values: Column) -> Column:
        return sum((values[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, values: Column) -> Column:
        """From 0 to 1, and at least ``ACCEPTED`` from ``least`` on: the chance to
        beat a document at the border, shifted to put the border there."""
        above = self.strength(values) - self.least
        chance = 1 / (1 + (1 - ACCEPTED) / ACCEPTED * F.exp(-above))
        return F.when(above >= 0, F.greatest(chance, F.lit(ACCEPTED))).otherwise(F.least(chance, F.lit(ACCEPTED - 1e-9)))


def fit_pairs(good: np.ndarray, bad: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights by Newton's method on the logistic loss of feature differences.
    Every document meets ``PAIRINGS`` documents of the other label."""
    n = max(len(good), len(bad))
    pairs = np.arange(n)
    differences = np.concatenate(
        [good[pairs % len(good)] - bad[(pairs + turn * 7919) % len(bad)] for turn in range(PAIRINGS)]
    )
    weights = np.zeros(differences.shape[1])
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ lost / len(differences) - ridge * weights / 100
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + np.eye(len(weights)) * ridge / 100, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(labelled: DataFrame, sample: int = SAMPLE) -> Ranking:
    """A model of ``labelled``: ``doc_id``, ``features`` and ``label``, 1 for good.

    Up to ``sample`` documents of each label, taken in the order of a hash, form
    the pairs; the quantile covers all labelled documents. Rows without a label
    do not count. Without both labels nothing is learned and all are accepted.
    """
    labelled = labelled.where("label is not null")
    sides = [
        [row.features for row in labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(sample).collect()]
        for label in (1, 0)
    ]
    if not all(sides):
        return Ranking([0.0] * FEATURES, 0.0)
    ranking = Ranking([float(w) for w in fit_pairs(*map(np.array, sides))], 0.0)
    rejected = labelled.agg(F.avg(1 - F.col("label").cast("double"))).first()[0]
    border = labelled.agg(F.percentile_approx(ranking.strength(F.col("features")), rejected, 100_000))
    return ranking._replace(least=border.first()[0])


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept for the test of the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``,
    1 for accepted documents.

    Only documents whose label is not held out are learned from. Null and empty
    texts are scored by their features, which are all 0. Other columns are
    ignored, and no rows give no rows.
    """
    described = stored(docs.select("doc_id", features("text").alias("features")))
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out("doc_id"))
    ranking = fit_ranking(described.join(known, "doc_id"))
    scored = described.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), ranking.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
