"""Learned jobs: a bucket forecast from actuals history, and bucket proposals for
ledger lines whose account matches no seed row.

Both learn with Spark aggregates only, so training scales with the ledger and
nothing is collected to the driver.

Forecast.  A bucket's forecast for a month is the median of its last twelve monthly
totals. Every calendar month is among them once, and a single very large booking does not
move it. Replayed on past closes it errs about half as much as the historic mean.

Classifier.  A multinomial naive Bayes over three kinds of evidence on a line:
its normalised vendor, its department id and the distinct words of its whole
memo.  Training counts (feature, bucket) pairs over mapped current lines (one
aggregate, partial before the shuffle).  An unmapped line's features are
joined to those counts, and each bucket that shares at least one feature with
the line is scored

    log P(bucket) + sum over the line's features of log((c + a) / (T + a V))

where c is the feature's count with the bucket, T the bucket's feature total
and V the vocabulary size.  Features never seen with a bucket contribute the
smoothed floor.  A line with no known feature gets the most frequent bucket.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import DEFAULT_BROADCAST_ROWS, maybe_broadcast, prove_small
from ledgerloom.operators.versions import current_lines
from ledgerloom.plans.actuals import DEFAULT_CUTOFF, ledger_bucket, with_account_and_department
from ledgerloom.schemas import SCALED_SUM
from ledgerloom.sources.seeds import Seeds

FORECAST_LABEL = "Forecast {year} learned"
RECENT_MONTHS = 12
BACKTEST_CUTOFFS = tuple(dt.date(y, m, 1) for y, m in ((2023, 8), (2023, 11), (2024, 2), (2024, 5), (2024, 8)))
SMOOTHING = 1.0
MEMO_WORD = r"[^\p{L}\p{N}]+"


def monthly_bucket_amounts(actuals: DataFrame) -> DataFrame:
    """Exact actual amount per bucket and calendar month (rows with a period)."""
    return (
        actuals.filter(F.col("accounting_period_end_date").isNotNull())
        .groupBy("bucket1", F.last_day("accounting_period_end_date").alias("month_end"))
        .agg(F.coalesce(F.sum(F.col("amount").cast(SCALED_SUM)), F.lit(0).cast(SCALED_SUM)).alias("amount"))
    )


def forecasts_at(actuals: DataFrame, cutoffs: Sequence[dt.date], months: int) -> DataFrame:
    """For each cutoff (the first day of a month), every bucket booked before it and each of
    the ``months`` months from it on: the learned forecast, the bucket's historic mean and
    the amount booked later (NULL if none). Forecasts use only what lies before the cutoff."""
    cutoff, month_end, amount = F.col("cutoff"), F.col("month_end"), F.col("amount")
    past = month_end < cutoff
    recent = past & (month_end >= F.add_months(cutoff, -RECENT_MONTHS))
    known = monthly_bucket_amounts(actuals).withColumn(
        "cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))
    ).filter(month_end < F.add_months(cutoff, months))
    # One row per bucket and month is left here, so a cutoff's rows are few.
    booked_months = F.size(F.collect_set(F.when(past, month_end)).over(Window.partitionBy("cutoff")))
    buckets = (
        known.withColumn("booked_months", booked_months)
        .groupBy("cutoff", "bucket1", "booked_months")
        .agg(
            F.count_if(past).alias("history_months"),
            F.sum(F.when(past, amount)).cast("double").alias("total"),
            F.collect_list(F.when(recent, amount.cast("double"))).alias("recent"),
            F.map_from_entries(F.collect_list(F.when(~past, F.struct(month_end, amount.cast("double"))))).alias("later"),
        )
        .filter(F.col("history_months") > 0)
    )
    # Months without a booking count as 0.
    missing = F.greatest(F.least("booked_months", F.lit(RECENT_MONTHS)) - F.size("recent"), F.lit(0))
    ranked = F.array_sort(F.concat("recent", F.array_repeat(F.lit(0.0), missing)))
    n = F.size("ranked")
    median = (F.get("ranked", F.floor((n - 1) / 2).cast("int")) + F.get("ranked", F.floor(n / 2).cast("int"))) / 2
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    return (
        buckets.withColumn("ranked", ranked)
        .select("*", ahead)
        .withColumn("month_end", F.last_day(F.add_months(cutoff, F.col("ahead"))))
        .select(
            "cutoff", "bucket1", "month_end",
            median.alias("forecast"),
            (F.col("total") / F.col("booked_months")).alias("mean_forecast"),
            F.try_element_at("later", month_end).alias("actual"),
            "history_months",
        )
    )


def forecast_bucket_amounts(actuals: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Learned monthly amounts per bucket from ``cutoff`` to the end of its year."""
    return forecasts_at(actuals, [cutoff], 13 - cutoff.month).select(
        F.lit(FORECAST_LABEL.format(year=cutoff.year)).alias("scenario"),
        "bucket1",
        F.col("month_end").alias("accounting_period_end_date"),
        F.col("forecast").alias("amount"),
        "history_months",
    )


def forecast_backtest(
    actuals: DataFrame, cutoffs: Sequence[dt.date] = BACKTEST_CUTOFFS, months: int = 5
) -> DataFrame:
    """The learned forecast and the historic mean at past cutoffs, beside what was booked."""
    return forecasts_at(actuals, cutoffs, months).select(
        "cutoff", "bucket1", "month_end", "forecast", "mean_forecast",
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
    )


def line_features(lines: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and one feature a row: the line's vendor, department and distinct
    memo words, and an empty feature that every line has."""
    vendor = F.lower(F.trim(F.coalesce(F.nullif(F.col("entity"), F.lit("")), F.col("entity_name"))))
    words = F.array_distinct(F.split(F.lower(F.col("memo")), MEMO_WORD))
    features = F.array_compact(F.concat(
        F.array(
            F.lit(""),
            F.when(vendor != "", F.concat(F.lit("v:"), vendor)),
            F.concat(F.lit("d:"), F.col("department_no_hierarchy_id").cast("string")),
        ),
        F.coalesce(
            F.transform(words, lambda w: F.when(w != "", F.concat(F.lit("m:"), w))),
            F.array().cast("array<string>"),
        ),
    ))
    return lines.select(*keep, F.explode(features).alias("feature"))


def lines_by_mapping(ledger_lines: DataFrame, seeds: Seeds) -> tuple[DataFrame, DataFrame]:
    """Current lines whose account has a seed row, with their bucket, and those without."""
    lines = with_account_and_department(current_lines(ledger_lines), seeds)
    # A deterministic key per current line: distinct versions of one line id
    # that share its latest timestamp are told apart by a hash of the row.
    key = F.concat_ws(":", F.col("line_id").cast("string"),
                      F.xxhash64(*[F.col(c) for c in ledger_lines.columns]).cast("string"))
    keyed = lines.withColumn("_line", key).withColumn("_bucket", ledger_bucket())
    mapped = F.col("g_account_id").isNotNull()
    return keyed.filter(mapped & F.col("_bucket").isNotNull()), keyed.filter(~mapped)


def bucket_evidence(mapped: DataFrame) -> DataFrame:
    """How many lines of each ``_bucket`` have each feature. This is all the classifier
    learns; write it once, as every later step reads it."""
    return line_features(mapped, "_bucket").groupBy("feature", "_bucket").agg(
        F.count(F.lit(1)).alias("c")
    )


def majority_bucket(evidence: DataFrame) -> str | None:
    """The bucket with the most lines; the first in order among equals."""
    top = evidence.filter("feature = ''").orderBy(F.desc("c"), "_bucket").first()
    return top["_bucket"] if top else None


def propose_buckets(
    evidence: DataFrame,
    lines: DataFrame,
    smoothing: float = SMOOTHING,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``lines``, told apart by ``_line``, with a proposed bucket, its posterior probability
    and the number of buckets that share a feature with the line."""
    counts, is_line = evidence.filter("feature != ''"), F.col("feature") == ""
    vocabulary, trained_lines = evidence.select(
        F.count_distinct(F.when(~is_line, F.col("feature"))),
        F.coalesce(F.sum(F.when(is_line, F.col("c"))), F.lit(0)),
    ).first()
    small = prove_small({"counts": counts}, max_broadcast_rows)["counts"]
    floor = math.log(smoothing)
    # One row per bucket.
    labels = evidence.groupBy("_bucket").agg(
        (F.log(F.sum(F.when(is_line, F.col("c")))) - math.log(max(trained_lines, 1))).alias("log_prior"),
        F.log(
            F.sum(F.when(is_line, 0).otherwise(F.col("c"))) + smoothing * max(vocabulary, 1)
        ).alias("log_norm"),
    )
    features = line_features(lines, "_line").filter("feature != ''")
    n_features = features.groupBy("_line").agg(F.count(F.lit(1)).alias("n_features"))
    matched = (
        features.join(maybe_broadcast(counts, small), "feature")
        .groupBy("_line", "_bucket")
        .agg(F.sum(F.log(F.col("c") + smoothing) - floor).alias("gain"))
    )
    scored = matched.join(labels, "_bucket").join(n_features, "_line").select(
        "_line", "_bucket",
        (F.col("log_prior") + F.col("gain") + F.col("n_features") * (floor - F.col("log_norm"))).alias("score"),
    )
    per_line = Window.partitionBy("_line")
    ranked = scored.select(
        "_line", "_bucket",
        F.exp(F.col("score") - F.max("score").over(per_line)).alias("share"),
        F.row_number().over(per_line.orderBy(F.col("score").desc(), F.col("_bucket"))).alias("rank"),
    )
    decided = ranked.groupBy("_line").agg(
        F.min_by("_bucket", "rank").alias("proposed_bucket1"),
        (F.lit(1.0) / F.sum("share")).alias("probability"),
        F.count(F.lit(1)).alias("candidates"),
    )
    fallback = F.lit(majority_bucket(evidence)).cast("string")
    return (
        lines.join(decided, "_line", "left")
        .withColumn("proposed_bucket1", F.coalesce("proposed_bucket1", fallback))
        .withColumn("candidates", F.coalesce("candidates", F.lit(0).cast("bigint")))
    )


def classify_unmapped_lines(evidence: DataFrame, unmapped: DataFrame) -> DataFrame:
    """A proposed bucket, its probability and the number of candidates for each line whose
    account matches no account seed row."""
    return propose_buckets(evidence, unmapped).select(
        "line_id", "account_number", "accounting_period_end_date", "amount",
        "proposed_bucket1", "probability", "candidates",
    )


def classification_accuracy(evidence: DataFrame, held_out: DataFrame) -> DataFrame:
    """How many held-out lines get their true ``_bucket`` proposed, per bucket and (bucket
    NULL) overall, beside always proposing the majority bucket."""
    seen = ["entity", "entity_name", "memo", "department_no_hierarchy_id", "_bucket"]
    # Lines that look alike get the same proposal, so each look is scored once.
    looks = held_out.groupBy(*seen).agg(F.count(F.lit(1)).alias("alike")).withColumn(
        "_line", F.sha2(F.to_json(F.struct(*seen)), 256)
    )
    majority = F.lit(majority_bucket(evidence)).cast("string")
    alike, truth = F.col("alike"), F.col("_bucket")

    def lines_where(right) -> Column:
        return F.sum(F.when(right, alike).otherwise(0))

    return (
        propose_buckets(evidence, looks)
        .withColumn("correct", F.col("proposed_bucket1") == truth)
        .withColumn("majority", truth == majority)
        .rollup(truth.alias("bucket1"))
        .agg(
            F.sum(alike).alias("lines"),
            lines_where(F.col("correct")).alias("correct"),
            lines_where(F.col("majority")).alias("majority_lines"),
        )
        .select(
            "bucket1", "lines", "correct",
            (F.col("correct") / F.col("lines")).alias("accuracy"),
            majority.alias("majority_bucket"),
            (F.col("majority_lines") / F.col("lines")).alias("majority_accuracy"),
        )
    )


def forecast_accuracy(actuals: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The learned forecast next to the actuals that closed later, per bucket and
    month: forecast, actual, error (forecast - actual), absolute percentage error
    (NULL when the actual is 0) and what the historic mean would have forecast.
    ``actuals`` must reach past the cutoff."""
    error = F.col("forecast") - F.col("actual")
    return (
        forecasts_at(actuals, [cutoff], 13 - cutoff.month)
        .filter(F.col("actual").isNotNull())
        .select(
            "bucket1",
            F.col("month_end").alias("accounting_period_end_date"),
            "forecast",
            "actual",
            error.alias("error"),
            F.when(F.col("actual") != 0, F.abs(error) / F.abs("actual")).alias("abs_pct_error"),
            "mean_forecast",
        )
    )
