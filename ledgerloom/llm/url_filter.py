"""URL filter: fixed rules first, then a classifier of character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path; both empty for a null url or one without
    ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, part), F.lit("")) for part in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits: a struct of ``rule`` and ``verdict``, or null. A
    rule fits its host and all subdomains below paths that start with its own."""
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting)


def fit_urls(labelled: DataFrame, gram: int = 3, buckets: int = 1 << 14) -> PipelineModel:
    """A logistic regression on hashed character n-grams of host and path.
    ``labelled`` is a small table of ``url`` and ``blocked``, 1 or 0."""
    steps = [
        RegexTokenizer(inputCol="address", outputCol="chars", pattern="(?s).", gaps=False),
        NGram(n=gram, inputCol="chars", outputCol="grams"),
        HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="hashed"),
        LogisticRegression(featuresCol="hashed", labelCol="blocked", regParam=0.01, maxIter=50),
    ]
    known = labelled.where("blocked is not null").select(_address(F.col("url")), F.col("blocked").cast("double"))
    return Pipeline(stages=steps).fit(known)


def _address(url: Column) -> Column:
    return F.concat(F.lit("^"), *host_and_path(url), F.lit("$")).alias("address")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, the ``rule`` that
    decides or null, and the ``verdict``, which is the model's where no rule fits.

    Null and malformed urls have an empty host and path and are judged by the
    model. Other columns are ignored, and no rows give no rows.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")))
    judged = fit_urls(labelled).transform(parts).withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict")
    )
