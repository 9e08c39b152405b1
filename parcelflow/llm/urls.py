"""URL filter: rules for hosts and paths first, then a classifier of their character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import whole

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


class UrlRule(NamedTuple):
    """``verdict`` on urls of a host and its subdomains whose path starts as ``place`` does after the host."""

    verdict: str
    place: str


RULES = [
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, letters, letters.lower()), path


def first_rule(host: Column, path: Column, rules: Sequence[UrlRule], value: str) -> Column:
    """``place`` or ``verdict`` of the longest rule that fits, or null. Meant for up to some hundred rules."""

    def fits(rule: UrlRule) -> Column:
        name, _, start = rule.place.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))

    longest = sorted(rules, key=lambda rule: -len(rule.place))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(getattr(r, value))) for r in longest))


def grams(host: Column, path: Column) -> Column:
    """The character n-grams of host and path, told apart by a prefix, with marked ends."""

    def of(part: Column, mark: str, n: int) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(n))))

    return F.concat(*(of(part, mark, n) for part, mark in ((host, "h"), (path, "p")) for n in GRAM_SIZES))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds ``features``, the hashed n-grams of ``host`` and ``path``."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("grams", grams(F.col("host"), F.col("path")))).drop("grams")


def url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the classifier on ``labelled``: ``url`` and ``blocked`` (0 or 1). Rows with a null are left out."""
    host, path = host_and_path(F.col("url"))
    known = labelled.where("url is not null and blocked is not null")
    rows = with_features(known.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")))
    return LogisticRegression(regParam=0.0003, maxIter=30, standardization=False).fit(rows.cache())


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict`` on every page's url.

    Where no rule fits, the classifier trained on ``labelled`` decides. Without
    labelled rows, and for a url without host and path, that is "allow".
    """
    host, path = host_and_path(F.col("doc.url"))
    urls = whole(pages.select("page_id", "url")).select("doc", host.alias("host"), path.alias("path"))
    if labelled.where("url is not null and blocked is not null").isEmpty():
        scored = urls.withColumn("prediction", F.lit(0.0))
    else:
        scored = url_model(labelled).transform(with_features(urls))
    block = (F.col("prediction") == 1) & ((F.col("host") != "") | (F.col("path") != ""))
    rule, verdict = (first_rule(F.col("host"), F.col("path"), rules, value) for value in ("place", "verdict"))
    learnt = F.when(block, "block").otherwise("allow")
    return scored.select("doc.page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"))
