"""URL filter: path rules first, then a classifier over character n-grams of host and path.

Everything runs as DataFrame expressions and JVM-side estimators. The classifier is a
logistic regression on hashed n-grams, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import sample_by_label
from marquee.session import durable

#: Labelled URLs of each verdict that the classifier learns from (documented bound).
PER_VERDICT = 1_000
FEATURES = 1 << 14
SIZES = (3, 4)

#: Words in host names that mark a site as one nobody wants in a corpus.
UNWANTED = ("casino", "bets", "poker", "pills", "viagra", "adult", "porn", "spam", "ads-", "track", "malware")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the beginning of a path, such as ``example.org/private/``."""

    pattern: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    whole = "://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, whole, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, whole, 2), F.lit(""))


def matching_rule(rules: list[Rule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits, null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    pattern, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        name, slash, rest = rule.pattern.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + rest)
        pattern = F.when(fits, F.lit(rule.pattern)).otherwise(pattern)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return pattern, verdict


def _grams(column: str, mark: str) -> str:
    """SQL for the character n-grams of a column between two end marks, prefixed by ``mark``."""
    text = f"concat('^', {column}, '$')"
    parts = [
        f"transform(sequence(1, greatest(length({text}) - {n - 1}, 1)), i -> concat('{mark}', substring({text}, i, {n})))"
        for n in SIZES
    ]
    return ", ".join(parts)


def with_grams(rows: DataFrame) -> DataFrame:
    """``rows`` with the array column ``_grams`` of their ``host`` and ``path``."""
    return rows.withColumn("_grams", F.expr(f"concat({_grams('host', 'h')}, {_grams('path', 'p')})"))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the classifier on ``url`` and ``blocked`` (0 or 1); None unless both values occur."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("blocked IS NOT NULL").select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    rows = durable(with_grams(rows).select("_grams", "label"), "labelled-urls")
    if rows.select("label").distinct().count() < 2:
        return None
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_verdict")
    return PipelineModel([counts, model.fit(counts.transform(rows))])


def label_by_host_words(urls: DataFrame, url_col: str = "url", words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """A small labelled table of URLs: those whose host holds one of ``words`` are blocked.

    At most about ``PER_VERDICT`` distinct URLs of each verdict, chosen by hash.
    """
    host, _ = host_and_path(F.col(url_col))
    hit = host.rlike("|".join(words))
    rows = urls.select(F.col(url_col).alias("url"), hit.cast("int").alias("blocked")).where("url IS NOT NULL")
    return sample_by_label(rows.distinct(), "blocked", "url", PER_VERDICT)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel | None, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` is the pattern of the rule that decides, null where the classifier does; ``score``
    is the classifier's probability of ``block``. Null and malformed URLs have an empty host
    and path and are judged like any other. Without a model they are allowed. Existing
    columns of these names are replaced; repeated rows get equal verdicts.
    """
    own = ("host", "path", "rule", "verdict", "score", "_grams", "_features", "_raw", "_p", "_verdict", "_url")
    rows = pages.select(*[c for c in pages.columns if c.lower() not in own], F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    rows = with_grams(rows.withColumns({"host": host, "path": path}))
    if model is None:
        rows = rows.withColumn("score", F.lit(0.0))
    else:
        rows = model.transform(rows).withColumn("score", vector_to_array("_p")[1])
    pattern, verdict = matching_rule(rules)
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return rows.withColumns({"rule": pattern, "verdict": F.coalesce(verdict, learned)}).drop(*own[5:])


#: The rules of the registered job.
RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def judge_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page."""
    model = train(label_by_host_words(pages))
    return judge(pages.select("page_id", "url"), RULES, model).select("page_id", "host", "path", "rule", "verdict", "score")
