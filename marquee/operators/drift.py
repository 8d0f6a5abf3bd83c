"""Profiles of extraction runs, and how far the figures of one run differ from the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.rules import DEFAULT_RULES, FilmRules

#: Parts of equal size between the quantiles that a profile keeps.
PARTS = 400
#: Rank error of each quantile, as one part in so many.
ACCURACY = 10_000


def range_rules(rules: FilmRules = DEFAULT_RULES) -> dict[str, Column]:
    """The measures of a profile and what makes a value of theirs invalid."""
    return {
        "budget": F.col("budget") <= 0,
        "revenue": F.col("revenue") <= 0,
        "runtime": ~F.col("runtime").between(*rules.runtime_range),
        "vote_count": F.col("vote_count") < rules.min_votes,
        "vote_average": ~F.col("vote_average").between(*rules.rating_range),
        "popularity": F.lit(False),
    }


def run_profiles(rows: DataFrame, runs: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """One row per run and measure: how many values are missing or invalid, and quantiles of the rest.

    ``runs`` has ``run_no`` and ``run_id``; ``rows`` the extracted films with their ``run_no``. A profile has a
    fixed size however many films its run has. A run without films has a profile of zeros.
    """
    invalid = range_rules(rules)
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), broken.alias("broken"))
        for m, broken in invalid.items()
    ])
    found = rows.select("run_no", F.inline(measures)).groupBy("run_no", "measure").agg(
        F.count("*").alias("candidates"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if("broken").alias("invalid"),
        F.percentile_approx("value", [i / PARTS for i in range(PARTS + 1)], ACCURACY).alias("quantiles"),
    )
    every = runs.select("run_no", "run_id", F.explode(F.array(*map(F.lit, invalid))).alias("measure"))
    return every.join(found, ["run_no", "measure"], "left").fillna(0, ["candidates", "missing", "invalid"])


def _largest_gap(a: str, b: str) -> Column:
    """The largest difference between the shares of two sets of quantiles that are at most x, over all x."""

    def share(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x)) / F.size(quantiles)

    return F.array_max(F.transform(F.array_union(a, b), lambda x: F.abs(share(a, x) - share(b, x))))


def run_drift(profiles: DataFrame) -> DataFrame:
    """Each run's profile with its median, ninth decile and ``drift`` from the run before."""
    before = F.lag("quantiles").over(Window.partitionBy("measure").orderBy("run_no"))
    return profiles.withColumn("before", before).select(
        "run_id", "measure", "candidates", "missing", "invalid",
        F.col("quantiles")[PARTS // 2].alias("median"),
        F.col("quantiles")[PARTS * 9 // 10].alias("p90"),
        _largest_gap("quantiles", "before").alias("drift"),
    )
