"""Grouped reports over the film-genre fan-out: the genre-by-decade summary and its kin.

The exact median is computed from a histogram: values are counted per group first (a
map-side-combined aggregation), then a window over each group's distinct values finds
the middle ranks. Memory per task follows the number of distinct values of one group,
never its row count, and the sort behind the window spills when it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import round_half_even

SUMMARY_KEYS = ["genre_name", "decade"]
SUMMARY_COLUMNS = [
    "genre_name",
    "decade",
    "film_count",
    "avg_vote_average",
    "avg_roi",
    "median_roi",
    "total_profit",
    "avg_budget",
]


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` group; even counts average the two middles."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys,
        value,
        "_n",
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("_tot"),
    )
    lo = F.floor((F.col("_tot") + 1) / 2)
    hi = F.floor(F.col("_tot") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("_cum") - F.col("_n") < rank) & (rank <= F.col("_cum"))

    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2)
        .alias(alias)
    )


def exact_mean(value: str) -> Column:
    """Mean of a double column, summed as decimals so that it is the same in any partitioning."""
    return F.sum(F.col(value).cast("decimal(28,15)")).cast("double") / F.count(value)


def _summary_measures(fan: DataFrame) -> DataFrame:
    roi_thousandths = F.rint(F.col("roi") * 1000).cast("bigint")
    return fan.groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("tmdb_id").alias("film_count"),
        round_half_even(exact_mean("vote_average"), 2).alias("avg_vote_average"),
        (F.rint(F.sum(roi_thousandths) / F.count("roi")) / 1000).alias("avg_roi"),
        F.sum("profit").alias("total_profit"),
        F.rint(F.sum("budget") / F.count("budget")).alias("avg_budget"),
    )


def genre_decade_summary(fanout: DataFrame) -> DataFrame:
    """Per (genre, decade): films, mean rating, mean and exact median roi, profit, budget.

    Films without a decade drop out; a film counts once per genre.
    """
    fan = fanout.filter(F.col("decade").isNotNull())
    measures = _summary_measures(fan)
    median = exact_median(fan, SUMMARY_KEYS, "roi", "_median")
    return (
        measures.join(median, SUMMARY_KEYS, "left")
        .withColumn("median_roi", round_half_even(F.col("_median"), 3))
        .select(*SUMMARY_COLUMNS)
        .transform(sorted_groups)
    )


def sorted_groups(df: DataFrame) -> DataFrame:
    """Sort a per-(genre, decade) result in one task.

    The groups are bounded by the genre lookup times the decades, so one sorted task is
    cheaper than a range-partitioned sort, which needs a sampling pass first.
    """
    return df.repartition(1).sortWithinPartitions(*SUMMARY_KEYS)


def approx_genre_decade_summary(fanout: DataFrame, rsd: float = 0.005, accuracy: int = 10_000) -> DataFrame:
    """The summary with sketch-based distinct counts and medians, in one aggregation.

    ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ sketch per group and
    ``percentile_approx`` a bounded quantile summary, so no group is ever buffered.
    """
    fan = fanout.filter(F.col("decade").isNotNull())
    roi_thousandths = F.rint(F.col("roi") * 1000).cast("bigint")
    return (
        fan.groupBy(*SUMMARY_KEYS)
        .agg(
            F.greatest(F.approx_count_distinct("tmdb_id", rsd), F.lit(1)).cast("bigint").alias("film_count"),
            round_half_even(exact_mean("vote_average"), 2).alias("avg_vote_average"),
            (F.rint(F.sum(roi_thousandths) / F.count("roi")) / 1000).alias("avg_roi"),
            F.percentile_approx("roi", 0.5, accuracy).alias("median_roi"),
            F.sum("profit").alias("total_profit"),
            F.rint(F.sum("budget") / F.count("budget")).alias("avg_budget"),
        )
        .select(*SUMMARY_COLUMNS)
        .transform(sorted_groups)
    )


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def rating_roi_correlation(fanout: DataFrame) -> DataFrame:
    """Pearson correlation of rating and rounded roi per (genre, decade)."""
    fan = fanout.filter(F.col("decade").isNotNull() & F.col("vote_average").isNotNull())
    return fan.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("n"),
        F.when(
            (F.count("*") >= 2)
            & (F.var_pop("vote_average") > 0)
            & (F.var_pop("roi") > 0),
            _nan_to_null(F.corr("vote_average", "roi")),
        ).alias("pearson"),
    )


def rating_roi_fit(fanout_with_ratio: DataFrame) -> DataFrame:
    """Least-squares line of rating on log return multiple, per genre, decades pooled.

    Expects ``ratio`` (unrounded revenue / budget) beside the fan-out columns.
    """
    fan = fanout_with_ratio.filter(F.col("vote_average").isNotNull()).withColumn(
        "x", F.ln(F.col("ratio"))
    )
    n = F.count("*")
    fit_ok = (n >= 3) & (F.var_pop("x") > 0)
    return fan.groupBy("genre_name").agg(
        n.alias("n"),
        F.when(fit_ok, F.regr_slope("vote_average", "x")).alias("slope"),
        F.when(fit_ok, F.regr_intercept("vote_average", "x")).alias("intercept"),
        F.when(fit_ok & (F.var_pop("vote_average") > 0), F.pow(F.corr("x", "vote_average"), 2)).alias("r2"),
    )


def tier_performance_matrix(enriched: DataFrame) -> DataFrame:
    """Films per (budget tier, performance) cell, mean rating, and share of all films.

    The share divides by a total taken over the handful of aggregated cells.
    """
    cells = enriched.groupBy("budget_tier", "performance").agg(
        F.count("*").alias("films"),
        round_half_even(exact_mean("vote_average"), 2).alias("avg_vote_average"),
    )
    return cells.withColumn(
        "share", F.col("films") / F.sum("films").over(Window.partitionBy())
    )
