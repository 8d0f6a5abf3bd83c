"""How far the figures of the genre-by-decade summary can be trusted.

The bounds are those of a Poisson bootstrap, in which every film counts a Poisson-distributed
number of times. Equal returns of a group are handled as one, since the sum of their counts is
Poisson-distributed too, and draws are seeded by group and return. So results don't depend on
how the rows are partitioned, and the work follows the number of distinct returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.summary import SUMMARY_KEYS
from marquee.session import durable

#: Resamples that the bounds of a mean are taken from.
RESAMPLES = 2_000
#: Share of resamples outside each bound, and its distance from the middle in standard deviations.
TAIL, DEVIATIONS = 0.025, 1.96

_TOTALS = "genre_name string, decade string, sums array<long>, times array<long>"


def _resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of returns, in thousandths, and numbers of films of each resample, by group."""
    totals: dict[tuple[str, str], np.ndarray] = {}
    for batch in batches:
        for genre, decade, thousandths, copies, films, seed in zip(*(c.to_pylist() for c in batch.columns)):
            times = copies * np.random.default_rng(seed).poisson(films, RESAMPLES)
            group = totals.setdefault((genre, decade), np.zeros((2, RESAMPLES), np.int64))
            group += np.stack([times * thousandths, times])
    for (genre, decade), (sums, times) in totals.items():
        yield pa.RecordBatch.from_pydict({"genre_name": [genre], "decade": [decade], "sums": [sums], "times": [times]})


def mean_bounds(returns: DataFrame) -> DataFrame:
    """``mean_low`` and ``mean_high`` per group, from resamples that hold a film of the group."""
    seed = F.xxhash64(*SUMMARY_KEYS, "roi", "copies").bitwiseAND(F.lit((1 << 63) - 1))
    thousandths = F.rint(F.col("roi") * 1000).cast("bigint")
    drawn = returns.select(*SUMMARY_KEYS, thousandths, "copies", "films", seed).mapInArrow(_resample, _TOTALS)
    each = drawn.select(*SUMMARY_KEYS, F.posexplode(F.arrays_zip("sums", "times")).alias("resample", "part"))
    each = each.groupBy(*SUMMARY_KEYS, "resample").agg(F.sum("part.sums").alias("sum"), F.sum("part.times").alias("times"))
    each = each.where("times > 0").withColumn("mean", F.col("sum") / (1000 * F.col("times")))
    return each.groupBy(*SUMMARY_KEYS).agg(
        F.expr(f"percentile_disc({TAIL}) WITHIN GROUP (ORDER BY mean)").alias("mean_low"),
        F.expr(f"percentile_disc({TAIL}) WITHIN GROUP (ORDER BY mean DESC)").alias("mean_high"),
    )


def median_bounds(returns: DataFrame) -> DataFrame:
    """Films, mean and median per group, with ``median_low`` and ``median_high``.

    No resamples are drawn for the median. It lies above a return if more films are drawn above
    than below it; the difference of two Poisson counts has the group's size as its variance,
    which tells the rank of the bounds.
    """
    upto = Window.partitionBy(*SUMMARY_KEYS).orderBy("roi").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("films") * F.col("copies")
    sizes = returns.groupBy(*SUMMARY_KEYS).agg(
        F.sum("films").alias("film_count"),
        (F.sum(n * F.rint(F.col("roi") * 1000).cast("bigint")) / (1000 * F.sum(n))).alias("mean_roi"),
        F.sum(n).alias("size"),
        F.sum(n * F.col("copies")).alias("variance"),
    )
    rank = F.greatest(F.lit(1), F.ceil((F.col("size") - DEVIATIONS * F.sqrt("variance")) / 2))
    ranked = returns.groupBy(*SUMMARY_KEYS, "roi").agg(F.sum(n).alias("n"))
    ranked = ranked.withColumn("upto", F.sum("n").over(upto)).join(F.broadcast(sizes.withColumn("rank", rank)), SUMMARY_KEYS)
    from_here = F.col("size") - F.col("upto") + F.col("n")
    middle = [F.min(F.when(F.col("upto") >= r, F.col("roi"))) for r in (F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1)]
    return ranked.groupBy(*SUMMARY_KEYS, "film_count", "mean_roi").agg(
        ((middle[0] + middle[1]) / 2).alias("median_roi"),
        F.min(F.when(F.col("upto") >= F.col("rank"), F.col("roi"))).alias("median_low"),
        F.max(F.when(from_here >= F.col("rank"), F.col("roi"))).alias("median_high"),
    )


def summary_confidence(fanout: DataFrame) -> DataFrame:
    """Mean and median return per genre and decade, with bounds that hold 95 % of resamples.

    ``fanout`` has a row for each film and genre. A film that is in a group twice, by two genres of one
    name, is drawn as one. Films without a decade or a return take no part. A single film gives
    bounds equal to its return.
    """
    rows = fanout.where("decade IS NOT NULL AND roi IS NOT NULL")
    by_film = rows.groupBy(*SUMMARY_KEYS, "tmdb_id", "roi").agg(F.count("*").alias("copies"))
    returns = durable(by_film.groupBy(*SUMMARY_KEYS, "roi", "copies").agg(F.count("*").alias("films")), "returns")
    return median_bounds(returns).join(mean_bounds(returns), SUMMARY_KEYS).select(
        *SUMMARY_KEYS, "film_count", "mean_roi", "mean_low", "mean_high", "median_roi", "median_low", "median_high"
    )
