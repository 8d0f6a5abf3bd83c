"""Reports that set films against each other: ranks within a decade, and totals by every split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.links import name_links
from marquee.operators.summary import exact_mean

#: Parts of a decade's distinct values that are ranked in tasks of their own.
RANK_PARTS = 64
_TIE = 1e-12


def places(films: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Per ``group`` and ``value``: twice the films below it plus the films that share it.

    Works on a histogram of the distinct values, cut at approximate quantiles. Each part is ranked
    in its own task, and the parts before it add their totals, so a group of any size, or a
    value that many films share, is spread.
    """
    histogram = films.groupBy(group, value).agg(F.count("*").alias("_n"))
    shares = [i / RANK_PARTS for i in range(1, RANK_PARTS)]
    cuts = histogram.groupBy(group).agg(F.percentile_approx(value, shares).alias("_cuts"))
    part = F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    histogram = histogram.join(cuts, group).select(group, value, "_n", part.alias("_part"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = histogram.groupBy(group, "_part").agg(F.sum("_n").alias("_size"))
    parts = parts.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    upto = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    below = F.col("_before") + F.sum("_n").over(upto) - F.col("_n")
    return histogram.join(parts, [group, "_part"]).select(group, value, (2 * below + F.col("_n")).alias(alias))


def _no_noise(x: Column) -> Column:
    return F.when(F.abs(x) <= _TIE, F.lit(0.0)).otherwise(x)


def genre_gap_trend(films: DataFrame, pruned_links: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and decade: how its films rank by revenue and by rating among all of the decade.

    ``films`` are cleaned films with their decade. Ranks run from 0 to 1, ties in the middle. ``gap``
    is positive where a genre rates better than it earns; ``change`` compares it with the genre's
    decade before. Films without a decade or a rating take no part; those without a known
    genre count in the ranks only. Sums are of whole numbers, so results are exact.
    """
    rated = films.where("decade IS NOT NULL AND vote_average IS NOT NULL").select("tmdb_id", "decade", "revenue", "vote_average")
    sizes = rated.groupBy("decade").agg(F.count("*").alias("_total"))
    ranked = (
        rated.join(places(rated, "decade", "revenue", "_earns"), ["decade", "revenue"])
        .join(places(rated, "decade", "vote_average", "_rates"), ["decade", "vote_average"])
        .select("tmdb_id", "decade", "_earns", "_rates")
    )
    fan = name_links(pruned_links, genres).join(ranked, "tmdb_id")
    groups = fan.groupBy("genre_name", "decade").agg(
        F.count("*").alias("films"),
        F.sum("_earns").alias("_earns"),
        F.sum("_rates").alias("_rates"),
        (F.count_if(F.col("_rates") > F.col("_earns")) / F.count("*")).alias("share_above"),
    ).join(sizes, "decade")
    scale = 2.0 * F.col("_total") * F.col("films")
    earlier = Window.partitionBy("genre_name").orderBy("decade")
    gaps = groups.withColumn("_gap", (F.col("_rates") - F.col("_earns")) / scale)
    return gaps.select(
        "genre_name", "decade", "films",
        (F.col("_earns") / scale).alias("revenue_rank"),
        (F.col("_rates") / scale).alias("rating_rank"),
        _no_noise(F.col("_gap")).alias("gap"),
        "share_above",
        _no_noise(F.col("_gap") - F.lag("_gap").over(earlier)).alias("change"),
    )


def catalogue_cube(films: DataFrame, pruned_links: DataFrame, genres: DataFrame) -> DataFrame:
    """Films, money and mean rating for every combination of genre, decade and language.

    ``films`` are cleaned films with their metrics. The ``by_`` flags tell a subtotal from a group whose
    value is null. Genres overlap, so totals without a genre are taken from the films
    themselves, not from their genre rows; each film counts once in every row.
    """
    facts = films.select("tmdb_id", "decade", "original_language", "revenue", "profit", "vote_average")
    named = name_links(pruned_links, genres).select("tmdb_id", "genre_name").distinct()
    split = facts.join(named, "tmdb_id", "left").withColumn("by_genre", F.lit(True))
    whole = facts.withColumns({"genre_name": F.lit(None).cast("string"), "by_genre": F.lit(False)})
    d, lang, both = F.col("decade"), F.col("original_language"), [F.col("by_genre"), F.col("genre_name")]
    grouped = split.unionByName(whole).groupingSets(
        [[*both, d, lang], [*both, d], [*both, lang], both], *both, d, lang
    )
    cells = grouped.agg(
        (F.grouping("decade") == 0).alias("by_decade"),
        (F.grouping("original_language") == 0).alias("by_language"),
        F.count("*").alias("films"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.when(F.count("vote_average") > 0, exact_mean("vote_average")).alias("avg_vote_average"),
    )
    return cells.select(
        "by_genre", "by_decade", "by_language", "genre_name", "decade", "original_language",
        "films", "total_revenue", "total_profit", "avg_vote_average",
    )
