"""Derived film metrics and the enriched, analysis-ready film rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import budget_tier, decade, performance, round_half_even
from marquee.operators.links import genre_dimension, genre_names_per_film

ENRICHED_COLUMNS = [
    "tmdb_id",
    "imdb_id",
    "title",
    "release_date",
    "release_year",
    "decade",
    "budget",
    "revenue",
    "profit",
    "roi",
    "profit_margin",
    "budget_tier",
    "performance",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
    "original_language",
    "genres",
]

# What the fan-out takes from an enriched film.
FANOUT_FILM_COLUMNS = ["tmdb_id", "decade", "vote_average", "roi", "profit", "budget"]

FANOUT_COLUMNS = [
    "tmdb_id",
    "genre_id",
    "genre_name",
    "decade",
    "vote_average",
    "roi",
    "profit",
    "budget",
]


def with_metrics(films: DataFrame) -> DataFrame:
    """Add profit, gross return multiple, margin, tier, performance and decade.

    ``roi`` and ``profit_margin`` are rounded to 3 decimals half to even in double; the
    performance label reads the rounded ``roi``.
    """
    rev, bud = F.col("revenue"), F.col("budget")
    roi = round_half_even(F.try_divide(rev.cast("double"), bud.cast("double")), 3)
    margin = round_half_even(
        F.try_divide((rev - bud).cast("double"), rev.cast("double")), 3
    )
    return (
        films.withColumn("profit", rev - bud)
        .withColumn("roi", roi)
        .withColumn("profit_margin", margin)
        .withColumn("budget_tier", budget_tier(bud))
        .withColumn("performance", performance(F.col("roi")))
        .withColumn("decade", decade(F.col("release_year")))
    )


def derive_metrics(films: DataFrame) -> DataFrame:
    """Only the key and the derived columns."""
    return with_metrics(films).select(
        "tmdb_id", "profit", "roi", "profit_margin", "budget_tier", "performance", "decade"
    )


def enriched_films(films: DataFrame, pruned_links: DataFrame, genres: DataFrame,
                   columns: list[str] = ENRICHED_COLUMNS) -> DataFrame:
    """One row per cleaned film with metrics and its sorted, comma-joined genre names.

    Genre names are aggregated per film before the join, so the join stays one-to-one.
    A caller that needs only some ``columns`` can pass films without the others.
    """
    names = genre_names_per_film(pruned_links, genres)
    return with_metrics(films).join(names, "tmdb_id", "left").select(*columns)


def film_genre_fanout(enriched: DataFrame, pruned_links: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per cleaned film and each of its genres known to the lookup."""
    named = pruned_links.join(genre_dimension(genres), "genre_id", "inner")
    return named.join(
        enriched.select(*FANOUT_FILM_COLUMNS),
        "tmdb_id",
        "inner",
    ).select(*FANOUT_COLUMNS)
