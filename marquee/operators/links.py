"""Film-genre links: built from every landed copy, pruned to cleaned films, named.

Links come from all raw records before cleaning, so a surviving film carries the union
of the genres of all its copies. ``distinct`` combines map-side, so a film landed many
times contributes only its few distinct pairs to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_id_list
from marquee.session import bounded_broadcast

# A genre lookup larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_GENRES = 100_000


def record_genre_ids(raw: DataFrame) -> DataFrame:
    """One row per landed record with a non-null id: ``tmdb_id`` and its chosen genre ids."""
    return raw.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("tmdb_id"), genre_id_list("genres", "genre_ids").alias("genre_ids")
    )


def explode_links(raw: DataFrame) -> DataFrame:
    """Distinct ``(tmdb_id, genre_id)`` pairs over every landed record."""
    return (
        record_genre_ids(raw)
        .select("tmdb_id", F.explode("genre_ids").alias("genre_id"))
        .distinct()
    )


def prune_links(links: DataFrame, films: DataFrame) -> DataFrame:
    """Links whose film survived cleaning (a semi join on ``tmdb_id``)."""
    return links.join(films.select("tmdb_id"), "tmdb_id", "left_semi")


def genre_dimension(genres: DataFrame) -> DataFrame:
    """The genre lookup as a join side: ``genre_id, genre_name``, broadcast when small."""
    dim = genres.select("genre_id", F.col("name").alias("genre_name"))
    return bounded_broadcast(dim, MAX_BROADCAST_GENRES)


def name_links(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Attach ``genre_name``; ids the lookup lacks drop out."""
    return links.join(genre_dimension(genres), "genre_id", "inner")


def genre_names_per_film(links: DataFrame, genres: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """Per film: its known genre names sorted by code point and joined with ', '."""
    named = name_links(links, genres)
    return named.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list("genre_name")), ", ").alias("genres")
    )


def orphan_links(links: DataFrame, films: DataFrame, genres: DataFrame) -> DataFrame:
    """Links to no cleaned film (kind 'film') and links to an unknown genre (kind 'genre')."""
    no_film = links.join(films.select("tmdb_id"), "tmdb_id", "left_anti").withColumn(
        "kind", F.lit("film")
    )
    known = genre_dimension(genres).select("genre_id")
    no_genre = links.join(known, "genre_id", "left_anti").withColumn("kind", F.lit("genre"))
    return no_film.select("tmdb_id", "genre_id", "kind").unionByName(
        no_genre.select("tmdb_id", "genre_id", "kind")
    )
