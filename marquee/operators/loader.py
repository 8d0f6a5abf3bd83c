"""The direct loader's view of the landing: no cleaning, the last copy of a film wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    genre_id_list,
    integral_numeral,
    iso_date,
    language_code,
    numeral_double,
)
from marquee.functions.parsing import loader_title
from marquee.operators.cleaning import SOURCE_ORDER, first_per_key
from marquee.rules import DEFAULT_RULES, FilmRules
from marquee.schemas import RECORD_COLUMNS

LOADER_COLUMNS = [
    "src_file",
    "src_pos",
    "tmdb_id",
    "imdb_id",
    "title",
    "release_date",
    "release_year",
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
    "original_language",
    "valid",
]


def loader_projection(raw: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Every landed row as the direct loader writes it, with ``valid`` for the store checks.

    The title falls back to the original title, then to ''; a null vote count reads as 0;
    a runtime of 0 is kept. ``valid`` is false when the row would break the films table.
    """
    date = iso_date("release_date")
    votes_parsed = integral_numeral("vote_count")
    votes = F.when(F.col("vote_count").isNull(), F.lit(0).cast("bigint")).otherwise(votes_parsed)
    budget, revenue = integral_numeral("budget"), integral_numeral("revenue")
    projected = raw.select(
        "src_file",
        "src_pos",
        F.col("id").alias("tmdb_id"),
        "imdb_id",
        loader_title("title", "original_title").alias("title"),
        date.alias("release_date"),
        F.year(date).alias("release_year"),
        budget.alias("budget"),
        revenue.alias("revenue"),
        integral_numeral("runtime").alias("runtime"),
        votes.alias("vote_count"),
        numeral_double("vote_average").alias("vote_average"),
        numeral_double("popularity").alias("popularity"),
        language_code("original_language").alias("original_language"),
    )
    invalid = (
        F.col("tmdb_id").isNull()
        | F.col("budget").isNull()
        | F.col("revenue").isNull()
        | F.col("vote_count").isNull()
        | (F.col("budget") <= 0)
        | (F.col("revenue") <= 0)
        | (F.col("vote_count") < rules.min_votes)
    )
    return projected.withColumn("valid", ~invalid)


DEDUP_LAST_COLUMNS = [
    "src_file",
    "src_pos",
    "tmdb_id",
    "title",
    "release_date",
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
    "valid",
]


def last_copies(projected: DataFrame) -> DataFrame:
    """The last landed copy per film in source order, every loader column kept."""
    keyed = projected.filter(F.col("tmdb_id").isNotNull())
    return first_per_key(keyed, "tmdb_id", SOURCE_ORDER, last=True)


def dedup_last(projected: DataFrame) -> DataFrame:
    """The last landed copy per film: the row sequential upserts leave in the store."""
    return last_copies(projected).select(*DEDUP_LAST_COLUMNS)


def load_counts(raw: DataFrame) -> DataFrame:
    """Per landed file: records, and genre ids the loader attempts to link."""
    return raw.groupBy("src_file").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.size(genre_id_list("genres", "genre_ids"))), F.lit(0))
        .cast("bigint")
        .alias("links"),
    )


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Films with several landed rows: copies, distinct versions, files and revenue range.

    A version is a distinct value of the whole landed record, nulls equal to nulls.
    """
    revenue = integral_numeral("revenue")
    keyed = raw.filter(F.col("id").isNotNull())
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    per_film = keyed.groupBy(F.col("id").alias("tmdb_id")).agg(
        F.count("*").alias("copies"),
        F.count_distinct(record).alias("versions"),
        F.count_distinct("src_file").alias("files"),
        F.min(F.struct(*SOURCE_ORDER))["src_file"].alias("first_file"),
        F.max(F.struct(*SOURCE_ORDER))["src_file"].alias("last_file"),
        F.min(revenue).alias("min_revenue"),
        F.max(revenue).alias("max_revenue"),
    )
    return per_film.filter(F.col("copies") > 1)
