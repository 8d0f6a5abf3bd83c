"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so that a dirty batch
cannot change a column's type. The six film measures are read as text so that the
coercion rules, not the reader, decide what is invalid.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRE_ELEMENT = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)
GENRES = T.ArrayType(GENRE_ELEMENT)
GENRE_IDS = T.ArrayType(T.IntegerType())

# One landed film record: the listing fields plus the detail fields, measures as text.
FILM_RECORD_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("vote_count", T.StringType()),
    T.StructField("vote_average", T.StringType()),
    T.StructField("popularity", T.StringType()),
    T.StructField("genre_ids", GENRE_IDS),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("budget", T.StringType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("runtime", T.StringType()),
    T.StructField("genres", GENRES),
]
FILM_RECORD = T.StructType(FILM_RECORD_FIELDS)
RECORD_COLUMNS = [f.name for f in FILM_RECORD_FIELDS]

RAW_FILMS = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_pos", T.IntegerType()),
        T.StructField("extract_year", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *FILM_RECORD_FIELDS,
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("extract_year", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One element of a listing page's results array, as served.
LISTING_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("genre_ids", GENRE_IDS),
        T.StructField("adult", T.BooleanType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("overview", T.StringType()),
    ]
)

LISTING_BODY = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(LISTING_RECORD)),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
    ]
)

DETAIL_BODY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("genres", GENRES),
        T.StructField("status", T.StringType()),
        T.StructField("tagline", T.StringType()),
    ]
)

GENRE_LOOKUP = T.StructType(
    [T.StructField("genre_id", T.IntegerType()), T.StructField("name", T.StringType())]
)

STORED_GENRES = GENRE_LOOKUP

STORED_FILMS = T.StructType(
    [
        T.StructField("film_id", T.LongType()),
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("vote_average", T.DecimalType(4, 2)),
        T.StructField("popularity", T.DecimalType(10, 3)),
        T.StructField("original_language", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
FILM_COLUMNS = [f.name for f in STORED_FILMS.fields]
# The attributes an upsert overwrites, in declared order.
FILM_ATTRIBUTES = FILM_COLUMNS[2:13]

STORED_FILM_GENRES = T.StructType(
    [T.StructField("film_id", T.LongType()), T.StructField("genre_id", T.IntegerType())]
)

TABLES = {
    "raw_films": RAW_FILMS,
    "extracted_films": RAW_FILMS,
    "listing_pages": LISTING_PAGES,
    "detail_responses": DETAIL_RESPONSES,
    "later_listing_pages": LISTING_PAGES,
    "later_detail_responses": DETAIL_RESPONSES,
    "genre_lookup": GENRE_LOOKUP,
    "stored_genres": STORED_GENRES,
    "stored_films": STORED_FILMS,
    "stored_film_genres": STORED_FILM_GENRES,
}
