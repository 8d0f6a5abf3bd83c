"""Small landed batches built in tests. All film rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marquee.schemas import GENRE_LOOKUP, RAW_FILMS

GENRES = [(18, "Drama"), (28, "Action"), (37, "Western"), (53, "Thriller"), (10770, "TV Movie")]
NAMES = dict(GENRES)

DEFAULTS = {
    "title": None,  # "T<id>" unless overridden
    "original_title": None,
    "original_language": "en",
    "release_date": "2010-06-15",
    "vote_count": "500",
    "vote_average": "7.0",
    "popularity": "1.0",
    "genre_ids": [28],
    "imdb_id": None,
    "budget": "20000000",
    "revenue": "60000000",
    "runtime": "100",
    "genres": [28],
}


def raw_row(pos: int, film_id, src_file: str = "films_2010_0000.json", **over):
    """One landed record with the fixture's defaults; ``genres`` is given as ids."""
    rec = dict(DEFAULTS)
    rec["title"] = f"T{film_id}"
    rec.update(over)
    genres = rec["genres"]
    genres = None if genres is None else [(g, NAMES.get(g, f"G{g}")) for g in genres]
    year = int(src_file.split("_")[1])
    return (
        src_file, pos, year, dt.datetime(2026, 1, 10), film_id,
        rec["title"], rec["original_title"], rec["original_language"], rec["release_date"],
        rec["vote_count"], rec["vote_average"], rec["popularity"], rec["genre_ids"], rec["imdb_id"],
        rec["budget"], rec["revenue"], rec["runtime"], genres,
    )


def edge_rows():
    """Nineteen rows in source order, one trap of the cleaning rules each."""
    return [
        raw_row(0, 1),
        raw_row(1, 2, budget="10000000", revenue="10000000"),
        raw_row(2, 3, budget="50000000", revenue="100000000"),
        raw_row(3, 4, budget="150000000", revenue="150060000"),
        raw_row(4, 5, budget="150000001", revenue="450000003"),
        raw_row(5, 6, title="", original_title="Orig", original_language="eng", runtime="0"),
        raw_row(6, 7, release_date=""),
        raw_row(7, 8, genres=[], genre_ids=[53, 10770]),
        raw_row(8, 9, genres=[], genre_ids=[]),
        raw_row(9, 1, genres=[18], revenue="1"),
        raw_row(10, 10, budget="n/a"),
        raw_row(11, 10),
        raw_row(12, 11, budget="0"),
        raw_row(13, 11),
        raw_row(14, 12, revenue="-5"),
        raw_row(15, 13, vote_count="99"),
        raw_row(16, 14, vote_average="10.5"),
        raw_row(17, 15, release_date="1999-12-31"),
        raw_row(18, 16, vote_average=None, vote_count="100"),
    ]


def frames(spark: SparkSession, rows):
    return spark.createDataFrame(rows, RAW_FILMS), spark.createDataFrame(GENRES, GENRE_LOOKUP)
