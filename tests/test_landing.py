"""The JSON-array landing: exact round trips and scans of array files.

All records here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from marquee.schemas import RECORD_COLUMNS
from marquee.sources import landing
from tests.fixtures import edge_rows, frames


def test_years_round_trip_exactly(spark):
    raw, genres = frames(spark, edge_rows())
    records = raw.select("extract_year", "src_pos", *RECORD_COLUMNS)
    fetched = spark.createDataFrame([(2010,), (2011,)], "extract_year int")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing.write_years(records, fetched, root)
    landing.write_genres(genres, root)
    back = landing.read_films(spark, root)
    want = sorted(tuple(r) for r in raw.select("src_pos", "extract_year", *RECORD_COLUMNS).collect())
    got = sorted(tuple(r) for r in back.select("src_pos", "extract_year", *RECORD_COLUMNS).collect())
    assert got == want
    assert {r.src_file for r in back.collect()} == {"films_2010.json"}
    years = sorted(r.extract_year for r in landing.landed_years(spark, root).collect())
    assert years == [2010, 2011]  # the fetched year without records lands as []
    assert sorted(tuple(r) for r in landing.read_genres(spark, root).collect()) == sorted(
        tuple(r) for r in genres.collect())


def test_refetch_replaces_only_fetched_years(spark):
    raw, _ = frames(spark, edge_rows())
    records = raw.select("extract_year", "src_pos", *RECORD_COLUMNS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing.write_years(records, spark.createDataFrame([(2010,), (2012,)], "extract_year int"), root)
    again = records.filter(F.col("src_pos") < 3).withColumn("extract_year", F.lit(2012))
    landing.write_years(again, spark.createDataFrame([(2012,)], "extract_year int"), root)
    counts = {r.extract_year: r["count"] for r in landing.read_films(spark, root).groupBy("extract_year").count().collect()}
    assert counts == {2010: 19, 2012: 3}


def test_scan_json_arrays(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrays = {
        "films_2003_0000.json": [{"id": 1, "title": "A", "budget": "12.0", "genres": [{"id": 18, "name": "Drama"}]},
                                 {"id": 2, "title": "B", "genre_ids": [28]}],
        "films_2004_0000.json": [],
    }
    for name, recs in arrays.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(recs, fh, indent=2)
    rows = landing.scan_json_arrays(spark, f"{folder}/films_*.json").orderBy("src_pos").collect()
    assert [(r.src_file, r.src_pos, r.extract_year, r.id, r.budget) for r in rows] == [
        ("films_2003_0000.json", 0, 2003, 1, "12.0"), ("films_2003_0000.json", 1, 2003, 2, None)]
    assert rows[0].genres[0].name == "Drama" and rows[1].genre_ids == [28]
