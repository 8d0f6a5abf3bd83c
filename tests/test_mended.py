"""Results that must not depend on partitioning, reruns, a broken store or odd text."""

from __future__ import annotations

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from marquee.functions import parsing, payload
from marquee.plans import batch, extract, store
from marquee.plans.films import FilmBatch
from marquee.operators import reports
from marquee.session import new_run_dir
from marquee.sources.landing import landed_years


def test_every_fetched_year_lands_and_a_rerun_resumes(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/listing_pages.parquet")
    latest = pages.agg(F.max("run_id")).first()[0]
    fetched = {r.extract_year for r in pages.where((F.col("page") == 1) & (F.col("run_id") == latest)).collect()}
    assert {r.extract_year for r in extract.landing_write(spark, tiny).collect()} == fetched
    landing = new_run_dir(spark, "test-landing")
    first = extract.run_extract(spark, tiny, landing=landing)
    assert first.count() > 0 and landed_years(spark, landing).count() > 0
    assert extract.run_extract(spark, tiny, landing=landing).count() == 0


def test_numerals_dates_and_payloads_by_hand(spark):
    numbers = {
        "12": 12, "-7": -7, "12.0": 12, "1e3": 1000, "1.25e2": 125, "100e-2": 1, "0.000": 0, "00012.50e1": 125,
        "1e-20": None, "12.0000000000000000001": None, "12\n": None, "12.5": None, "": None, "n/a": None, "1e40": None,
        "9223372036854775807.0": 9223372036854775807, "0e99999999999": 0, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in numbers], "t string")
    assert {r.t: r.n for r in rows.select("t", parsing.integral_numeral("t").alias("n")).collect()} == numbers
    dates = {"2013-07-04": datetime.date(2013, 7, 4), "2013-07-04\n": None, "2013-02-30": None}
    rows = spark.createDataFrame([(k,) for k in dates], "t string")
    assert {r.t: r.d for r in rows.select("t", parsing.iso_date("t").alias("d")).collect()} == dates
    bodies = {
        '{"results": null}': True, '{"results": []} trailing': False, "{'results': 1}": False, "[]": False,
        '{"Results": 1}': False, "<html>": False, None: False,
    }
    rows = spark.createDataFrame([(k,) for k in bodies], "t string")
    assert {r.t: r.ok for r in rows.select("t", payload.json_object_has_key("t", "results").alias("ok")).collect()} == bodies


def test_columns_come_from_the_table(spark):
    rows = reports.describe_columns(spark, spark.createDataFrame([], "b int, a string")).collect()
    assert [tuple(r) for r in rows] == [(1, "b", "int"), (2, "a", "string")]


def test_direct_load_keeps_the_last_copy(spark, tiny):
    films = batch.run_direct_load(spark, tiny)
    ids = [r.tmdb_id for r in films.select("tmdb_id").collect()]
    landed = spark.read.parquet(f"{tiny}/extracted_films.parquet")
    last = landed.groupBy("id").agg(F.max_by("revenue", F.struct("src_file", "src_pos")).cast("double").cast("long").alias("last"))
    assert len(ids) == len(set(ids))
    joined = last.join(films, last.id == films.tmdb_id, "left")
    assert joined.where("revenue IS NULL OR revenue != last").count() == 0


def test_an_old_broken_link_does_not_stop_a_genre_merge(spark, tiny):
    merge = store.StoreMerge(FilmBatch.from_folder(spark, tiny), store.open_store(spark, tiny))
    broken = merge.stored_links.limit(1).select("film_id", F.lit(987654).alias("genre_id"))
    merge.stored_links = merge.stored_links.unionByName(broken)
    merged = merge.write(films=False, links=False)["genres"]
    assert merged.join(merge.stored_genres, "genre_id", "left_anti").count() == merged.count() - merge.stored_genres.count()
