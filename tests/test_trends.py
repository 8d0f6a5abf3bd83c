"""Ranks, subtotals, film versions and catalogue tables."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict

import pytest

from marquee.operators import reports, summary, trends
from marquee.operators.history import film_versions
from marquee.plans import films, films_sql, history, store
from marquee.schemas import DETAIL_RESPONSES, LISTING_PAGES
from marquee.session import JobFailure, new_run_dir
from marquee.sources.catalog import VIEW, StoreCatalog
from marquee.sources.landing import read_films
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_mean_rating_is_the_same_in_any_partitioning(spark, partitions):
    rows = [("Drama", "2020s", i, r, 1.0, 1, 1) for i, r in enumerate((4.5, 6.7, 6.4, 8.1))]
    columns = "genre_name string, decade string, tmdb_id long, vote_average double, roi double, profit long, budget long"
    fan = spark.createDataFrame(rows, columns).repartition(partitions)
    for report in (summary.genre_decade_summary, summary.approx_genre_decade_summary):
        assert report(fan).first()["avg_vote_average"] == 6.42


@pytest.mark.parametrize(
    "job, sql",
    [(films.genre_gap_trend, films_sql.GENRE_GAP_TREND_SQL), (films.catalogue_cube, films_sql.CATALOGUE_CUBE_SQL)],
    ids=["genre_gap_trend", "catalogue_cube"],
)
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_reports_equal_their_sql(spark, data_dir, job, sql, size):
    assert_same_rows(job(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", sql)


def test_places_with_many_ties_equal_counting(spark):
    values = defaultdict(list)
    for i in range(3000):
        values["a" if i % 3 else "b"].append(i * i % 97 if i % 2 else 50)
    rows = [(g, v) for g, of in values.items() for v in of]
    found = trends.places(spark.createDataFrame(rows, "g string, v long"), "g", "v", "place").collect()
    assert {(r.g, r.v): r.place for r in found} == {
        (g, v): 2 * sum(o < v for o in values[g]) + values[g].count(v) for g, v in set(rows)
    }


def test_versions_follow_changes_gaps_and_returns(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 8)]
    figures = {1: [5, 5, 6, 6, 5], 2: [5, None, 5, 6, None], 3: [None, None, None, 7, 7]}
    rows = [(film, run, day[run], 1, r, 100, None) for film, runs in figures.items() for run, r in enumerate(runs) if r]
    columns = "tmdb_id long, run_no int, started_at timestamp, budget long, revenue long, vote_count long, vote_average double"
    found = film_versions(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.tmdb_id, r.version, r.valid_from, r.valid_to, r.revenue, r.runs) for r in found) == [
        (1, 1, day[0], day[2], 5, 2), (1, 2, day[2], day[4], 6, 2), (1, 3, day[4], None, 5, 1),
        (2, 1, day[0], day[3], 5, 2), (2, 2, day[3], None, 6, 1), (3, 1, day[3], None, 7, 2),
    ]


def recording(spark, runs):
    """Made-up API responses: ``runs`` maps a run to its start and, by year, films with their revenue."""
    pages, details = [], []
    for run, (start, years) in runs.items():
        for year, revenue in years.items():
            listed = [{"id": i, "title": f"T{i}", "original_language": "en", "release_date": f"{year}-05-01", "vote_count": 500,
                       "vote_average": 6.5, "popularity": 1.0, "genre_ids": [18]} for i in revenue]
            body = json.dumps({"page": 1, "total_pages": 1, "results": listed})
            pages.append((len(pages), run, year, 1, 1, start, 200, body))
            for i, r in revenue.items():
                body = json.dumps({"id": i, "budget": 10, "revenue": r, "runtime": 90, "genres": []})
                details.append((len(details), run, i, 1, start, 200, body))
    return spark.createDataFrame(pages, LISTING_PAGES), spark.createDataFrame(details, DETAIL_RESPONSES)


def test_runs_are_replayed_in_order_and_land_by_year(spark):
    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    first = recording(spark, {7: (day[2], {2010: {1: 30, 2: 5}}), 9: (day[0], {2010: {1: 20, 2: 5, 3: 0}, 2011: {4: 8}})})
    later = recording(spark, {7: (day[3], {2010: {1: 20}}), 1: (day[1], {2011: {4: 8, 5: 1}})})
    replay = history.RunHistory([first, later])
    landing = new_run_dir(spark, "test-landing")
    replay.land(landing)
    assert {(r.extract_year, r.id, r.revenue) for r in read_films(spark, landing).collect()} == {(2010, 1, "20"), (2011, 4, "8"), (2011, 5, "1")}
    found = {(r.tmdb_id, r.version): (r.valid_from, r.revenue, r.runs) for r in film_versions(replay.films()).collect()}
    assert found == {
        (1, 1): (day[0], 20, 1), (1, 2): (day[2], 30, 1), (1, 3): (day[3], 20, 1),
        (2, 1): (day[0], 5, 2), (4, 1): (day[0], 8, 2), (5, 1): (day[1], 1, 1),
    }
    with pytest.raises(JobFailure):
        history.RunHistory([first, (later[0], later[1].where("run_id = 7"))])


def test_history_of_recorded_runs(spark, sf001):
    found = history.run_film_history(spark, sf001)
    rows = found.collect()
    assert len({(r.tmdb_id, r.version) for r in rows}) == len(rows) > 0
    assert any(r.version == 2 for r in rows) and all((r.valid_to is None) or r.valid_from < r.valid_to for r in rows)


def test_tables_survive_a_second_creation_and_the_view_follows(spark, tiny):
    database = f"films_{uuid.uuid4().hex}"
    shown = {r.object_name: r for r in store.create_tables(spark, tiny, database).collect()}
    view = store.films_view(spark, tiny)
    assert {n: r.kind for n, r in shown.items()} == {"films": "table", "genres": "table", "film_genres": "table", VIEW: "view"}
    assert shown[VIEW].column_names == reports.VIEW_COLUMNS and shown[VIEW].row_count == shown["films"].row_count == view.count()
    catalog = StoreCatalog(spark, database)
    assert catalog.table(VIEW).exceptAll(view).isEmpty() and view.exceptAll(catalog.table(VIEW)).isEmpty()
    films_table = catalog.table("films")
    fresh = films_table.limit(1).withColumn("film_id", films_table["film_id"] * 0 - 1)
    catalog.add("films", fresh)
    catalog.create()
    assert catalog.table("films").count() == shown["films"].row_count + 1 == catalog.table(VIEW).count()
    again = {r.object_name: r.row_count for r in store.create_tables(spark, tiny, database).collect()}
    assert again["films"] == shown["films"].row_count + 1
