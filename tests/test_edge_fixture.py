"""The cleaning, metric and summary rules on a hand-built batch with one trap per row."""

from __future__ import annotations

import pytest

from marquee.operators import cleaning, metrics, summary
from marquee.plans.films import FilmBatch
from tests.fixtures import edge_rows, frames


@pytest.fixture(scope="module")
def batch(spark):
    raw, genres = frames(spark, edge_rows())
    return FilmBatch(raw, genres)


def test_cleaning_report(batch):
    rows = [tuple(r) for r in batch.report().collect()]
    outs = {r[0]: r[2] for r in rows}
    assert rows[0][1] == 19
    assert outs == {
        "null_required": 18,
        "dup_tmdb_id": 16,
        "range_budget": 15,
        "range_revenue": 14,
        "range_vote_count": 13,
        "range_vote_average": 12,
        "normalize_runtime": 12,
        "range_release_year": 11,
    }
    reasons = {r[0]: r[4] for r in rows}
    assert reasons["normalize_runtime"] == "nulled 1 implausible runtimes"
    assert reasons["null_required"] == "null in one of ['tmdb_id', 'title', 'budget', 'revenue', 'vote_count']"
    assert reasons["range_vote_average"] == "vote_average outside [0.0, 10.0]"


def test_survivors_and_links(batch):
    films = {r.tmdb_id: r for r in batch.films.collect()}
    assert sorted(films) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 16]
    assert batch.pruned.count() == 12
    assert films[6].title == "Orig" and films[6].original_language == "en" and films[6].runtime is None
    assert films[7].release_date is None and films[7].release_year is None
    assert films[1].revenue == 60000000  # the first copy wins


def test_rejected_rows_account_for_every_row(batch):
    rejected = batch.rejected().collect()
    kept = batch.films.count()
    assert len(rejected) + kept == 19
    stages = {(r.src_pos, r.stage) for r in rejected}
    assert (9, "dup_tmdb_id") in stages and (10, "null_required") in stages
    assert (12, "range_budget") in stages and (13, "dup_tmdb_id") in stages


def test_derived_labels(batch):
    e = {r.tmdb_id: r for r in batch.enriched().collect()}
    assert (e[1].roi, e[1].profit_margin, e[1].budget_tier, e[1].performance, e[1].decade) == (
        3.0, 0.667, "Mid ($10-50M)", "Hit (>=2x)", "2010s")
    assert e[1].genres == "Action, Drama"
    assert (e[2].budget_tier, e[2].roi, e[2].performance) == ("Low (<$10M)", 1.0, "Flop (<1x)")
    assert (e[3].budget_tier, e[3].roi, e[3].performance) == ("Mid ($10-50M)", 2.0, "Profitable (1-2x)")
    assert (e[4].budget_tier, e[4].profit, e[4].roi, e[4].performance) == ("High ($50-150M)", 60000, 1.0, "Flop (<1x)")
    assert (e[5].budget_tier, e[5].roi, e[5].performance) == ("Blockbuster (>=$150M)", 3.0, "Hit (>=2x)")
    assert e[8].genres == "TV Movie, Thriller"
    assert e[9].genres is None
    assert e[7].decade is None


def test_empty_input_gives_no_summary(spark):
    raw, genres = frames(spark, [])
    assert FilmBatch(raw, genres).summary().count() == 0


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("a", 2.0), ("a", 10.0), ("b", 5.0), ("b", None)],
                               "g string, v double")
    got = {r.g: r.m for r in summary.exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 3.0, "b": 5.0}


def test_dedup_picks_smallest_source_position(spark):
    rows = [
        ("films_2011_0000.json", 0, 7, "late"),
        ("films_2010_0001.json", 5, 7, "first"),
        ("films_2010_0001.json", 9, 7, "middle"),
        ("films_2010_0001.json", 5, 7, "first"),  # an exact replay
    ]
    df = spark.createDataFrame(rows, "src_file string, src_pos int, tmdb_id bigint, title string")
    out = cleaning.first_per_key(df, "tmdb_id").collect()
    assert [r.title for r in out] == ["first"]
    last = cleaning.first_per_key(df, "tmdb_id", last=True).collect()
    assert [r.title for r in last] == ["late"]


def test_fanout_counts_a_film_once_per_genre(batch):
    fan = metrics.film_genre_fanout(batch.enriched(), batch.pruned, batch.genres)
    per_film = {r.tmdb_id: r["count"] for r in fan.groupBy("tmdb_id").count().collect()}
    assert per_film[1] == 2 and per_film[8] == 2 and 9 not in per_film
