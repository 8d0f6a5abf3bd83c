"""Store merges on hand-built batches: reloads, reclassification, failing gates, deletes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from marquee.operators import loader
from marquee.operators import store as ops
from marquee.plans.films import FilmBatch
from marquee.plans.store import StoreMerge
from marquee.schemas import STORED_FILMS
from tests.fixtures import edge_rows, frames

T1 = dt.datetime(2026, 5, 1)
T2 = dt.datetime(2026, 5, 2)


def load(spark, store, rows, run_ts):
    raw, genres = frames(spark, rows)
    return StoreMerge(FilmBatch(raw, genres), store, run_ts).write()


def test_constraint_violations_are_counted(spark):
    films = spark.createDataFrame(
        [(1, 10, "a", 5, 5, 100, T1, T1), (1, 10, None, 0, -1, 99, T1, None)],
        "film_id bigint, tmdb_id bigint, title string, budget bigint, revenue bigint, vote_count int, "
        "created_at timestamp, updated_at timestamp",
    )
    genres = spark.createDataFrame([(1, "x"), (1, "x")], "genre_id int, name string")
    links = spark.createDataFrame([(1, 1), (1, 1), (2, 7)], "film_id bigint, genre_id int")
    got = {r.constraint_name: r.violations for r in ops.constraint_violations(films, genres, links).collect()}
    assert got == {
        "films_pkey": 1, "films_tmdb_id_key": 1, "films_not_null": 1, "chk_budget_positive": 1,
        "chk_revenue_positive": 1, "chk_vote_count": 1, "genres_pkey": 1, "genres_name_key": 1,
        "film_genres_pkey": 1, "film_genres_film_id_fkey": 1, "film_genres_genre_id_fkey": 1,
    }


def test_direct_loader_keeps_last_copy_and_zero_runtime(spark):
    rows = [edge_rows()[0], edge_rows()[5], edge_rows()[9]]
    raw, _ = frames(spark, rows)
    proj = loader.loader_projection(raw)
    last = {r.tmdb_id: r for r in loader.dedup_last(proj).collect()}
    assert last[1].revenue == 1 and last[6].runtime == 0
    assert all(r.valid for r in proj.collect())
    bad, _ = frames(spark, [edge_rows()[15]])
    assert [r.valid for r in loader.loader_projection(bad).collect()] == [False]


def test_new_ids_follow_source_order_above_the_largest(spark):
    stored = spark.createDataFrame(
        [(40, 5, None, "x", None, None, 1, 1, None, 100, None, None, None, T1, T1)], STORED_FILMS
    )
    batch = spark.createDataFrame(
        [(7, "films_2011_0000.json", 3), (5, "films_2010_0000.json", 9), (9, "films_2010_0000.json", 2),
         (8, "films_2011_0000.json", 0)],
        "tmdb_id bigint, src_file string, src_pos int",
    )
    keys = {r.tmdb_id: (r.film_id, r.is_new) for r in ops.surrogate_keys(batch, stored).collect()}
    assert keys == {5: (40, False), 9: (41, True), 8: (42, True), 7: (43, True)}


def test_numbering_across_position_slices(spark, monkeypatch):
    monkeypatch.setattr(ops, "KEY_SLICE", 2)
    stored = spark.createDataFrame([], STORED_FILMS)
    rows = [(100 + p, "films_2010_0000.json", p) for p in (7, 0, 3, 5, 1, 2)]
    rows += [(200 + p, "films_2009_0000.json", p) for p in (4, 1)]
    batch = spark.createDataFrame(rows, "tmdb_id bigint, src_file string, src_pos int")
    keys = {r.tmdb_id: r.film_id for r in ops.surrogate_keys(batch, stored).collect()}
    in_order = [201, 204, 100, 101, 102, 103, 105, 107]
    assert [keys[t] for t in in_order] == list(range(1, 9))
