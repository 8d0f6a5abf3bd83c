"""Composed jobs: the one-pass year-by-year load against sequential upserts, and the
sketch-based summaries against their exact counterparts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.operators import store as ops
from marquee.plans import batch, films
from marquee.session import durable
from marquee.sources.tables import TableFolder

T0 = dt.datetime(2026, 5, 1)


def test_year_by_year_equals_sequential_upserts(spark, tiny):
    t = TableFolder(spark, tiny)
    years = [2017, 2018, 2019, 2020]
    raw = t.raw_films().filter(F.col("extract_year").isin(years))
    stored = t.stored_films()
    one_pass = sorted(tuple(r) for r in batch.year_by_year_films(raw, stored, T0).collect())

    current = stored
    for i, y in enumerate(years):
        year_films = cleaning.clean_films(raw.filter(F.col("extract_year") == y))
        keys = ops.surrogate_keys(year_films, current)
        current = durable(ops.upsert_films(current, ops.storage_cast(year_films), keys,
                                           T0 + dt.timedelta(seconds=i)))
    sequential = sorted(tuple(r) for r in current.collect())
    assert one_pass == sequential


def test_approx_distinct_films_within_two_percent(spark, sf001):
    approx = {r.extract_year: (r.n_rows, r.distinct_films) for r in films.approx_distinct_films(spark, sf001).collect()}
    raw = TableFolder(spark, sf001).raw_films()
    exact = {r.extract_year: (r.n, r.d) for r in raw.groupBy("extract_year").agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for y, (n, d) in exact.items():
        assert approx[y][0] == n
        assert abs(approx[y][1] - d) <= 0.02 * d


def test_approx_summary_close_to_exact(spark, sf001):
    approx = {(r.genre_name, r.decade): r for r in films.approx_genre_decade_summary(spark, sf001).collect()}
    exact = {(r.genre_name, r.decade): r for r in films.genre_decade_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    fan = films.film_genre_fanout(spark, sf001).filter(F.col("decade").isNotNull())
    medians = spark.createDataFrame([(k[0], k[1], a.median_roi) for k, a in approx.items()],
                                    "genre_name string, decade string, m double")
    ranks = fan.join(medians, ["genre_name", "decade"]).groupBy("genre_name", "decade").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("roi") < F.col("m")).alias("below"),
        F.count_if(F.col("roi") <= F.col("m")).alias("at_most"),
    ).collect()
    assert len(ranks) == len(exact)
    for r in ranks:
        middle = (r.n + 1) / 2
        assert r.below - 0.01 * r.n - 1 <= middle <= r.at_most + 0.01 * r.n + 1
    for key, e in exact.items():
        a = approx[key]
        assert (a.avg_vote_average, a.avg_roi, a.total_profit, a.avg_budget) == (
            e.avg_vote_average, e.avg_roi, e.total_profit, e.avg_budget)
        assert abs(a.film_count - e.film_count) <= max(1, 0.02 * e.film_count)


def test_full_job_twice_changes_only_updated_at(spark, tiny):
    from marquee.plans.store import open_store

    t = TableFolder(spark, tiny)
    store = open_store(spark, tiny)
    t1, t2 = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    batch.BatchJob(spark, t.raw_films(), t.genre_lookup(), store, t1).run()
    first = {r.tmdb_id: r.asDict() for r in store.read("films").collect()}
    links1 = sorted(tuple(r) for r in store.read("film_genres").collect())
    batch.BatchJob(spark, t.raw_films(), t.genre_lookup(), store, t2).run()
    second = {r.tmdb_id: r.asDict() for r in store.read("films").collect()}
    links2 = sorted(tuple(r) for r in store.read("film_genres").collect())
    assert first.keys() == second.keys() and links1 == links2
    changed = 0
    for k in first:
        a, b = dict(first[k]), dict(second[k])
        ua, ub = a.pop("updated_at"), b.pop("updated_at")
        assert a == b
        changed += ua != ub
    assert changed == films.clean_films(spark, tiny).count()
