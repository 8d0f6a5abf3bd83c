"""Bounds of the summary, drift between extraction runs and growth of revenue with age."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import drift
from marquee.operators.confidence import summary_confidence
from marquee.operators.history import revenue_maturity
from marquee.plans import films, history
from marquee.sources import recorded

FANOUT = "tmdb_id long, genre_name string, decade string, roi double"


def resampled(values: np.ndarray, n: int = 40_000) -> tuple[np.ndarray, np.ndarray]:
    """Means and medians of resamples that hold a film, drawn one by one."""
    times = np.random.default_rng(5).poisson(1, (n, len(values)))
    times = times[times.sum(axis=1) > 0]
    return times @ values / times.sum(axis=1), np.array([np.median(np.repeat(values, t)) for t in times])


def test_bounds_hold_the_middle_of_resamples_in_any_partitioning(spark):
    draw = np.random.default_rng(3)
    groups = {
        "One": [2.125], "Two": [0.5, 3.0], "Few": [0.1, 0.1, 0.7, 4.0, 90.0], "Ties": [1.0] * 30 + [2.0] * 31,
        "Skewed": np.round(np.exp(draw.normal(0, 2, 80)), 3).tolist(),
    }
    rows = [(i, g, "2010s", v) for g, of in groups.items() for i, v in enumerate(of)]
    rows += [(900, "One", None, 7.0), (901, "One", "2010s", None)]
    fan = spark.createDataFrame(rows, FANOUT)
    found = {r.genre_name: r for r in summary_confidence(fan.repartition(5)).collect()}
    assert found == {r.genre_name: r for r in summary_confidence(fan.orderBy(F.desc("roi")).coalesce(1)).collect()}
    assert set(found["One"][3:]) == {2.125} and found["One"].film_count == 1
    for genre, values in groups.items():
        r = found[genre]
        assert r.film_count == len(values)
        assert r.mean_roi == pytest.approx(np.mean(values)) and r.median_roi == np.median(values)
        for figures, low, high in zip(resampled(np.array(values)), (r.mean_low, r.median_low), (r.mean_high, r.median_high)):
            near = 1e-9 * max(values)
            for beyond, upto in ((figures < low - near, figures <= low + near), (figures > high + near, figures >= high - near)):
                assert beyond.mean() <= 0.05 and upto.mean() >= 0.005


def test_a_film_in_a_group_twice_is_drawn_as_one(spark):
    rows = [(1, "Drama", "2010s", 2.0)] * 2 + [(2, "Drama", "2010s", 5.0)]
    r = summary_confidence(spark.createDataFrame(rows, FANOUT)).first()
    assert (r.film_count, r.mean_roi, r.median_roi) == (2, 3.0, 2.0)


def test_bounds_cover_the_groups_of_the_summary(spark, tiny):
    found = {(r.genre_name, r.decade): r for r in films.summary_confidence(spark, tiny).collect()}
    groups = {(r.genre_name, r.decade): r for r in films.genre_decade_summary(spark, tiny).collect()}
    assert found.keys() == groups.keys()
    for key, r in found.items():
        assert r.film_count == groups[key].film_count and r.median_roi == pytest.approx(groups[key].median_roi, abs=6e-4)
        assert r.mean_low <= r.mean_roi <= r.mean_high and r.median_low <= r.median_roi <= r.median_high


def test_drift_equals_exact_shares(spark, sf001):
    found = {(r.run_id, r.measure): r for r in history.run_drift(spark, sf001).collect()}
    replay = history.RunHistory(history.recordings(spark, sf001), select=recorded.found)
    order = [r.run_id for r in replay.runs.orderBy("run_no").collect()]
    rows = defaultdict(list)
    for r in replay.rows.collect():
        rows[r.run_id].append(r)
    assert len(found) == len(order) * 6
    for measure in drift.range_rules():
        before = None
        for run in order:
            r, values = found[run, measure], [x[measure] for x in rows[run]]
            known = np.sort(np.array([v for v in values if v is not None], float))
            assert (r.candidates, r.missing) == (len(values), len(values) - len(known))
            for value, share in ((r.median, 0.5), (r.p90, 0.9)):
                low, high = (np.searchsorted(known, value, side) for side in ("left", "right"))
                assert value in known and low - 0.01 * len(known) <= share * len(known) <= high + 0.01 * len(known) + 1
            if before is None:
                assert r.drift is None
            else:
                x = np.union1d(known, before)
                exact = np.abs(np.searchsorted(known, x, "right") / len(known) - np.searchsorted(before, x, "right") / len(before)).max()
                assert r.drift == pytest.approx(exact, abs=0.02)
            before = known


def test_profiles_of_runs_without_values(spark):
    runs = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "run_no int, run_id long")
    columns = "run_no int, budget long, revenue long, runtime int, vote_count int, vote_average double, popularity double"
    rows = spark.createDataFrame([(1, 0, 5, 2000, 99, 10.5, None), (3, 7, -1, 90, 100, 10.0, 1.0)], columns)
    found = {(r.run_id, r.measure): r for r in drift.run_drift(drift.run_profiles(rows, runs)).collect()}
    assert len(found) == 18 and all(r.drift is None for r in found.values())
    assert {m for (run, m), r in found.items() if run == 10 and r.invalid} == {"budget", "runtime", "vote_count", "vote_average"}
    assert {m for (run, m), r in found.items() if run == 30 and r.invalid} == {"revenue"}
    assert found[10, "popularity"].missing == 1 and found[20, "budget"][2:] == (0, 0, 0, None, None, None)


def test_revenue_growth_by_age(spark):
    day = [dt.datetime(y, 1, 1) for y in (2020, 2021, 2022)]
    rows = [(1, 1, 2019, 100), (1, 3, 2019, 150), (2, 1, 2019, 100), (2, 2, 2019, 100), (2, 3, 2019, 90), (3, 1, None, 5), (3, 2, None, 9), (4, 2, 2022, 8), (4, 3, 2022, 8), (5, 1, 2000, 1)]
    made = spark.createDataFrame([(f, n, day[n - 1], y, r) for f, n, y, r in rows], "tmdb_id long, run_no int, started_at timestamp, release_year int, revenue long")
    assert sorted(tuple(r) for r in revenue_maturity(made).collect()) == [
        (-1, 1, 0, 0, 8, 8, 1.0, 1.0), (1, 2, 1, 0, 200, 250, 1.25, 1.25), (2, 1, 0, 1, 100, 90, 0.9, 0.9),
    ]


def test_revenue_growth_of_recorded_runs_equals_a_plain_loop(spark, sf001):
    runs = defaultdict(list)
    for r in history.RunHistory(history.recordings(spark, sf001)).films().collect():
        runs[r.tmdb_id].append(r)
    ratios = defaultdict(list)
    for kept in runs.values():
        kept.sort(key=lambda r: r.run_no)
        for a, b in zip(kept, kept[1:]):
            if a.release_year is not None:
                ratios[a.started_at.year - a.release_year].append(b.revenue / a.revenue)
    found = {r.age: r for r in history.revenue_maturity(spark, sf001).collect()}
    assert {age: (r.films, r.median_growth) for age, r in found.items()} == {age: (len(x), median(x)) for age, x in ratios.items()}
