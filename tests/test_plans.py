"""Physical-plan properties that keep the jobs safe at scale."""

from __future__ import annotations

import pytest

from marquee.plans import films, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACT_JOBS = [
    films.clean_films,
    films.dedup_first,
    films.rejected_rows,
    films.explode_links,
    films.prune_links,
    films.film_genre_fanout,
    films.conflicting_copies,
    films.dedup_last,
    films.load_counts,
    store.storage_cast,
    store.film_changes,
    store.films_view,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_python_and_no_single_task_over_facts(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_global_totals_gather_only_partial_rows(spark, tiny):
    plan = plan_of(films.cleaning_report(spark, tiny))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1] or "partial_" in lines[i + 2]


def test_first_copy_choice_combines_before_the_shuffle(spark, tiny):
    plan = plan_of(films.clean_films(spark, tiny))
    exchange = plan.index("Exchange hashpartitioning(tmdb_id")
    assert "partial_min" in plan[exchange:]  # the map-side aggregate sits below the exchange


def test_genre_lookup_is_broadcast(spark, tiny):
    plan = plan_of(films.film_genre_fanout(spark, tiny))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = plan_of(store.release_date_profile(spark, tiny))
    assert "PushedFilters: [IsNotNull(release_year), EqualTo(release_year,2026)]" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<release_date:date,release_year:int,revenue:bigint>" in scan


def test_top_k_reports_sort_per_task(spark, tiny):
    assert "TakeOrderedAndProject" in plan_of(store.top_revenue(spark, tiny))
    assert "WindowGroupLimit" in plan_of(store.top_revenue_by_year(spark, tiny))
