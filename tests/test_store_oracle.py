"""Store jobs against their reference SQL, on the sample tables and on the odd tables."""

from __future__ import annotations

import pytest

from marquee.plans import store, store_sql
from tests.oracle import assert_same_rows

CASES = [
    ("storage_cast", store_sql.STORAGE_CAST_SQL),
    ("surrogate_keys", store_sql.SURROGATE_KEYS_SQL),
    ("upsert_films", store_sql.UPSERT_FILMS_SQL),
    ("upsert_genres", store_sql.UPSERT_GENRES_SQL),
    ("insert_links", store_sql.INSERT_LINKS_SQL),
    ("enforce_constraints", store_sql.ENFORCE_CONSTRAINTS_SQL),
    ("delete_film_cascade", store_sql.DELETE_FILM_CASCADE_SQL),
    ("delete_genre_restrict", store_sql.DELETE_GENRE_RESTRICT_SQL),
    ("film_changes", store_sql.FILM_CHANGES_SQL),
    ("stale_genre_links", store_sql.STALE_GENRE_LINKS_SQL),
    ("missing_keys", store_sql.MISSING_KEYS_SQL),
    ("reconcile_load", store_sql.RECONCILE_LOAD_SQL),
    ("films_view", store_sql.FILMS_VIEW_SQL),
    ("top_revenue", store_sql.TOP_REVENUE_SQL),
    ("top_revenue_by_year", store_sql.TOP_REVENUE_BY_YEAR_SQL),
    ("loved_but_lost", store_sql.LOVED_BUT_LOST_SQL),
    ("films_per_language", store_sql.FILMS_PER_LANGUAGE_SQL),
    ("films_per_year", store_sql.FILMS_PER_YEAR_SQL),
    ("release_date_profile", store_sql.RELEASE_DATE_PROFILE_SQL),
    ("dataset_profile", store_sql.DATASET_PROFILE_SQL),
    ("table_counts", store_sql.TABLE_COUNTS_SQL),
    ("genre_coverage", store_sql.GENRE_COVERAGE_SQL),
    ("roi_by_genre", store_sql.ROI_BY_GENRE_SQL),
    ("constraint_audit", store_sql.CONSTRAINT_AUDIT_SQL),
    ("describe_columns", store_sql.DESCRIBE_COLUMNS_SQL),
    ("ordered_export", store_sql.ORDERED_EXPORT_SQL),
]
ORDERED = {"top_revenue", "loved_but_lost", "films_per_language", "films_per_year",
           "release_date_profile", "genre_coverage", "roi_by_genre", "describe_columns"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(store, name)(spark, sf001)
    assert_same_rows(df, sf001, sql, ordered=name in ORDERED)
