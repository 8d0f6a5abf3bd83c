"""Landing jobs against their reference SQL, on the sample tables and on the odd tables."""

from __future__ import annotations

import pytest

from marquee.plans import films, films_sql
from tests.oracle import assert_same_rows

CASES = [
    ("flatten_films", films_sql.FLATTEN_FILMS_SQL),
    ("coerce_types", films_sql.COERCE_TYPES_SQL),
    ("drop_null_required", films_sql.DROP_NULL_REQUIRED_SQL),
    ("dedup_first", films_sql.DEDUP_FIRST_SQL),
    ("clean_films", films_sql.CLEAN_FILMS_SQL),
    ("cleaning_report", films_sql.CLEANING_REPORT_SQL),
    ("rejected_rows", films_sql.REJECTED_ROWS_SQL),
    ("explode_links", films_sql.EXPLODE_LINKS_SQL),
    ("prune_links", films_sql.PRUNE_LINKS_SQL),
    ("derive_metrics", films_sql.DERIVE_METRICS_SQL),
    ("enriched_films", films_sql.ENRICHED_FILMS_SQL),
    ("film_genre_fanout", films_sql.FILM_GENRE_FANOUT_SQL),
    ("genre_decade_summary", films_sql.GENRE_DECADE_SUMMARY_SQL),
    ("summary_csv_lines", films_sql.SUMMARY_CSV_LINES_SQL),
    ("orphan_links", films_sql.ORPHAN_LINKS_SQL),
    ("tier_performance_matrix", films_sql.TIER_PERFORMANCE_MATRIX_SQL),
    ("rating_roi_correlation", films_sql.RATING_ROI_CORRELATION_SQL),
    ("rating_roi_fit", films_sql.RATING_ROI_FIT_SQL),
    ("conflicting_copies", films_sql.CONFLICTING_COPIES_SQL),
    ("loader_projection", films_sql.LOADER_PROJECTION_SQL),
    ("dedup_last", films_sql.DEDUP_LAST_SQL),
    ("load_counts", films_sql.LOAD_COUNTS_SQL),
]
ORDERED = {"cleaning_report", "genre_decade_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(films, name)(spark, root)
    assert_same_rows(df, root, sql, ordered=name in ORDERED)
