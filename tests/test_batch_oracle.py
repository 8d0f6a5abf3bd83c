"""Batch jobs against reference SQL for the rows they return."""

from __future__ import annotations

import pytest

from marquee.plans import batch, batch_sql, films_sql
from tests.oracle import assert_same_rows

CASES = [
    ("quality_gate", batch_sql.QUALITY_GATE_SQL),
    ("reconcile_stages", batch_sql.RECONCILE_STAGES_SQL),
    ("run_etl", films_sql.GENRE_DECADE_SUMMARY_SQL),
    ("run_etl_csv_only", films_sql.ENRICHED_FILMS_SQL),
    ("sequential_year_load", batch_sql.SEQUENTIAL_YEAR_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(batch, name)(spark, sf001)
    assert_same_rows(df, sf001, sql)
