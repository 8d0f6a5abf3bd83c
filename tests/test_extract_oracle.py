"""Extraction jobs against their reference SQL over the recorded responses."""

from __future__ import annotations

import pytest

from marquee.plans import extract, extract_sql
from tests.oracle import assert_same_rows

CASES = [
    ("check_payload", extract_sql.CHECK_PAYLOAD_SQL),
    ("paged_source", extract_sql.PAGED_SOURCE_SQL),
    ("keyed_fetch", extract_sql.KEYED_FETCH_SQL),
    ("merge_detail", extract_sql.MERGE_DETAIL_SQL),
    ("extract_yield", extract_sql.EXTRACT_YIELD_SQL),
    ("resume_extract", extract_sql.RESUME_EXTRACT_SQL),
    ("run_extract", extract_sql.RUN_EXTRACT_SQL),
    ("landing_write", extract_sql.LANDING_WRITE_SQL),
]
ORDERED = {"resume_extract"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(extract, name)(spark, sf001)
    assert_same_rows(df, sf001, sql, ordered=name in ORDERED)
