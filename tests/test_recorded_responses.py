"""Paging, retry and not-found rules over recorded responses built in the test.

Every response body here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.plans import extract
from marquee.schemas import DETAIL_RESPONSES, LISTING_PAGES
from marquee.session import JobFailure
from marquee.sources import recorded

TS = dt.datetime(2026, 1, 6)


def page_body(page, ids, total=None):
    body = {"page": page, "results": [{"id": i, "title": f"T{i}", "vote_count": 200} for i in ids]}
    if total is not None:
        body["total_pages"] = total
    return json.dumps(body)


def listing(spark, rows):
    """rows: (year, page, attempt, status, body)."""
    data = [(n, 1, y, p, a, TS, s, b) for n, (y, p, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, LISTING_PAGES)


def details(spark, rows):
    """rows: (tmdb_id, attempt, status, body)."""
    data = [(100 + n, 1, t, a, TS, s, b) for n, (t, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, DETAIL_RESPONSES)


def test_check_payload(spark):
    pages = listing(spark, [
        (2001, 1, 1, 200, page_body(1, [1])),
        (2001, 2, 1, 200, '{"results": null}'),
        (2001, 3, 1, 200, "[1, 2]"),
        (2001, 4, 1, 503, "<html>Service Unavailable</html>"),
        (2001, 5, 1, 500, None),
        (2001, 6, 1, 200, '{"Results": []}'),
    ])
    got = [r.ok for r in recorded.check_payload(pages).orderBy("response_id").collect()]
    assert got == [True, True, False, False, False, False]


def test_paging_stops_at_the_page_cap(spark):
    rows = [(2005, p, 1, 200, page_body(p, [p], total=600)) for p in range(1, 503)]
    plan = recorded.listing_pages_read(listing(spark, rows)).collect()
    assert [(r.last_page, r.failure) for r in plan] == [(500, None)]
    assert recorded.paged_source(listing(spark, rows)).count() == 500


def test_missing_total_pages_means_one_page(spark):
    rows = [(2003, 1, 1, 200, page_body(1, [1, 2, 3])), (2003, 2, 1, 200, page_body(2, [4]))]
    out = recorded.paged_source(listing(spark, rows)).orderBy("pos_in_page").collect()
    assert [(r.page, r.pos_in_page, r.id) for r in out] == [(1, 0, 1), (1, 1, 2), (1, 2, 3)]


def test_retried_page_uses_first_usable_attempt(spark):
    rows = [
        (2004, 1, 1, 429, None),
        (2004, 1, 2, 502, '{"error": "upstream timeout"}'),
        (2004, 1, 3, 200, page_body(1, [9], total=1)),
        (2004, 1, 4, 200, page_body(1, [8], total=1)),
    ]
    assert [r.id for r in recorded.paged_source(listing(spark, rows)).collect()] == [9]


def test_listing_failures_fail_the_read(spark):
    not_found = [(2006, 1, 1, 200, page_body(1, [1], total=2)), (2006, 2, 1, 404, '{"status_code": 34}')]
    with pytest.raises(JobFailure):
        recorded.paged_source(listing(spark, not_found))
    never_answered = [(2007, 1, 1, 200, page_body(1, [1], total=3)), (2007, 2, 1, 500, None),
                      (2007, 2, 2, 500, None), (2007, 2, 3, 500, None), (2007, 3, 1, 200, page_body(3, [2], total=3))]
    with pytest.raises(JobFailure):
        recorded.paged_source(listing(spark, never_answered))
    gap = [(2008, 1, 1, 200, page_body(1, [1], total=3)), (2008, 3, 1, 200, page_body(3, [2], total=3))]
    with pytest.raises(JobFailure):
        recorded.paged_source(listing(spark, gap))


def detail_body(i, budget=1000, revenue=2000, genres=True):
    body = {"id": i, "imdb_id": f"tt{i}", "budget": budget, "revenue": revenue, "runtime": 90}
    if genres:
        body["genres"] = [{"id": 18, "name": "Drama"}]
    return json.dumps(body)


def test_detail_outcomes(spark):
    d = details(spark, [
        (1, 1, 200, detail_body(1)),
        (2, 1, 404, '{"status_code": 34}'),
        (3, 1, 500, None), (3, 2, 429, None), (3, 3, 200, detail_body(3, genres=False)),
        (4, 1, 500, None), (4, 2, 500, None), (4, 3, 503, None), (4, 4, 200, detail_body(4)),
    ])
    got = {r.tmdb_id: (r.outcome, r.attempts, r.budget) for r in recorded.keyed_fetch(d).collect()}
    assert got == {1: ("ok", 1, 1000), 2: ("not_found", 1, None), 3: ("ok", 3, 1000), 4: ("failed", 3, None)}


def test_merge_skips_not_found_and_fails_on_failed(spark):
    pages = listing(spark, [(2010, 1, 1, 200, page_body(1, [1, 2, 3], total=1))])
    good = details(spark, [(1, 1, 200, detail_body(1)), (2, 1, 404, "{}"),
                           (3, 1, 200, detail_body(3, budget=0, genres=False))])
    merged = extract.merged_candidates(pages, good)
    extract.require_complete(pages, merged)
    found = {r.id: r for r in recorded.found(merged).collect()}
    assert sorted(found) == [1, 3] and found[3].genres == []
    kept = extract.extract_rows(merged).collect()
    assert [(r.id, r.src_pos) for r in kept] == [(1, 0)]
    bad = details(spark, [(1, 1, 200, detail_body(1)), (2, 1, 500, None), (2, 2, 500, None), (2, 3, 500, None),
                          (3, 1, 200, detail_body(3))])
    with pytest.raises(JobFailure):
        extract.require_complete(pages, extract.merged_candidates(pages, bad))


def test_years_to_fetch(spark):
    landed = spark.range(2000, 2025).select(F.col("id").cast("int").alias("extract_year"))
    assert [r.extract_year for r in extract.years_to_fetch(spark, landed).orderBy("extract_year").collect()] == [
        2025, 2026]
    assert extract.years_to_fetch(spark, landed, force=True).count() == 27
