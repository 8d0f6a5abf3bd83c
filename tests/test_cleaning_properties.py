"""Cleaning on random dirty batches against a brute-force version of the rules.

The batches are generated, not real: ids from a small pool so copies collide, and
measure text drawn from clean and dirty forms.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import cleaning
from marquee.schemas import RAW_FILMS

NUMERAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MONEY = ["20000000", "0", "-5", "", "n/a", "12500000.0", "1e7", "2.5e7", "12.5", None, "NaN", "999"]
VOTES = ["500", "99", "100", "1.5e2", "", None, "abc"]
RATINGS = ["7.0", "10.5", "-1.0", "NaN", None, "", "0", "10"]
RUNTIMES = ["100", "0", "1001", "1000", "1", None, "n/a"]
DATES = ["2010-06-15", "", None, "1999-12-31", "2027-01-01", "2013-02-30", "2013/07/04", "2014"]
TITLES = ["T", "", None, "  spaced  ", "Ōkami"]


def integral(text):
    if text is None or not NUMERAL.match(text):
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d != d.to_integral_value() or abs(d) >= 2**63:
        return None
    return int(d)


def floating(text):
    return float(text) if text is not None and NUMERAL.match(text) else None


def date_year(text):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text).year
    except ValueError:
        return None


def brute_force(rows):
    typed = []
    for r in rows:
        src_file, src_pos, _, _, fid, title, orig, *_ = r
        rec = dict(zip([f.name for f in RAW_FILMS.fields], r))
        t = title if title not in (None, "") else orig
        typed.append({
            "tmdb_id": fid, "title": t, "budget": integral(rec["budget"]), "revenue": integral(rec["revenue"]),
            "vote_count": integral(rec["vote_count"]), "vote_average": floating(rec["vote_average"]),
            "runtime": integral(rec["runtime"]), "year": date_year(rec["release_date"]),
            "order": (src_file.encode(), src_pos),
        })
    complete = [t for t in typed if all(t[k] is not None for k in ("tmdb_id", "title", "budget", "revenue", "vote_count"))]
    first = {}
    for t in complete:
        if t["tmdb_id"] not in first or t["order"] < first[t["tmdb_id"]]["order"]:
            first[t["tmdb_id"]] = t
    kept = {}
    for k, t in first.items():
        if t["budget"] <= 0 or t["revenue"] <= 0 or t["vote_count"] < 100:
            continue
        if t["vote_average"] is not None and not 0 <= t["vote_average"] <= 10:
            continue
        if t["year"] is not None and not 2000 <= t["year"] <= 2026:
            continue
        rt = t["runtime"] if t["runtime"] is not None and 1 <= t["runtime"] <= 1000 else None
        kept[k] = (t["budget"], t["revenue"], t["vote_count"], rt, t["order"][1])
    return kept


row = st.tuples(
    st.sampled_from(["films_2010_0000.json", "films_2011_0000.json", "films_2010_0001.json"]),
    st.integers(0, 30),
    st.sampled_from([1, 2, 3, 4, 5, None]),
    st.sampled_from(TITLES), st.sampled_from(["Orig", "", None]),
    st.sampled_from(DATES), st.sampled_from(VOTES), st.sampled_from(RATINGS),
    st.sampled_from(MONEY), st.sampled_from(MONEY), st.sampled_from(RUNTIMES),
)


def to_raw(r):
    src_file, pos, fid, title, orig, date, votes, rating, budget, revenue, runtime = r
    return (src_file, pos, 2010, dt.datetime(2026, 1, 10), fid, title, orig, "en", date, votes, rating, "1.0",
            [28], None, budget, revenue, runtime, None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_cleaning_matches_brute_force(spark, rows):
    # One record per source position: copies of a position must be exact replays.
    seen, raw_rows = {}, []
    for r in rows:
        key = (r[0], r[1])
        raw_rows.append(seen.setdefault(key, to_raw(r)))
    raw = spark.createDataFrame(raw_rows, RAW_FILMS)
    want = brute_force(raw_rows)
    cand = cleaning.film_candidates(raw.repartition(3))
    got = {r.tmdb_id: (r.budget, r.revenue, r.vote_count, r.runtime, r.src_pos)
           for r in cleaning.clean_from_candidates(cand).collect()}
    assert got == want
    one = {r.tmdb_id for r in cleaning.clean_films(raw.coalesce(1)).collect()}
    assert one == set(want)
    rejected = cleaning.rejected_rows(raw, cleaning.film_candidates(raw)).count()
    assert rejected + len(want) == len(raw_rows)
    report = cleaning.cleaning_report(cleaning.film_candidates(raw)).collect()
    assert report[0].rows_in == len(raw_rows) and report[-1].rows_out == len(want)
