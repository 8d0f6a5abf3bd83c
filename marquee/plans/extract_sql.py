"""Reference SQL (DuckDB dialect) for the extraction jobs over recorded responses."""

from __future__ import annotations

_LISTING_SHAPE = (
    '{"results": [{"id": "BIGINT", "title": "VARCHAR", "original_title": "VARCHAR", '
    '"original_language": "VARCHAR", "release_date": "VARCHAR", "vote_count": "BIGINT", '
    '"vote_average": "DOUBLE", "popularity": "DOUBLE", "genre_ids": ["INTEGER"]}], '
    '"total_pages": "INTEGER"}'
)
_DETAIL_SHAPE = (
    '{"imdb_id": "VARCHAR", "budget": "BIGINT", "revenue": "BIGINT", "runtime": "BIGINT", '
    '"genres": [{"id": "INTEGER", "name": "VARCHAR"}]}'
)


def _is_object_with(body: str, key: str) -> str:
    return (
        f"COALESCE(CASE WHEN {body} IS NOT NULL AND json_valid({body}) AND json_type({body}) = 'OBJECT' "
        f"THEN list_contains(json_keys({body}), '{key}') END, false)"
    )


CHECK_PAYLOAD_SQL = f"""
SELECT response_id, {_is_object_with('body', 'results')} AS ok FROM listing_pages
"""

_PAGES = f"""
WITH eff AS (
  SELECT run_id, extract_year, page, min(attempt) AS attempt
  FROM listing_pages WHERE attempt BETWEEN 1 AND 3 AND status IN (200, 404)
  GROUP BY run_id, extract_year, page
),
pages AS (
  SELECT l.run_id, l.extract_year, l.page, l.status, l.body,
         l.status = 200 AND {_is_object_with('l.body', 'results')} AS good
  FROM listing_pages l JOIN eff USING (run_id, extract_year, page, attempt)
),
parsed AS (
  SELECT *, CASE WHEN good THEN json_transform(body, '{_LISTING_SHAPE}') END AS j FROM pages
),
plan AS (
  SELECT run_id, extract_year,
         min(page) FILTER (WHERE good AND page >= least(COALESCE(j.total_pages, 1), 500)) AS last_page,
         list(page) FILTER (WHERE good) AS good_pages
  FROM parsed GROUP BY run_id, extract_year
),
reach AS (
  SELECT run_id, extract_year, last_page,
         (SELECT min(p) FROM range(1, COALESCE(len(good_pages), 0) + 2) t(p)
          WHERE NOT list_contains(COALESCE(good_pages, []), p)) - 1 AS contiguous
  FROM plan
),
candidates AS (
  SELECT p.run_id, p.extract_year, p.page,
         CAST(generate_subscripts(p.j.results, 1) - 1 AS INTEGER) AS pos_in_page,
         unnest(p.j.results) AS r
  FROM parsed p JOIN reach USING (run_id, extract_year)
  WHERE p.page BETWEEN 1 AND COALESCE(least(reach.last_page, reach.contiguous), reach.contiguous)
)
"""

PAGED_SOURCE_SQL = _PAGES + """
SELECT run_id, extract_year, page, pos_in_page, r.id AS id, r.title AS title,
       r.original_title AS original_title, r.original_language AS original_language,
       r.release_date AS release_date, r.vote_count AS vote_count, r.vote_average AS vote_average,
       r.popularity AS popularity, r.genre_ids AS genre_ids
FROM candidates
"""

_DETAILS = f"""
details AS (
  SELECT k.run_id, k.tmdb_id,
         CASE WHEN d.status IS NULL THEN 'failed' WHEN d.status = 200 THEN 'ok' ELSE 'not_found' END AS outcome,
         CAST(COALESCE(k.attempt, 3) AS INTEGER) AS attempts,
         d.response_id,
         CASE WHEN d.status = 200 THEN json_transform(d.body, '{_DETAIL_SHAPE}') END AS j,
         CASE WHEN d.status = 200 THEN {_is_object_with('d.body', 'genres')} END AS has_genres
  FROM (
    SELECT run_id, tmdb_id,
           min(attempt) FILTER (WHERE attempt BETWEEN 1 AND 3 AND status IN (200, 404)) AS attempt
    FROM detail_responses GROUP BY run_id, tmdb_id
  ) k
  LEFT JOIN detail_responses d ON d.run_id = k.run_id AND d.tmdb_id = k.tmdb_id AND d.attempt = k.attempt
)
"""

KEYED_FETCH_SQL = "WITH " + _DETAILS + """
SELECT run_id, tmdb_id, outcome, attempts, response_id, j.imdb_id AS imdb_id, j.budget AS budget,
       j.revenue AS revenue, j.runtime AS runtime, j.genres AS genres
FROM details
"""

_MERGED = _PAGES + "," + _DETAILS + """,
merged AS (
  SELECT c.run_id, c.extract_year, c.page, c.pos_in_page, c.r.id AS id, c.r.title AS title,
         c.r.original_title AS original_title, c.r.original_language AS original_language,
         c.r.release_date AS release_date, c.r.vote_count AS vote_count,
         c.r.vote_average AS vote_average, c.r.popularity AS popularity, c.r.genre_ids AS genre_ids,
         d.j.imdb_id AS imdb_id, d.j.budget AS budget, d.j.revenue AS revenue, d.j.runtime AS runtime,
         CASE WHEN d.has_genres THEN d.j.genres ELSE [] END AS genres,
         d.outcome
  FROM candidates c LEFT JOIN details d ON d.run_id = c.run_id AND d.tmdb_id = c.r.id
)
"""

MERGE_DETAIL_SQL = _MERGED + """
SELECT * EXCLUDE (outcome) FROM merged WHERE outcome = 'ok'
"""

EXTRACT_YIELD_SQL = _MERGED + """
, grid AS (
  SELECT r.run_id, CAST(y.extract_year AS INTEGER) AS extract_year
  FROM (SELECT DISTINCT run_id FROM listing_pages) r,
       (SELECT range AS extract_year FROM range(2000, 2027)) y
)
SELECT g.run_id, g.extract_year,
       EXISTS (SELECT 1 FROM listing_pages l WHERE l.run_id = g.run_id AND l.extract_year = g.extract_year
               AND l.page = 1) AS fetched,
       CAST((SELECT count(*) FROM merged m WHERE m.run_id = g.run_id AND m.extract_year = g.extract_year) AS BIGINT)
         AS candidates,
       CAST((SELECT count(*) FROM merged m WHERE m.run_id = g.run_id AND m.extract_year = g.extract_year
             AND m.outcome = 'ok' AND m.budget IS NOT NULL AND m.revenue IS NOT NULL
             AND m.budget <> 0 AND m.revenue <> 0) AS BIGINT) AS kept
FROM grid g
"""

RESUME_EXTRACT_SQL = """
SELECT CAST(range AS INTEGER) AS extract_year FROM range(2000, 2027)
WHERE range NOT IN (SELECT extract_year FROM raw_films)
ORDER BY extract_year
"""

_RUN_ROWS = _MERGED + """
, fetched AS (
  SELECT DISTINCT run_id, extract_year FROM listing_pages
  WHERE page = 1 AND run_id = (SELECT max(run_id) FROM listing_pages)
    AND extract_year NOT IN (SELECT extract_year FROM raw_films)
    AND extract_year BETWEEN 2000 AND 2026
),
kept AS (
  SELECT m.* EXCLUDE (outcome) FROM merged m JOIN fetched USING (run_id, extract_year)
  WHERE m.outcome = 'ok' AND m.budget IS NOT NULL AND m.revenue IS NOT NULL
    AND m.budget <> 0 AND m.revenue <> 0
)
"""

RUN_EXTRACT_SQL = _RUN_ROWS + """
SELECT run_id, extract_year,
       CAST(row_number() OVER (PARTITION BY run_id, extract_year ORDER BY page, pos_in_page) - 1 AS INTEGER) AS src_pos,
       id, title, original_title, original_language, release_date, vote_count, vote_average,
       popularity, genre_ids, imdb_id, budget, revenue, runtime, genres
FROM kept
"""

LANDING_WRITE_SQL = _RUN_ROWS.replace("AND extract_year NOT IN (SELECT extract_year FROM raw_films)", "") + """
SELECT f.extract_year, CAST(count(k.id) AS BIGINT) AS records
FROM fetched f LEFT JOIN kept k USING (run_id, extract_year)
GROUP BY f.extract_year
"""
