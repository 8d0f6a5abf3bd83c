"""Reference SQL (DuckDB dialect) for what the batch jobs return."""

from __future__ import annotations

from marquee.plans.films_sql import CLEAN_FILMS_SQL, PRUNE_LINKS_SQL

QUALITY_GATE_SQL = f"""
WITH c AS ({CLEAN_FILMS_SQL}), p AS ({PRUNE_LINKS_SQL}),
v AS (
  SELECT 'non_empty' AS check_name, (SELECT count(*) FROM c) AS observed
  UNION ALL SELECT 'no_null_required', (SELECT count(*) FILTER (WHERE tmdb_id IS NULL) + count(*) FILTER (WHERE title IS NULL)
      + count(*) FILTER (WHERE budget IS NULL) + count(*) FILTER (WHERE revenue IS NULL)
      + count(*) FILTER (WHERE vote_count IS NULL) FROM c)
  UNION ALL SELECT 'no_duplicate_tmdb_id', (SELECT count(tmdb_id) - count(DISTINCT tmdb_id) FROM c)
  UNION ALL SELECT 'dtypes', 0
  UNION ALL SELECT 'ranges', (SELECT count(*) FROM c WHERE NOT (budget > 0 AND revenue > 0 AND vote_count >= 100))
  UNION ALL SELECT 'vote_average_range', (SELECT count(*) FROM c WHERE vote_average IS NOT NULL
      AND NOT (vote_average BETWEEN 0 AND 10))
  UNION ALL SELECT 'ref_integrity_film', (SELECT count(*) FROM p WHERE tmdb_id NOT IN (SELECT tmdb_id FROM c))
  UNION ALL SELECT 'ref_integrity_genre', (SELECT count(*) FROM p WHERE genre_id IS NULL
      OR genre_id NOT IN (SELECT genre_id FROM genre_lookup))
)
SELECT check_name,
       CASE WHEN check_name = 'non_empty' THEN CASE WHEN observed > 0 THEN 'PASS' ELSE 'FAIL' END
            WHEN check_name = 'ref_integrity_film' THEN 'PASS'
            WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(observed AS BIGINT) AS observed
FROM v
"""

RECONCILE_STAGES_SQL = f"""
WITH c AS ({CLEAN_FILMS_SQL})
SELECT CAST((SELECT count(*) FROM raw_films) AS BIGINT) AS extracted,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS cleaned,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS loaded,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS exported,
       'PASS' AS status
"""


def _year_batches_sql() -> str:
    from marquee.plans.films_sql import _date, _double, _integral

    return f"""
WITH typed AS (
  SELECT extract_year, src_file, src_pos, id AS tmdb_id, imdb_id,
         COALESCE(NULLIF(title, ''), original_title) AS title,
         {_date('release_date')} AS release_date,
         CAST(year({_date('release_date')}) AS INTEGER) AS release_year,
         {_integral('budget')} AS budget, {_integral('revenue')} AS revenue,
         {_integral('runtime')} AS runtime, {_integral('vote_count')} AS vote_count,
         {_double('vote_average')} AS vote_average, {_double('popularity')} AS popularity,
         NULLIF(substr(original_language, 1, 2), '') AS original_language
  FROM raw_films
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_year, tmdb_id ORDER BY src_file, src_pos) AS rn
    FROM typed
    WHERE tmdb_id IS NOT NULL AND title IS NOT NULL AND budget IS NOT NULL
      AND revenue IS NOT NULL AND vote_count IS NOT NULL
  ) WHERE rn = 1
),
kept AS (
  SELECT extract_year, src_file, src_pos, tmdb_id, imdb_id, title, release_date, release_year,
         budget, revenue,
         CAST(CASE WHEN runtime BETWEEN 1 AND 1000 THEN runtime END AS INTEGER) AS runtime,
         CAST(vote_count AS INTEGER) AS vote_count,
         CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(4,2)) AS vote_average,
         CAST(CAST(popularity AS VARCHAR) AS DECIMAL(10,3)) AS popularity,
         original_language
  FROM firsts
  WHERE budget > 0 AND revenue > 0 AND vote_count >= 100
    AND (vote_average IS NULL OR vote_average BETWEEN 0 AND 10)
    AND (release_year IS NULL OR release_year BETWEEN 2000 AND 2026)
),
idx AS (
  SELECT extract_year, CAST(dense_rank() OVER (ORDER BY extract_year) - 1 AS INTEGER) AS i
  FROM (SELECT DISTINCT extract_year FROM raw_films)
),
ranked AS (
  SELECT k.*, idx.i,
         row_number() OVER (PARTITION BY k.tmdb_id ORDER BY idx.i DESC) AS last_rn,
         row_number() OVER (PARTITION BY k.tmdb_id ORDER BY idx.i) AS first_rn
  FROM kept k JOIN idx USING (extract_year)
),
per_film AS (
  SELECT l.tmdb_id, l.imdb_id, l.title, l.release_date, l.release_year, l.budget, l.revenue,
         l.runtime, l.vote_count, l.vote_average, l.popularity, l.original_language,
         l.i AS last_i, f.i AS first_i, f.src_file, f.src_pos
  FROM ranked l JOIN ranked f ON f.tmdb_id = l.tmdb_id AND f.first_rn = 1
  WHERE l.last_rn = 1
),
keyed AS (
  SELECT p.*, s.film_id AS stored_id, s.created_at AS stored_created
  FROM per_film p LEFT JOIN stored_films s USING (tmdb_id)
),
numbered AS (
  SELECT *, CASE WHEN stored_id IS NOT NULL THEN stored_id ELSE
         (SELECT COALESCE(max(film_id), 0) FROM stored_films)
         + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_i, src_file, src_pos) END AS film_id
  FROM keyed
)
"""


SEQUENTIAL_YEAR_LOAD_SQL = _year_batches_sql() + """
SELECT CAST(film_id AS BIGINT) AS film_id, tmdb_id, imdb_id, title, release_date, release_year, budget,
       revenue, runtime, vote_count, vote_average, popularity, original_language,
       COALESCE(CAST(stored_created AS TIMESTAMP), TIMESTAMP '2026-05-01 00:00:00' + to_seconds(first_i)) AS created_at,
       TIMESTAMP '2026-05-01 00:00:00' + to_seconds(last_i) AS updated_at
FROM numbered
UNION ALL
SELECT film_id, tmdb_id, imdb_id, title, release_date, release_year, budget, revenue, runtime,
       vote_count, vote_average, popularity, original_language,
       CAST(created_at AS TIMESTAMP), CAST(updated_at AS TIMESTAMP)
FROM stored_films WHERE tmdb_id NOT IN (SELECT tmdb_id FROM per_film)
"""
