"""Reference SQL (DuckDB dialect) for the store jobs, as an independent statement of them.

The load time of the merging statements is the jobs' default, 2026-05-01 00:00:00 UTC.
"""

from __future__ import annotations

from marquee.plans.films_sql import CLEAN_FILMS_SQL, PRUNE_LINKS_SQL

RUN_TS = "TIMESTAMP '2026-05-01 00:00:00'"

STORAGE_CAST_SQL = f"""
SELECT tmdb_id, imdb_id, title, release_date, release_year, budget, revenue,
       CAST(runtime AS INTEGER) AS runtime, CAST(vote_count AS INTEGER) AS vote_count,
       CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(4,2)) AS vote_average,
       CAST(CAST(popularity AS VARCHAR) AS DECIMAL(10,3)) AS popularity,
       original_language
FROM ({CLEAN_FILMS_SQL}) c
"""

SURROGATE_KEYS_SQL = f"""
WITH k AS (
  SELECT c.tmdb_id, c.src_file, c.src_pos, s.film_id AS sid
  FROM ({CLEAN_FILMS_SQL}) c LEFT JOIN stored_films s USING (tmdb_id)
)
SELECT tmdb_id, sid AS film_id, false AS is_new FROM k WHERE sid IS NOT NULL
UNION ALL
SELECT tmdb_id,
       CAST((SELECT COALESCE(max(film_id), 0) FROM stored_films)
            + row_number() OVER (ORDER BY src_file, src_pos) AS BIGINT) AS film_id,
       true AS is_new
FROM k WHERE sid IS NULL
"""

UPSERT_FILMS_SQL = f"""
WITH b AS (
  SELECT x.*, k.film_id FROM ({STORAGE_CAST_SQL}) x JOIN ({SURROGATE_KEYS_SQL}) k USING (tmdb_id)
)
SELECT b.film_id, b.tmdb_id, b.imdb_id, b.title, b.release_date, b.release_year, b.budget,
       b.revenue, b.runtime, b.vote_count, b.vote_average, b.popularity, b.original_language,
       COALESCE(CAST(s.created_at AS TIMESTAMP), {RUN_TS}) AS created_at, {RUN_TS} AS updated_at
FROM b LEFT JOIN stored_films s USING (tmdb_id)
UNION ALL
SELECT film_id, tmdb_id, imdb_id, title, release_date, release_year, budget, revenue, runtime,
       vote_count, vote_average, popularity, original_language,
       CAST(created_at AS TIMESTAMP), CAST(updated_at AS TIMESTAMP)
FROM stored_films WHERE tmdb_id NOT IN (SELECT tmdb_id FROM b)
"""

UPSERT_GENRES_SQL = """
SELECT genre_id, name FROM genre_lookup
UNION ALL
SELECT genre_id, name FROM stored_genres WHERE genre_id NOT IN (SELECT genre_id FROM genre_lookup)
"""

INSERT_LINKS_SQL = f"""
SELECT DISTINCT film_id, genre_id FROM (
  SELECT film_id, genre_id FROM stored_film_genres
  UNION ALL
  SELECT k.film_id, p.genre_id FROM ({PRUNE_LINKS_SQL}) p JOIN ({SURROGATE_KEYS_SQL}) k USING (tmdb_id)
)
"""

ENFORCE_CONSTRAINTS_SQL = """
SELECT * , violations = 0 AS ok FROM (
  SELECT 'films_pkey' AS constraint_name,
         CAST((SELECT count(*) FROM stored_films WHERE film_id IS NULL)
            + (SELECT count(film_id) - count(DISTINCT film_id) FROM stored_films) AS BIGINT) AS violations
  UNION ALL SELECT 'films_tmdb_id_key',
         CAST((SELECT count(tmdb_id) - count(DISTINCT tmdb_id) FROM stored_films) AS BIGINT)
  UNION ALL SELECT 'films_not_null', CAST((SELECT count(*) FROM stored_films WHERE film_id IS NULL
         OR tmdb_id IS NULL OR title IS NULL OR budget IS NULL OR revenue IS NULL OR vote_count IS NULL
         OR created_at IS NULL OR updated_at IS NULL) AS BIGINT)
  UNION ALL SELECT 'chk_budget_positive', CAST((SELECT count(*) FROM stored_films WHERE budget <= 0) AS BIGINT)
  UNION ALL SELECT 'chk_revenue_positive', CAST((SELECT count(*) FROM stored_films WHERE revenue <= 0) AS BIGINT)
  UNION ALL SELECT 'chk_vote_count', CAST((SELECT count(*) FROM stored_films WHERE vote_count < 100) AS BIGINT)
  UNION ALL SELECT 'genres_pkey', CAST((SELECT count(*) FROM stored_genres WHERE genre_id IS NULL)
         + (SELECT count(genre_id) - count(DISTINCT genre_id) FROM stored_genres) AS BIGINT)
  UNION ALL SELECT 'genres_name_key', CAST((SELECT count(*) FROM stored_genres WHERE name IS NULL)
         + (SELECT count(name) - count(DISTINCT name) FROM stored_genres) AS BIGINT)
  UNION ALL SELECT 'film_genres_pkey', CAST((SELECT count(*) FROM stored_film_genres WHERE film_id IS NULL OR genre_id IS NULL)
         + (SELECT count(*) - count(DISTINCT (film_id, genre_id)) FROM stored_film_genres
            WHERE film_id IS NOT NULL AND genre_id IS NOT NULL) AS BIGINT)
  UNION ALL SELECT 'film_genres_film_id_fkey', CAST((SELECT count(*) FROM stored_film_genres
         WHERE film_id IS NULL OR film_id NOT IN (SELECT film_id FROM stored_films WHERE film_id IS NOT NULL)) AS BIGINT)
  UNION ALL SELECT 'film_genres_genre_id_fkey', CAST((SELECT count(*) FROM stored_film_genres
         WHERE genre_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM stored_genres WHERE genre_id IS NOT NULL)) AS BIGINT)
)
"""

DELETE_FILM_CASCADE_SQL = """
SELECT film_id, genre_id FROM stored_film_genres
WHERE film_id NOT IN (SELECT film_id FROM stored_films WHERE tmdb_id IN (1000777))
"""

DELETE_GENRE_RESTRICT_SQL = """
SELECT genre_id, name FROM stored_genres
WHERE genre_id IN (SELECT genre_id FROM stored_film_genres)
"""

_ATTRS = ["imdb_id", "title", "release_date", "release_year", "budget", "revenue", "runtime",
          "vote_count", "vote_average", "popularity", "original_language"]

FILM_CHANGES_SQL = f"""
WITH b AS ({STORAGE_CAST_SQL}),
j AS (
  SELECT COALESCE(b.tmdb_id, s.tmdb_id) AS tmdb_id, s.film_id,
         b.tmdb_id IS NOT NULL AS in_b, s.tmdb_id IS NOT NULL AS in_s,
         list_sort(list_filter([{", ".join(f"CASE WHEN b.{a} IS DISTINCT FROM s.{a} THEN '{a}' END" for a in _ATTRS)}],
                               lambda x: x IS NOT NULL)) AS diffs
  FROM b FULL OUTER JOIN stored_films s ON b.tmdb_id = s.tmdb_id
)
SELECT tmdb_id, film_id,
       CASE WHEN in_b AND NOT in_s THEN 'insert' WHEN in_s AND NOT in_b THEN 'absent'
            WHEN len(diffs) > 0 THEN 'update' ELSE 'same' END AS change_kind,
       CASE WHEN in_b AND in_s THEN diffs ELSE []::VARCHAR[] END AS changed
FROM j
"""

STALE_GENRE_LINKS_SQL = f"""
SELECT l.film_id, s.tmdb_id, l.genre_id
FROM stored_film_genres l JOIN stored_films s USING (film_id)
WHERE s.tmdb_id IN (SELECT tmdb_id FROM ({CLEAN_FILMS_SQL}) c)
  AND (s.tmdb_id, l.genre_id) NOT IN (SELECT (tmdb_id, genre_id) FROM ({PRUNE_LINKS_SQL}) p)
"""

MISSING_KEYS_SQL = f"""
SELECT DISTINCT tmdb_id FROM ({CLEAN_FILMS_SQL}) c
WHERE tmdb_id NOT IN (SELECT tmdb_id FROM stored_films)
"""

RECONCILE_LOAD_SQL = f"""
WITH c AS ({CLEAN_FILMS_SQL}), u AS ({UPSERT_FILMS_SQL}),
m AS (SELECT tmdb_id FROM c WHERE tmdb_id NOT IN (SELECT tmdb_id FROM u))
SELECT CAST((SELECT count(*) FROM c) AS BIGINT) AS expected,
       CAST((SELECT count(*) FROM u) AS BIGINT) AS actual,
       CAST((SELECT count(*) FROM m) AS BIGINT) AS missing,
       CAST((SELECT count(*) FROM u) - (SELECT count(*) FROM c) AS BIGINT) AS extra,
       CASE WHEN (SELECT count(*) FROM m) > 0 THEN 'FAIL'
            WHEN (SELECT count(*) FROM u) <> (SELECT count(*) FROM c) THEN 'WARN' ELSE 'PASS' END AS status,
       COALESCE((SELECT list(tmdb_id ORDER BY tmdb_id) FROM (SELECT tmdb_id FROM m ORDER BY tmdb_id LIMIT 5)), []::BIGINT[]) AS sample
"""

FILMS_VIEW_SQL = """
SELECT f.film_id, f.tmdb_id, f.imdb_id, f.title, f.release_date, f.release_year, f.budget,
       f.revenue, f.revenue - f.budget AS profit,
       CASE WHEN f.budget > 0 THEN CAST(f.revenue AS DOUBLE) / CAST(f.budget AS DOUBLE) END AS roi,
       f.runtime, f.vote_count, f.vote_average, f.popularity, f.original_language, n.genres
FROM stored_films f LEFT JOIN (
  SELECT l.film_id, string_agg(g.name, ', ' ORDER BY g.name) AS genres
  FROM stored_film_genres l JOIN stored_genres g USING (genre_id) GROUP BY l.film_id
) n USING (film_id)
"""

TOP_REVENUE_SQL = """
SELECT film_id, title, release_year, revenue, vote_average FROM stored_films
ORDER BY revenue DESC, film_id LIMIT 5
"""

TOP_REVENUE_BY_YEAR_SQL = """
SELECT release_year, CAST(rank AS INTEGER) AS rank, film_id, title, release_date, budget, revenue,
       vote_average, vote_count
FROM (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY revenue DESC, film_id) AS rank
      FROM stored_films WHERE release_year IN (2025, 2026))
WHERE rank <= 10
"""

LOVED_BUT_LOST_SQL = """
SELECT film_id, title, release_year, vote_average, budget, revenue, revenue - budget AS profit
FROM stored_films WHERE vote_average >= 7.5 AND revenue < budget
ORDER BY vote_average DESC, vote_count DESC, film_id LIMIT 5
"""

FILMS_PER_LANGUAGE_SQL = """
SELECT original_language, CAST(count(*) AS BIGINT) AS n FROM stored_films
GROUP BY original_language ORDER BY n DESC, original_language ASC NULLS LAST LIMIT 8
"""

FILMS_PER_YEAR_SQL = """
SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM stored_films
GROUP BY release_year ORDER BY release_year ASC NULLS LAST
"""

RELEASE_DATE_PROFILE_SQL = """
SELECT release_date, CAST(count(*) AS BIGINT) AS n, min(revenue) AS min_revenue,
       max(revenue) AS max_revenue
FROM stored_films WHERE release_year = 2026 GROUP BY release_date ORDER BY release_date
"""

DATASET_PROFILE_SQL = """
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       CAST(sum(budget) AS DECIMAL(38,0)) AS sum_budget,
       CAST(sum(revenue) AS DECIMAL(38,0)) AS sum_revenue,
       CAST(sum(revenue) - sum(budget) AS DECIMAL(38,0)) AS sum_profit,
       CAST(round(CAST(sum(vote_average) AS DECIMAL(38,2)) / count(vote_average), 2) AS DECIMAL(4,2)) AS avg_rating,
       CAST(round(CAST(sum(runtime) AS DECIMAL(38,0)) / count(runtime), 0) AS BIGINT) AS avg_runtime,
       CAST(count(DISTINCT original_language) AS BIGINT) AS n_languages
FROM stored_films
"""

TABLE_COUNTS_SQL = """
SELECT CAST((SELECT count(*) FROM stored_films) AS BIGINT) AS films,
       CAST((SELECT count(*) FROM stored_genres) AS BIGINT) AS genres,
       CAST((SELECT count(*) FROM stored_film_genres) AS BIGINT) AS film_genres,
       CASE WHEN (SELECT count(*) FROM stored_films) > 0
            THEN (SELECT count(*) FROM stored_film_genres) / (SELECT CAST(count(*) AS DOUBLE) FROM stored_films) END
         AS links_per_film
"""

GENRE_COVERAGE_SQL = """
SELECT g.name, CAST(count(*) AS BIGINT) AS n_films, CAST(count(l.genre_id) AS BIGINT) AS n_links
FROM stored_genres g LEFT JOIN stored_film_genres l USING (genre_id)
GROUP BY g.genre_id, g.name ORDER BY n_films DESC, g.name
"""

ROI_BY_GENRE_SQL = """
SELECT g.name AS genre, round(avg(CAST(f.revenue AS DOUBLE) / f.budget), 2) AS avg_roi,
       CAST(count(*) AS BIGINT) AS n_films
FROM stored_films f JOIN stored_film_genres l USING (film_id) JOIN stored_genres g USING (genre_id)
GROUP BY g.name ORDER BY avg_roi DESC, genre LIMIT 10
"""

CONSTRAINT_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS violations FROM stored_films
WHERE budget <= 0 OR revenue <= 0 OR vote_count < 100
"""

DESCRIBE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  (1, 'film_id', 'bigint'), (2, 'tmdb_id', 'bigint'), (3, 'imdb_id', 'string'),
  (4, 'title', 'string'), (5, 'release_date', 'date'), (6, 'release_year', 'int'),
  (7, 'budget', 'bigint'), (8, 'revenue', 'bigint'), (9, 'runtime', 'int'),
  (10, 'vote_count', 'int'), (11, 'vote_average', 'decimal(4,2)'),
  (12, 'popularity', 'decimal(10,3)'), (13, 'original_language', 'string'),
  (14, 'created_at', 'timestamp'), (15, 'updated_at', 'timestamp')
) t(ordinal, column_name, data_type)
"""

ORDERED_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY release_year ASC NULLS LAST, title, film_id) AS BIGINT) AS row_no,
       film_id, tmdb_id, title, release_year, budget, revenue, profit, roi, genres
FROM ({FILMS_VIEW_SQL}) v
"""
