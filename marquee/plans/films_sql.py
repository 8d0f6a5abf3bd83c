"""Reference SQL (DuckDB dialect) for the landing jobs, as an independent statement of them.

Each constant reads the tables as views under their own names and states one result
with plain window functions; the Spark jobs compute the same rows with skew-safe
aggregations. Tests compare the two.
"""

from __future__ import annotations

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _integral(c: str) -> str:
    d = f"TRY_CAST({c} AS DECIMAL(38,18))"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMERAL}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS BIGINT) END"
    )


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMERAL}') THEN TRY_CAST({c} AS DOUBLE) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _r(x: str, d: int) -> str:
    """Half-to-even rounding of a double at ``d`` decimals, computed in double."""
    f = f"{10 ** d}.0"
    return f"(round_even(CAST({x} AS DOUBLE) * {f}, 0) / {f})"


# Ratings are summed as decimals: a sum of doubles depends on the order of the rows.
_MEAN_RATING = "CAST(sum(CAST(vote_average AS DECIMAL(28,15))) AS DOUBLE) / count(vote_average)"

FLATTEN_FILMS_SQL = """
SELECT src_file, src_pos, id AS tmdb_id, imdb_id,
       COALESCE(NULLIF(title, ''), original_title) AS title,
       release_date, budget, revenue, runtime, vote_count, vote_average, popularity,
       NULLIF(substr(original_language, 1, 2), '') AS original_language
FROM raw_films
"""

COERCE_TYPES_SQL = f"""
SELECT tmdb_id, imdb_id, title,
       {_date('release_date')} AS release_date,
       CAST(year({_date('release_date')}) AS INTEGER) AS release_year,
       {_integral('budget')} AS budget,
       {_integral('revenue')} AS revenue,
       {_integral('runtime')} AS runtime,
       {_integral('vote_count')} AS vote_count,
       {_double('vote_average')} AS vote_average,
       {_double('popularity')} AS popularity,
       original_language, src_file, src_pos
FROM ({FLATTEN_FILMS_SQL}) flat
"""

DROP_NULL_REQUIRED_SQL = f"""
SELECT * FROM ({COERCE_TYPES_SQL}) typed
WHERE tmdb_id IS NOT NULL AND title IS NOT NULL AND budget IS NOT NULL
  AND revenue IS NOT NULL AND vote_count IS NOT NULL
"""

DEDUP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY src_file, src_pos) AS rn
  FROM ({DROP_NULL_REQUIRED_SQL}) complete
) WHERE rn = 1
"""

CLEAN_FILMS_SQL = f"""
SELECT tmdb_id, imdb_id, title, release_date, release_year, budget, revenue,
       CASE WHEN runtime BETWEEN 1 AND 1000 THEN runtime END AS runtime,
       vote_count, vote_average, popularity, original_language, src_file, src_pos
FROM ({DEDUP_FIRST_SQL}) d
WHERE budget > 0 AND revenue > 0 AND vote_count >= 100
  AND (vote_average IS NULL OR vote_average BETWEEN 0 AND 10)
  AND (release_year IS NULL OR release_year BETWEEN 2000 AND 2026)
"""

EXPLODE_LINKS_SQL = """
SELECT DISTINCT tmdb_id, genre_id FROM (
  SELECT id AS tmdb_id,
         unnest(CASE WHEN len(genres) > 0 THEN list_transform(genres, lambda g: g.id)
                     ELSE COALESCE(genre_ids, []::INTEGER[]) END) AS genre_id
  FROM raw_films WHERE id IS NOT NULL
)
"""

PRUNE_LINKS_SQL = f"""
SELECT l.tmdb_id, l.genre_id FROM ({EXPLODE_LINKS_SQL}) l
WHERE l.tmdb_id IN (SELECT tmdb_id FROM ({CLEAN_FILMS_SQL}) c)
"""

DERIVE_METRICS_SQL = f"""
SELECT tmdb_id, revenue - budget AS profit,
       {_r('CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE)', 3)} AS roi,
       {_r('CAST(revenue - budget AS DOUBLE) / CAST(revenue AS DOUBLE)', 3)} AS profit_margin,
       CASE WHEN budget <= 10000000 THEN 'Low (<$10M)'
            WHEN budget <= 50000000 THEN 'Mid ($10-50M)'
            WHEN budget <= 150000000 THEN 'High ($50-150M)'
            ELSE 'Blockbuster (>=$150M)' END AS budget_tier,
       CASE WHEN {_r('CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE)', 3)} <= 1 THEN 'Flop (<1x)'
            WHEN {_r('CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE)', 3)} <= 2 THEN 'Profitable (1-2x)'
            ELSE 'Hit (>=2x)' END AS performance,
       CAST(release_year - release_year % 10 AS VARCHAR) || 's' AS decade
FROM ({CLEAN_FILMS_SQL}) c
"""

ENRICHED_FILMS_SQL = f"""
WITH c AS ({CLEAN_FILMS_SQL}),
m AS ({DERIVE_METRICS_SQL}),
n AS (
  SELECT p.tmdb_id, string_agg(g.name, ', ' ORDER BY g.name) AS genres
  FROM ({PRUNE_LINKS_SQL}) p JOIN genre_lookup g ON g.genre_id = p.genre_id
  GROUP BY p.tmdb_id
)
SELECT c.tmdb_id, c.imdb_id, c.title, c.release_date, c.release_year, m.decade,
       c.budget, c.revenue, m.profit, m.roi, m.profit_margin, m.budget_tier, m.performance,
       c.runtime, c.vote_count, c.vote_average, c.popularity, c.original_language, n.genres
FROM c JOIN m USING (tmdb_id) LEFT JOIN n USING (tmdb_id)
"""

FILM_GENRE_FANOUT_SQL = f"""
SELECT p.tmdb_id, p.genre_id, g.name AS genre_name, e.decade, e.vote_average, e.roi,
       e.profit, e.budget
FROM ({PRUNE_LINKS_SQL}) p
JOIN genre_lookup g ON g.genre_id = p.genre_id
JOIN ({ENRICHED_FILMS_SQL}) e ON e.tmdb_id = p.tmdb_id
"""

GENRE_DECADE_SUMMARY_SQL = f"""
SELECT genre_name, decade,
       CAST(count(DISTINCT tmdb_id) AS BIGINT) AS film_count,
       {_r(_MEAN_RATING, 2)} AS avg_vote_average,
       round_even(CAST(sum(CAST(round_even(roi * 1000.0, 0) AS BIGINT)) AS DOUBLE) / count(roi), 0) / 1000.0 AS avg_roi,
       {_r('median(roi)', 3)} AS median_roi,
       CAST(sum(profit) AS BIGINT) AS total_profit,
       round_even(CAST(sum(budget) AS DOUBLE) / count(budget), 0) AS avg_budget
FROM ({FILM_GENRE_FANOUT_SQL}) f
WHERE decade IS NOT NULL
GROUP BY genre_name, decade
ORDER BY genre_name, decade
"""

_STAGED = f"""
WITH typed AS ({COERCE_TYPES_SQL}),
ranked AS (
  SELECT *,
    (tmdb_id IS NULL OR title IS NULL OR budget IS NULL OR revenue IS NULL OR vote_count IS NULL) AS incomplete,
    row_number() OVER (
      PARTITION BY tmdb_id, (tmdb_id IS NULL OR title IS NULL OR budget IS NULL OR revenue IS NULL OR vote_count IS NULL)
      ORDER BY src_file, src_pos) AS rn
  FROM typed
),
staged AS (
  SELECT *, CASE
    WHEN incomplete THEN 'null_required'
    WHEN rn > 1 THEN 'dup_tmdb_id'
    WHEN budget <= 0 THEN 'range_budget'
    WHEN revenue <= 0 THEN 'range_revenue'
    WHEN vote_count < 100 THEN 'range_vote_count'
    WHEN vote_average IS NOT NULL AND NOT (vote_average BETWEEN 0 AND 10) THEN 'range_vote_average'
    WHEN release_year IS NOT NULL AND NOT (release_year BETWEEN 2000 AND 2026) THEN 'range_release_year'
  END AS stage
  FROM ranked
)
"""

REJECTED_ROWS_SQL = _STAGED + """
SELECT src_file, src_pos, tmdb_id, stage FROM staged WHERE stage IS NOT NULL
"""

CLEANING_REPORT_SQL = _STAGED + """,
counts AS (
  SELECT s.stage, s.ord,
    CASE WHEN s.stage = 'normalize_runtime' THEN 0
         ELSE (SELECT count(*) FROM staged t WHERE t.stage = s.stage) END AS dropped
  FROM (VALUES ('null_required', 1), ('dup_tmdb_id', 2), ('range_budget', 3),
               ('range_revenue', 4), ('range_vote_count', 5), ('range_vote_average', 6),
               ('normalize_runtime', 7), ('range_release_year', 8)) s(stage, ord)
),
flow AS (
  SELECT stage, ord, dropped,
    (SELECT count(*) FROM staged) - COALESCE(sum(dropped) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_in
  FROM counts
)
SELECT stage, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_in - dropped AS BIGINT) AS rows_out,
       CAST(dropped AS BIGINT) AS dropped,
       CASE stage
         WHEN 'null_required' THEN 'null in one of [''tmdb_id'', ''title'', ''budget'', ''revenue'', ''vote_count'']'
         WHEN 'dup_tmdb_id' THEN 'duplicate tmdb_id'
         WHEN 'range_budget' THEN 'budget <= 0'
         WHEN 'range_revenue' THEN 'revenue <= 0'
         WHEN 'range_vote_count' THEN 'vote_count < 100'
         WHEN 'range_vote_average' THEN 'vote_average outside [0.0, 10.0]'
         WHEN 'normalize_runtime' THEN 'nulled ' || (
           SELECT count(*) FROM staged WHERE stage IS NULL AND runtime IS NOT NULL
             AND NOT (runtime BETWEEN 1 AND 1000)) || ' implausible runtimes'
         WHEN 'range_release_year' THEN 'release_year outside [2000, 2026]'
       END AS reason
FROM flow ORDER BY ord
"""

ORPHAN_LINKS_SQL = f"""
WITH l AS ({EXPLODE_LINKS_SQL})
SELECT tmdb_id, genre_id, 'film' AS kind FROM l
WHERE tmdb_id NOT IN (SELECT tmdb_id FROM ({CLEAN_FILMS_SQL}) c)
UNION ALL
SELECT tmdb_id, genre_id, 'genre' AS kind FROM l
WHERE genre_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM genre_lookup)
"""

TIER_PERFORMANCE_MATRIX_SQL = f"""
SELECT budget_tier, performance, CAST(count(*) AS BIGINT) AS films,
       {_r(_MEAN_RATING, 2)} AS avg_vote_average,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM ({CLEAN_FILMS_SQL}) c) AS share
FROM ({ENRICHED_FILMS_SQL}) e
GROUP BY budget_tier, performance
"""

RATING_ROI_CORRELATION_SQL = f"""
SELECT genre_name, decade, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(vote_average) > 0 AND var_pop(roi) > 0
            THEN corr(vote_average, roi) END AS pearson
FROM ({FILM_GENRE_FANOUT_SQL}) f
WHERE decade IS NOT NULL AND vote_average IS NOT NULL
GROUP BY genre_name, decade
"""

RATING_ROI_FIT_SQL = f"""
WITH f AS (
  SELECT f.genre_name, f.vote_average AS y,
         ln(CAST(c.revenue AS DOUBLE) / CAST(c.budget AS DOUBLE)) AS x
  FROM ({FILM_GENRE_FANOUT_SQL}) f JOIN ({CLEAN_FILMS_SQL}) c USING (tmdb_id)
  WHERE f.vote_average IS NOT NULL
)
SELECT genre_name, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM f GROUP BY genre_name
"""

CONFLICTING_COPIES_SQL = f"""
SELECT id AS tmdb_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (id, title, original_title, original_language, release_date, vote_count,
             vote_average, popularity, genre_ids, imdb_id, budget, revenue, runtime, genres)) AS BIGINT) AS versions,
       CAST(count(DISTINCT src_file) AS BIGINT) AS files,
       arg_min(src_file, (src_file, src_pos)) AS first_file,
       arg_max(src_file, (src_file, src_pos)) AS last_file,
       min({_integral('revenue')}) AS min_revenue,
       max({_integral('revenue')}) AS max_revenue
FROM raw_films WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

LOADER_PROJECTION_SQL = f"""
SELECT src_file, src_pos, tmdb_id, imdb_id, title, release_date, release_year, budget, revenue,
       runtime, vote_count, vote_average, popularity, original_language,
       NOT (tmdb_id IS NULL OR budget IS NULL OR revenue IS NULL OR vote_count IS NULL
            OR budget <= 0 OR revenue <= 0 OR vote_count < 100) AS valid
FROM (
  SELECT src_file, src_pos, id AS tmdb_id, imdb_id,
         COALESCE(NULLIF(title, ''), NULLIF(original_title, ''), '') AS title,
         {_date('release_date')} AS release_date,
         CAST(year({_date('release_date')}) AS INTEGER) AS release_year,
         {_integral('budget')} AS budget, {_integral('revenue')} AS revenue,
         {_integral('runtime')} AS runtime,
         CASE WHEN vote_count IS NULL THEN 0 ELSE {_integral('vote_count')} END AS vote_count,
         {_double('vote_average')} AS vote_average, {_double('popularity')} AS popularity,
         NULLIF(substr(original_language, 1, 2), '') AS original_language
  FROM raw_films
) p
"""

DEDUP_LAST_SQL = f"""
SELECT src_file, src_pos, tmdb_id, title, release_date, budget, revenue, runtime, vote_count,
       vote_average, valid
FROM (
  SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY src_file DESC, src_pos DESC) AS rn
  FROM ({LOADER_PROJECTION_SQL}) p WHERE tmdb_id IS NOT NULL
) WHERE rn = 1
"""

LOAD_COUNTS_SQL = """
SELECT src_file, CAST(count(*) AS BIGINT) AS records,
       CAST(COALESCE(sum(len(CASE WHEN len(genres) > 0 THEN list_transform(genres, lambda g: g.id)
                                  ELSE COALESCE(genre_ids, []::INTEGER[]) END)), 0) AS BIGINT) AS links
FROM raw_films GROUP BY src_file
"""


def _csv_field(expr: str) -> str:
    """A value as one CSV field: empty for null, quoted when it holds a comma, quote or line break."""
    v = f"COALESCE(CAST({expr} AS VARCHAR), '')"
    return (
        f"CASE WHEN regexp_matches({v}, '[,\"\\n\\r]') "
        f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"
    )


SUMMARY_CSV_LINES_SQL = f"""
SELECT {" || ',' || ".join(_csv_field(c) for c in (
    "genre_name", "decade", "film_count", "avg_vote_average", "avg_roi", "median_roi",
    "total_profit", "avg_budget"))} AS line
FROM ({GENRE_DECADE_SUMMARY_SQL}) s
"""

GENRE_GAP_TREND_SQL = f"""
WITH films AS (
    SELECT tmdb_id, decade, revenue, vote_average FROM ({ENRICHED_FILMS_SQL}) enriched
    WHERE decade IS NOT NULL AND vote_average IS NOT NULL
), ranked AS (
    SELECT tmdb_id, decade, count(*) OVER d AS n,
           2 * (rank() OVER (d ORDER BY revenue) - 1) + count(*) OVER (PARTITION BY decade, revenue) AS revenue_place,
           2 * (rank() OVER (d ORDER BY vote_average) - 1) + count(*) OVER (PARTITION BY decade, vote_average) AS rating_place
    FROM films WINDOW d AS (PARTITION BY decade)
), groups AS (
    SELECT genre_name, r.decade, count(*) AS films,
           sum(revenue_place) / (2.0 * max(n) * count(*)) AS revenue_rank,
           sum(rating_place) / (2.0 * max(n) * count(*)) AS rating_rank,
           sum(rating_place - revenue_place) / (2.0 * max(n) * count(*)) AS gap,
           avg(CAST(rating_place > revenue_place AS INT)) AS share_above
    FROM ranked r JOIN ({FILM_GENRE_FANOUT_SQL}) fan ON fan.tmdb_id = r.tmdb_id
    GROUP BY genre_name, r.decade
), changes AS (
    SELECT *, gap - lag(gap) OVER (PARTITION BY genre_name ORDER BY decade) AS change FROM groups
)
SELECT genre_name, decade, films, CAST(revenue_rank AS DOUBLE) AS revenue_rank, CAST(rating_rank AS DOUBLE) AS rating_rank,
       CAST(CASE WHEN abs(gap) > 1e-12 THEN gap ELSE 0 END AS DOUBLE) AS gap, share_above,
       CAST(CASE WHEN abs(change) <= 1e-12 THEN 0 ELSE change END AS DOUBLE) AS change
FROM changes
"""

CATALOGUE_CUBE_SQL = f"""
WITH films AS (SELECT * FROM ({ENRICHED_FILMS_SQL}) enriched),
fan AS (SELECT DISTINCT tmdb_id, genre_name FROM ({FILM_GENRE_FANOUT_SQL}) fanout),
facts AS (
    SELECT true AS by_genre, genre_name, films.* FROM films LEFT JOIN fan USING (tmdb_id)
    UNION ALL SELECT false, NULL, films.* FROM films
)
SELECT by_genre, grouping(decade) = 0 AS by_decade, grouping(original_language) = 0 AS by_language,
       genre_name, decade, original_language, count(*) AS films,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit,
       {_MEAN_RATING} AS avg_vote_average
FROM facts GROUP BY by_genre, genre_name, CUBE (decade, original_language)
HAVING count(*) > 0
"""
