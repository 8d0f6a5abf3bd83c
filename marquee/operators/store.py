"""Keyed merges into the store: casts, surrogate keys, upserts, links, constraints, deletes.

All merges are set-based joins on the natural or surrogate key. Keys are unique on both
sides of every join here, so none of them can be skewed by a hot film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import FILM_ATTRIBUTES, FILM_COLUMNS
from marquee.session import JobFailure, bounded_broadcast, fail_if_any, literal_rows

MAX_BROADCAST_GENRES = 100_000

CAST_COLUMNS = [
    "tmdb_id",
    "imdb_id",
    "title",
    "release_date",
    "release_year",
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
    "original_language",
]


def strict_cast(c: Column, to: str, label: str) -> Column:
    """Cast that fails the job, instead of giving null, when a value does not fit."""
    cast = c.try_cast(to)
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.lit(f"{label} does not fit {to}"))).otherwise(cast)


def storage_cast(films: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned films in the store's column types (``keep`` names columns passed along).

    Rating goes to decimal(4,2) and popularity to decimal(10,3), rounded half away from
    zero from the shortest decimal text of the double (7.496 and 7.495 both give 7.50).
    """
    return films.select(
        "tmdb_id",
        "imdb_id",
        "title",
        "release_date",
        "release_year",
        "budget",
        "revenue",
        strict_cast(F.col("runtime"), "int", "runtime").alias("runtime"),
        strict_cast(F.col("vote_count"), "int", "vote_count").alias("vote_count"),
        strict_cast(F.col("vote_average"), "decimal(4,2)", "vote_average").alias("vote_average"),
        strict_cast(F.col("popularity"), "decimal(10,3)", "popularity").alias("popularity"),
        "original_language",
        *keep,
    )


# Rows numbered by one task at most when assigning surrogate keys.
KEY_SLICE = 1_000_000


def surrogate_keys(
    batch: DataFrame,
    stored_films: DataFrame,
    bucket: tuple[str, ...] = ("src_file",),
    within: str = "src_pos",
) -> DataFrame:
    """Map each batch film to its surrogate id; new films are numbered in arrival order.

    Arrival order is ``bucket`` then ``within`` (by default the source file, then the
    position in it). Stored ids never change. New films get ``M + rank``, M being the
    largest stored id. The rank is a row number within slices of ``KEY_SLICE`` positions
    plus the count of new films in earlier slices, so no task numbers more than one
    slice, however large a single source file is.
    """
    keyed = batch.select("tmdb_id", *bucket, within).join(
        stored_films.select("tmdb_id", F.col("film_id").alias("_stored_id")), "tmdb_id", "left"
    )
    existing = keyed.filter(F.col("_stored_id").isNotNull()).select(
        "tmdb_id", F.col("_stored_id").alias("film_id"), F.lit(False).alias("is_new")
    )
    slices = [*bucket, "_slice"]
    new = keyed.filter(F.col("_stored_id").isNull()).select(
        "tmdb_id", *bucket, within, F.floor(F.col(within) / KEY_SLICE).alias("_slice")
    )
    per_slice = new.groupBy(*slices).agg(F.count("*").alias("_n"))
    before = Window.orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*slices, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    top = stored_films.select(F.coalesce(F.max("film_id"), F.lit(0)).cast("bigint")).scalar()
    ranked = Window.partitionBy(*slices).orderBy(within, "tmdb_id")
    # One offset row per slice: adaptive execution broadcasts it once its real size is known.
    numbered = new.withColumn("_rn", F.row_number().over(ranked)).join(offsets, slices)
    fresh = numbered.select(
        "tmdb_id",
        (top + F.col("_offset") + F.col("_rn")).cast("bigint").alias("film_id"),
        F.lit(True).alias("is_new"),
    )
    return existing.unionByName(fresh)


def upsert_films(stored_films: DataFrame, batch: DataFrame, keys: DataFrame, run_ts) -> DataFrame:
    """The films table after upserting ``batch`` (storage-cast rows) on ``tmdb_id``.

    A batch film overwrites all eleven attributes, even with null, keeps its stored
    ``film_id`` and ``created_at`` and gets ``updated_at = run_ts``; new films get their
    surrogate id and ``created_at = run_ts``; other stored films are unchanged.
    """
    ts = F.lit(run_ts).cast("timestamp")
    timed = batch.withColumn("_updated_at", ts).withColumn("_created_at", ts)
    return upsert_films_timed(stored_films, timed, keys)


def upsert_films_timed(stored_films: DataFrame, batch: DataFrame, keys: DataFrame) -> DataFrame:
    """Upsert where each batch row carries its own ``_updated_at`` and ``_created_at``.

    ``_created_at`` applies to films the store does not hold yet.
    """
    b = batch.join(keys.select("tmdb_id", "film_id"), "tmdb_id").select(
        "tmdb_id",
        F.col("film_id").alias("b_film_id"),
        *[F.col(a).alias(f"b_{a}") for a in FILM_ATTRIBUTES],
        "_updated_at",
        "_created_at",
        F.lit(True).alias("_in_batch"),
    )
    s = stored_films.select(*[F.col(c).alias(f"s_{c}") if c != "tmdb_id" else F.col(c) for c in FILM_COLUMNS])
    j = s.join(b, "tmdb_id", "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = [
        F.when(in_batch, F.col("b_film_id")).otherwise(F.col("s_film_id")).alias("film_id"),
        F.col("tmdb_id"),
        *[F.when(in_batch, F.col(f"b_{a}")).otherwise(F.col(f"s_{a}")).alias(a) for a in FILM_ATTRIBUTES],
        F.when(in_batch, F.coalesce(F.col("s_created_at"), F.col("_created_at")))
        .otherwise(F.col("s_created_at"))
        .alias("created_at"),
        F.when(in_batch, F.col("_updated_at")).otherwise(F.col("s_updated_at")).alias("updated_at"),
    ]
    return j.select(*out)


def upsert_genres(stored_genres: DataFrame, lookup: DataFrame) -> DataFrame:
    """Genres after merging the served lookup: new ids added, names overwritten, rest kept."""
    lk = lookup.select("genre_id", F.col("name").alias("l_name"), F.lit(True).alias("_in"))
    st = stored_genres.select("genre_id", F.col("name").alias("s_name"))
    j = st.join(lk, "genre_id", "full_outer")
    return j.select(
        "genre_id",
        F.when(F.col("_in").isNotNull(), F.col("l_name")).otherwise(F.col("s_name")).alias("name"),
    )


def batch_links(pruned: DataFrame, keys: DataFrame) -> DataFrame:
    """The batch's ``(film_id, genre_id)`` pairs, film ids taken from the surrogate keys."""
    return pruned.join(keys.select("tmdb_id", "film_id"), "tmdb_id").select("film_id", "genre_id")


def insert_links(stored_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Stored links plus absent batch pairs; no link is ever removed."""
    return stored_links.select("film_id", "genre_id").unionByName(new_links).distinct()


def unknown_genre_links(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Links whose genre id is null or missing from ``genres``."""
    known = bounded_broadcast(genres.select("genre_id"), MAX_BROADCAST_GENRES)
    return links.join(known, "genre_id", "left_anti")


def _repeats(df: DataFrame, key: str | list[str], nulls_count: bool) -> DataFrame:
    """Rows beyond the first per key value (plus null-key rows when ``nulls_count``)."""
    keys = [key] if isinstance(key, str) else key
    per = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = F.when(any_null, F.col("_n") if nulls_count else F.lit(0)).otherwise(F.col("_n") - 1)
    return per.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


FILM_CHECKS = ("films_not_null", "chk_budget_positive", "chk_revenue_positive", "chk_vote_count")


def constraint_violations(films: DataFrame, genres: DataFrame, links: DataFrame,
                          only: set[str] | None = None) -> DataFrame:
    """One row per declared constraint of the store with its count of offending rows.

    With ``only``, just the named constraints are evaluated and just their tables read.
    """
    not_null = F.lit(False)
    for c in ("film_id", "tmdb_id", "title", "budget", "revenue", "vote_count", "created_at", "updated_at"):
        not_null = not_null | F.col(c).isNull()
    broken = dict(zip(FILM_CHECKS, (not_null, F.col("budget") <= 0, F.col("revenue") <= 0, F.col("vote_count") < 100)))

    def checks(names: list[str]) -> DataFrame:
        """The value checks of films, all in one scan."""
        counts = films.agg(*[F.count_if(broken[n]).alias(n) for n in names])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("violations")) for n in names
        ])))

    def orphans(found: DataFrame) -> DataFrame:
        return found.agg(F.count("*").cast("bigint").alias("violations"))

    film_keys = films.select("film_id").filter(F.col("film_id").isNotNull())
    parts = {
        "films_pkey": lambda: _repeats(films.select("film_id"), "film_id", True),
        "films_tmdb_id_key": lambda: _repeats(films.select("tmdb_id"), "tmdb_id", False),
        "genres_pkey": lambda: _repeats(genres.select("genre_id"), "genre_id", True),
        "genres_name_key": lambda: _repeats(genres.select("name"), "name", True),
        "film_genres_pkey": lambda: _repeats(links.select("film_id", "genre_id"), ["film_id", "genre_id"], True),
        "film_genres_film_id_fkey": lambda: orphans(links.join(film_keys, "film_id", "left_anti")),
        "film_genres_genre_id_fkey": lambda: orphans(unknown_genre_links(links, genres)),
    }
    found = [
        count().select(F.lit(name).alias("constraint_name"), "violations")
        for name, count in parts.items() if only is None or name in only
    ]
    values = [n for n in FILM_CHECKS if only is None or n in only]
    if values:
        found.append(checks(values))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.withColumn("ok", F.col("violations") == 0)


# The constraints that merging a batch into each table can break. Merges remove no genre, so
# a link to a missing genre is never their doing.
CONSTRAINTS_OF = {
    "films": {"films_pkey", "films_tmdb_id_key", "film_genres_film_id_fkey", *FILM_CHECKS},
    "genres": {"genres_pkey", "genres_name_key"},
    "film_genres": {"film_genres_pkey", "film_genres_film_id_fkey", "film_genres_genre_id_fkey"},
}


def require_constraints(films: DataFrame, genres: DataFrame, links: DataFrame,
                        written: tuple[str, ...] = ("films", "genres", "film_genres")) -> DataFrame:
    """Evaluate the constraints that the ``written`` tables can break; raise when one is
    violated, else return the results."""
    relevant = set().union(*(CONSTRAINTS_OF[t] for t in written))
    results = constraint_violations(films, genres, links, relevant).collect()
    broken = [f"{r.constraint_name}={r.violations}" for r in results if not r.ok]
    if broken:
        raise JobFailure("store snapshot violates constraints: " + ", ".join(broken))
    return literal_rows(films.sparkSession, "constraint_name string, violations bigint, ok boolean",
                        [tuple(r) for r in results])


def delete_films(films: DataFrame, links: DataFrame, tmdb_ids: DataFrame):
    """Remove films by natural key and, with them, every link pointing at them."""
    gone = films.join(tmdb_ids.select("tmdb_id").distinct(), "tmdb_id", "left_semi").select("film_id")
    kept_films = films.join(tmdb_ids.select("tmdb_id").distinct(), "tmdb_id", "left_anti")
    kept_links = links.join(gone, "film_id", "left_anti")
    return kept_films, kept_links


def delete_genres(genres: DataFrame, links: DataFrame, genre_ids: DataFrame) -> DataFrame:
    """Genres without ``genre_ids``; fails when any link still references one of them."""
    ids = genre_ids.select("genre_id").distinct()
    fail_if_any(links.join(ids, "genre_id", "left_semi").select("film_id", "genre_id"),
                "genres are still referenced by film links")
    return genres.join(ids, "genre_id", "left_anti")


def film_changes(batch: DataFrame, stored_films: DataFrame) -> DataFrame:
    """Classify each film as insert, update, same or absent and name the changed attributes."""
    b = batch.select("tmdb_id", *[F.col(a).alias(f"b_{a}") for a in FILM_ATTRIBUTES], F.lit(True).alias("_b"))
    s = stored_films.select("tmdb_id", "film_id", *[F.col(a).alias(f"s_{a}") for a in FILM_ATTRIBUTES],
                            F.lit(True).alias("_s"))
    j = s.join(b, "tmdb_id", "full_outer")
    diffs = F.array(*[F.when(~F.col(f"b_{a}").eqNullSafe(F.col(f"s_{a}")), F.lit(a)) for a in FILM_ATTRIBUTES])
    changed = F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))
    in_b, in_s = F.col("_b").isNotNull(), F.col("_s").isNotNull()
    kind = (
        F.when(in_b & ~in_s, F.lit("insert"))
        .when(~in_b & in_s, F.lit("absent"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "tmdb_id",
        F.col("film_id"),
        kind.alias("change_kind"),
        F.when(kind == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed"),
    )


def stale_links(stored_films: DataFrame, stored_links: DataFrame, films: DataFrame, pruned: DataFrame) -> DataFrame:
    """Stored links of batch films that the batch no longer assigns; they stay stored."""
    ids = stored_films.select("film_id", "tmdb_id")
    linked = stored_links.join(ids, "film_id").join(films.select("tmdb_id"), "tmdb_id", "left_semi")
    return linked.join(pruned, ["tmdb_id", "genre_id"], "left_anti").select("film_id", "tmdb_id", "genre_id")


def missing_keys(films: DataFrame, stored_films: DataFrame) -> DataFrame:
    """Batch natural keys the store does not hold."""
    return films.select("tmdb_id").distinct().join(stored_films.select("tmdb_id"), "tmdb_id", "left_anti")


def reconcile_load(films: DataFrame, store_films: DataFrame) -> DataFrame:
    """One row: batch films, store rows, missing batch keys, extras, status and a sample."""
    spark = films.sparkSession
    missing = missing_keys(films, store_films)
    expected = films.select(F.count("*")).scalar()
    actual = store_films.select(F.count("*")).scalar()
    n_missing = missing.select(F.count("*")).scalar()
    sample = (
        missing.orderBy("tmdb_id").limit(5)
        .select(F.array_sort(F.collect_list("tmdb_id")))
        .scalar()
    )
    row = spark.range(1).select(
        expected.alias("expected"), actual.alias("actual"), n_missing.alias("missing"),
        (actual - expected).alias("extra"), F.coalesce(sample, F.array().cast("array<bigint>")).alias("sample"),
    )
    status = (
        F.when(F.col("missing") > 0, F.lit("FAIL"))
        .when(F.col("actual") != F.col("expected"), F.lit("WARN"))
        .otherwise(F.lit("PASS"))
    )
    return row.select("expected", "actual", "missing", "extra", status.alias("status"), "sample")
