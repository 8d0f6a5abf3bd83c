"""Film cleaning: flatten, coerce, drop incomplete rows, keep the first copy, apply ranges.

The rules run in a fixed order, and the order changes the result: deduplication sits
between the null filter and the range filters, so a first copy that later fails a range
rule still wins and its film is lost.

Deduplication is one grouped aggregation on the natural key that keeps the row with the
smallest source position ``(src_file, src_pos)``. The aggregation combines map-side, so a
film landed millions of times reaches the shuffle as one row per input task; no window
puts all copies of a hot film into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import (
    integral_numeral,
    iso_date,
    language_code,
    numeral_double,
    title_fallback,
)
from marquee.rules import CLEANING_STAGES, DEFAULT_RULES, FilmRules

SOURCE_ORDER = ("src_file", "src_pos")

TYPED_COLUMNS = [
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
    "src_file",
    "src_pos",
]


def flatten_films(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project landed records onto the film columns; measures stay text.

    ``id`` becomes ``tmdb_id``, the title falls back to the original title, and the
    language is cut to its first two characters. ``carry`` names raw columns kept after.
    """
    return raw.select(
        "src_file",
        "src_pos",
        F.col("id").alias("tmdb_id"),
        "imdb_id",
        title_fallback("title", "original_title").alias("title"),
        "release_date",
        "budget",
        "revenue",
        "runtime",
        "vote_count",
        "vote_average",
        "popularity",
        language_code("original_language").alias("original_language"),
        *carry,
    )


def coerce_types(flat: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type the flattened records; unparseable values become null."""
    date = iso_date("release_date")
    return flat.select(
        "tmdb_id",
        "imdb_id",
        "title",
        date.alias("release_date"),
        F.year(date).alias("release_year"),
        integral_numeral("budget").alias("budget"),
        integral_numeral("revenue").alias("revenue"),
        integral_numeral("runtime").alias("runtime"),
        integral_numeral("vote_count").alias("vote_count"),
        numeral_double("vote_average").alias("vote_average"),
        numeral_double("popularity").alias("popularity"),
        "original_language",
        "src_file",
        "src_pos",
        *carry,
    )


def typed_films(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten and coerce in one projection."""
    return coerce_types(flatten_films(raw, carry), carry)


def required_present(rules: FilmRules = DEFAULT_RULES) -> Column:
    cond = F.lit(True)
    for c in rules.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_null_required(typed: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows with a null in any required field; an empty title counts as present."""
    return typed.filter(required_present(rules))


def _winner_struct(columns: list[str], order: tuple[str, ...]) -> Column:
    """A struct that sorts by the source order first and carries the row."""
    rest = [c for c in columns if c not in order]
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])


def first_per_key(
    df: DataFrame, key: str, order: tuple[str, ...] = SOURCE_ORDER, last: bool = False
) -> DataFrame:
    """Keep one row per ``key``: the first (or last) in ``order``.

    One map-side-combined aggregation; identical replays tie and are interchangeable.
    """
    cols = df.columns
    pick = F.max if last else F.min
    agg = df.groupBy(key).agg(pick(_winner_struct(cols, order)).alias("_w"))
    return agg.select(*[F.col("_w")[c].alias(c) for c in cols])


def dedup_first(typed_complete: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """Keep the first row per film in source order (smallest file, then position)."""
    return first_per_key(typed_complete, key, SOURCE_ORDER)


def range_stage(rules: FilmRules = DEFAULT_RULES) -> Column:
    """The first range rule a deduplicated row fails, or null when it passes them all."""
    lo_r, hi_r = rules.rating_range
    lo_y, hi_y = rules.year_range
    va, ry = F.col("vote_average"), F.col("release_year")
    return (
        F.when(F.col("budget") <= 0, F.lit("range_budget"))
        .when(F.col("revenue") <= 0, F.lit("range_revenue"))
        .when(F.col("vote_count") < rules.min_votes, F.lit("range_vote_count"))
        .when(va.isNotNull() & ~va.between(lo_r, hi_r), F.lit("range_vote_average"))
        .when(ry.isNotNull() & ~ry.between(lo_y, hi_y), F.lit("range_release_year"))
    )


def runtime_implausible(rules: FilmRules = DEFAULT_RULES) -> Column:
    lo, hi = rules.runtime_range
    rt = F.col("runtime")
    return rt.isNotNull() & ~rt.between(lo, hi)


def apply_ranges(deduped: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Range rules on deduplicated rows: drop out-of-range figures, null odd runtimes."""
    return deduped.filter(range_stage(rules).isNull()).withColumn(
        "runtime", F.when(~runtime_implausible(rules), F.col("runtime"))
    )


def film_candidates(
    raw: DataFrame, rules: FilmRules = DEFAULT_RULES, batch_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per natural key: the first complete row, and how many complete and incomplete rows.

    Columns: the typed columns of the winning row (all null when no row of the key is
    complete), ``n_complete`` and ``n_incomplete``. Rows with a null key form one group.
    Cleaning, its report and its audit trail all read this one aggregation.
    ``batch_keys`` (raw columns such as ``extract_year``) clean each batch separately.
    """
    typed = typed_films(raw, carry=batch_keys)
    ok = required_present(rules)
    grouped = typed.groupBy(*batch_keys, "tmdb_id").agg(
        F.min(F.when(ok, _winner_struct(TYPED_COLUMNS, SOURCE_ORDER))).alias("_w"),
        F.count_if(ok).alias("n_complete"),
        F.count_if(~ok).alias("n_incomplete"),
    )
    return grouped.select(
        *batch_keys, *[F.col("_w")[c].alias(c) for c in TYPED_COLUMNS], "n_complete", "n_incomplete"
    )


def clean_films(raw: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """The full ordered cleaning: one valid row per surviving film."""
    return clean_from_candidates(film_candidates(raw, rules), rules)


def clean_from_candidates(
    candidates: DataFrame, rules: FilmRules = DEFAULT_RULES, batch_keys: tuple[str, ...] = ()
) -> DataFrame:
    winners = candidates.filter(F.col("n_complete") > 0).select(*batch_keys, *TYPED_COLUMNS)
    return apply_ranges(winners, rules)


_REASONS = {
    "null_required": None,  # built from the rules' required fields
    "dup_tmdb_id": "duplicate tmdb_id",
    "range_budget": "budget <= 0",
    "range_revenue": "revenue <= 0",
    "range_vote_count": "vote_count < {min_votes}",
    "range_vote_average": "vote_average outside [{lo_r}, {hi_r}]",
    "normalize_runtime": "nulled {n} implausible runtimes",
    "range_release_year": "release_year outside [{lo_y}, {hi_y}]",
}


def cleaning_report(candidates: DataFrame, rules: FilmRules = DEFAULT_RULES) -> DataFrame:
    """Rows in and out of each cleaning stage, each drop charged to the first rule it fails.

    Reads the per-key aggregation of ``film_candidates`` and reduces it to one row of
    counters, which ``stack`` turns into the eight stage rows.
    """
    has_winner = F.col("n_complete") > 0
    stage = F.when(has_winner, range_stage(rules))
    kept = has_winner & stage.isNull()
    totals = candidates.agg(
        (F.sum("n_complete") + F.sum("n_incomplete")).alias("raw"),
        F.sum("n_incomplete").alias("null_required"),
        (F.sum("n_complete") - F.count_if(has_winner)).alias("dup_tmdb_id"),
        *[
            F.count_if(stage == F.lit(s)).alias(s)
            for s in CLEANING_STAGES
            if s.startswith("range_")
        ],
        F.count_if(kept & runtime_implausible(rules)).alias("nulled_runtimes"),
    ).select([F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "raw", "null_required", "dup_tmdb_id", "range_budget", "range_revenue",
        "range_vote_count", "range_vote_average", "range_release_year", "nulled_runtimes",
    )])

    lo_r, hi_r = rules.rating_range
    lo_y, hi_y = rules.year_range
    required = "[" + ", ".join(f"'{c}'" for c in rules.required) + "]"
    rows_in = F.col("raw")
    entries = []
    for s in CLEANING_STAGES:
        dropped = F.lit(0).cast("bigint") if s == "normalize_runtime" else F.col(s)
        if s == "null_required":
            reason = F.lit(f"null in one of {required}")
        elif s == "normalize_runtime":
            reason = F.concat(
                F.lit("nulled "), F.col("nulled_runtimes").cast("string"),
                F.lit(" implausible runtimes"),
            )
        else:
            reason = F.lit(
                _REASONS[s].format(
                    min_votes=rules.min_votes, lo_r=float(lo_r), hi_r=float(hi_r),
                    lo_y=lo_y, hi_y=hi_y,
                )
            )
        entries.append(F.struct(
            F.lit(s).alias("stage"), rows_in.alias("rows_in"),
            (rows_in - dropped).alias("rows_out"), dropped.alias("dropped"),
            reason.alias("reason"),
        ))
        rows_in = rows_in - dropped
    return totals.select(F.inline(F.array(*entries)))


def rejected_rows(
    raw: DataFrame, candidates: DataFrame, rules: FilmRules = DEFAULT_RULES
) -> DataFrame:
    """Every landed row that cleaning removes, with the stage that removes it.

    Complete rows meet the per-film winners in a join on ``(tmdb_id, src_file, src_pos)``,
    which spreads a hot film's copies over many tasks. Exact replays share that key; the
    join output is already partitioned on it, so numbering the replays of one position
    needs no further shuffle, and only the first replay of a kept row is kept.
    """
    typed = typed_films(raw).select("tmdb_id", "title", "budget", "revenue", "vote_count",
                                    "src_file", "src_pos")
    ok = required_present(rules)
    incomplete = typed.filter(~ok).select(
        "src_file", "src_pos", "tmdb_id", F.lit("null_required").alias("stage")
    )
    complete = typed.filter(ok).select("tmdb_id", "src_file", "src_pos")
    winners = candidates.filter(F.col("n_complete") > 0).select(
        "tmdb_id", "src_file", "src_pos", range_stage(rules).alias("_fate"),
        F.lit(True).alias("_winner"),
    )
    keys = ["tmdb_id", "src_file", "src_pos"]
    joined = complete.join(winners, keys, "left")
    w = Window.partitionBy(*keys).orderBy(F.lit(1))
    fate = (
        F.when(F.col("_winner").isNull(), F.lit("dup_tmdb_id"))
        .when(F.row_number().over(w) > 1, F.lit("dup_tmdb_id"))
        .otherwise(F.col("_fate"))
    )
    judged = joined.select("src_file", "src_pos", "tmdb_id", fate.alias("stage"))
    return incomplete.unionByName(judged.filter(F.col("stage").isNotNull()))
